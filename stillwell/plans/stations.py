"""Station catalogue jobs: current snapshot, version history, data quality checks and spatial matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.operators import geography, stations
from stillwell.scratch import new_scratch_path
from stillwell.sources.sinks import write_table
from stillwell.sources.tables import STATION_TABLES, read_feeds


def current_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current snapshot of both station changelogs, with thresholds, position and a validity flag."""
    return write_table(
        _load_current_stations(spark, data_dir),
        output or new_scratch_path(spark, "stations"),
    )


def station_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both station changelogs as SCD Type 2 validity periods, merging consecutive unchanged versions."""
    periods_df = stations.build_validity_periods(
        read_feeds(spark, data_dir, STATION_TABLES).versions
    )
    return write_table(periods_df, output or new_scratch_path(spark, "station-history"))


def station_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON stations that share a name and are therefore merged when points are keyed by name."""
    collisions_df = stations.find_name_collisions(
        _load_current_stations(spark, data_dir, ("json_stations",))
    )
    return collisions_df.select(
        F.col("station_ref").alias("station_id"),
        "name",
        "station_key",
        "n_same_key",
        "n_same_name",
    )


def implausible_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current station records that pass validation but have implausible values, e.g. placeholder coordinates."""
    return stations.find_implausible_records(_load_current_stations(spark, data_dir))


def match_stations_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delimited station to the nearest JSON station within 250 m."""
    return geography.match_across_feeds(_load_current_stations(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours in the same feed, to use as fallbacks during an outage."""
    return geography.find_nearest_in_feed(_load_current_stations(spark, data_dir))


def gauge_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations of both feeds into physical sites."""
    return geography.assign_sites(_load_current_stations(spark, data_dir))


def _load_current_stations(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = STATION_TABLES
) -> DataFrame:
    return stations.get_current_stations(read_feeds(spark, data_dir, tables).versions)
