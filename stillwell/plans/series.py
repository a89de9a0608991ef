"""Time series jobs on the water levels in the point log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.operators import series
from stillwell.operators.hourly import (
    aggregate_hourly_levels,
    latest_river_location,
    build_river_pairs,
    estimate_travel_times,
    with_rmse,
)
from stillwell.operators.robust import sigma_clip
from stillwell.schemas import JSON, SERIES_KEY
from stillwell.scratch import checkpoint, new_scratch_path
from stillwell.sources.sinks import write_table
from stillwell.sources.sized_jobs import with_input_sizing
from stillwell.sources.tables import read_table

_PAIR_COLUMN_RENAMES = {"station_key": "upstream_key", "lag": "lag_hours"}


def daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated levels by station and day."""
    return series.aggregate_daily_levels(read_table(spark, data_dir, "point_log"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's series, relative to its most common reporting interval."""
    return series.find_gaps(_levels(spark, data_dir))


@with_input_sizing("point_log")
def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a gauge reports exactly the same level for six hours or more."""
    return series.find_constant_runs(_levels(spark, data_dir))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated outlier readings, which pass cleaning because it has no range check."""
    return series.find_spikes(_levels(spark, data_dir))


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stations to a common 15-minute grid, interpolating gaps of up to 8 hours."""
    return series.resample(_levels(spark, data_dir))


@with_input_sizing("point_log")
def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period that a station spent at or above a warning level, with its peak."""
    return series.find_flood_episodes(read_table(spark, data_dir, "point_log"))


def fastest_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations per feed and day, ranked by largest rise within three hours."""
    return series.find_fastest_rises(_levels(spark, data_dir))


def flood_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gauges at a warning level per hour and quarter-degree grid cell."""
    return series.build_flood_map(read_table(spark, data_dir, "point_log"))


def clipped_level_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's sigma-clipped mean and standard deviation as a baseline for range checks."""
    baselines_df = sigma_clip(_levels(spark, data_dir), SERIES_KEY, "measurement")
    return baselines_df.withColumnsRenamed({"mean": "mean_level", "std": "std_level"})


def wave_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flood wave travel time, in hours, from each gauge to the next one downstream."""
    lags_df = estimate_travel_times(
        _load_river_pairs(spark, data_dir)
    ).withColumnsRenamed(_PAIR_COLUMN_RENAMES)
    return lags_df.select(
        "river", "upstream_key", "downstream_key", "lag_hours", "correlation", "n_hours"
    )


def fit_upstream_relation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write a linear regression of each gauge's level on its upstream neighbour's, lagged by travel time."""
    pairs_df = checkpoint(_load_river_pairs(spark, data_dir))
    fits_df = with_rmse(estimate_travel_times(pairs_df), pairs_df).withColumnsRenamed(
        _PAIR_COLUMN_RENAMES
    )
    models_df = fits_df.select(
        "upstream_key",
        "downstream_key",
        "lag_hours",
        "n_hours",
        "slope",
        "intercept",
        "rmse",
    )
    return write_table(
        models_df, output or new_scratch_path(spark, "upstream-relations")
    )


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_level_series(read_table(spark, data_dir, "point_log"))


def _load_river_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pairs of adjacent gauges from the JSON feed, the only feed that provides `river` and `river_km`."""
    points_df = read_table(spark, data_dir, "point_log").filter(F.col("feed") == JSON)
    return build_river_pairs(
        checkpoint(
            aggregate_hourly_levels(
                series.build_level_series(points_df, "river", "river_km"),
                latest_river_location(),
            )
        )
    )
