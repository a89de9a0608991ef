"""Audit reports on feed data quality and the impact of the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.operators import audit
from stillwell.operators.cleaning import filter_fresh, validate
from stillwell.operators.lines import (
    extract_keyed_readings,
    extract_keyed_stations,
    parse_readings,
    parse_stations,
)
from stillwell.operators.rows import union_all
from stillwell.operators.stations import get_current_stations
from stillwell.sources.tables import (
    DELIMITED_TABLES,
    READING_TABLES,
    read_feeds,
    read_table,
)


def feed_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per feed, day and outcome: published, duplicate, or the rejection reason."""
    return audit.daily_funnel(_load_validated_readings(spark, data_dir))


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published, duplicate and rejected records per station, with its most common rejection reason."""
    return audit.station_scorecard(_load_validated_readings(spark, data_dir))


def unknown_station_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station names in the delimited feed that have no station record, each with its closest known name."""
    feeds = read_feeds(spark, data_dir, DELIMITED_TABLES)
    return audit.find_unknown_stations(
        extract_keyed_readings(feeds.line_readings),
        extract_keyed_stations(feeds.line_stations),
    )


def future_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose loggers timestamp readings far in the future, which the freshness limit never catches."""
    return audit.find_clock_skew(read_feeds(spark, data_dir, READING_TABLES).readings)


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected measurements that are dropped because deduplication keeps only the first arrival."""
    return audit.find_dropped_corrections(read_table(spark, data_dir, "point_log"))


def duplicates_let_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are published more than once despite deduplication, with the cause."""
    return audit.find_published_duplicates(read_table(spark, data_dir, "point_log"))


def freshness_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and the readings lost entirely under alternative freshness limits."""
    return audit.sweep_freshness_limits(
        read_feeds(spark, data_dir, READING_TABLES).readings
    )


def dedup_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that would remain under alternative deduplication horizons."""
    return audit.sweep_dedup_horizons(read_table(spark, data_dir, "point_log"))


def log_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far timestamps run backwards in the raw logs, which is how long streaming jobs must wait."""
    logs = (
        read_table(spark, data_dir, name).withColumn("source", F.lit(name))
        for name in READING_TABLES
    )
    return audit.measure_out_of_order_messages(union_all(logs))


def snapshot_vs_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a delimited feed backfill using the latest station snapshot with one using stations as of arrival."""
    feeds = read_feeds(spark, data_dir, DELIMITED_TABLES)
    return audit.measure_snapshot_drift(
        filter_fresh(parse_readings(feeds.line_readings)),
        parse_stations(feeds.line_stations),
    )


def cross_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's series across the two portals to detect gauge datum offsets and gaps in one feed."""
    return audit.reconcile_feeds(read_table(spark, data_dir, "point_log"))


def _load_validated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir)
    return validate(feeds.readings, get_current_stations(feeds.versions))
