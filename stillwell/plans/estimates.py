"""Sketch-based approximations for queries that don't need exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.functions.clock import (
    PORTAL_ZONE,
    seconds_between,
    to_utc_date,
    to_local_ntz,
)
from stillwell.functions.text import strip_frame_prefix
from stillwell.operators.audit import find_heavy_hitters
from stillwell.operators.lines import extract_keyed_readings, parse_readings
from stillwell.operators.series import build_level_series
from stillwell.operators.sketches import (
    build_bloom_filter,
    estimate_quantiles,
    estimate_running_distinct,
    with_maybe_seen,
)
from stillwell.schemas import DELIMITED, JSON, SERIES_KEY
from stillwell.scratch import new_scratch_path
from stillwell.sources.sinks import write_table
from stillwell.sources.tables import read_table

_READING_KEY = ("name", "record_time")


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's p05, p50, p95 and p99 water level, within 1% rank error."""
    levels = build_level_series(read_table(spark, data_dir, "point_log"))
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return estimate_quantiles(
        levels,
        SERIES_KEY,
        F.col("measurement"),
        quantiles,
        rank_error=0.01,
        count="n_points",
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of arrival lag in seconds per feed and day, within 0.1% rank error."""
    points = _read_points_with_arrival_date(spark, data_dir).filter(
        "record_time IS NOT NULL"
    )
    lag = seconds_between(F.col("record_time"), to_local_ntz("ingest_ts", PORTAL_ZONE))
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return estimate_quantiles(
        points,
        ["feed", "arrival_date"],
        lag,
        quantiles,
        rank_error=0.001,
        count="n_rows",
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings per feed: daily, over two days (the dedup state retention) and cumulatively."""
    return estimate_running_distinct(
        _read_points_with_arrival_date(spark, data_dir).dropna(subset=_READING_KEY),
        "feed",
        "arrival_date",
        _READING_KEY,
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that send at least 1% of a raw feed's daily messages."""
    lines = extract_keyed_readings(read_table(spark, data_dir, "line_readings"))
    lines = lines.select(
        F.lit(DELIMITED).alias("feed"),
        F.col("station_key").alias("station_ref"),
        "ingest_ts",
    )
    batches = read_table(spark, data_dir, "json_batches").select(
        F.lit(JSON), strip_frame_prefix("msg_key"), "ingest_ts"
    )
    return find_heavy_hitters(lines.union(batches))


def approx_seen_before(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check new delimited readings against a persisted Bloom filter of all historical points."""
    history = (
        read_table(spark, data_dir, "point_log")
        .filter(F.col("feed") == DELIMITED)
        .dropna(subset=_READING_KEY)
    )
    bloom = write_table(
        build_bloom_filter(history, _READING_KEY),
        output or new_scratch_path(spark, "seen-filter"),
    )
    readings = parse_readings(read_table(spark, data_dir, "line_readings")).filter(
        "fault IS NULL"
    )
    return with_maybe_seen(
        readings.groupBy(*_READING_KEY).agg(F.count("*").alias("n_messages")),
        _READING_KEY,
        bloom,
    )


def _read_points_with_arrival_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_log").withColumn(
        "arrival_date", to_utc_date("ingest_ts")
    )
