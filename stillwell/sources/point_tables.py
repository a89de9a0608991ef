"""Backfill, refresh and merge operations on point tables."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stillwell.operators.feeds import RawFeeds
from stillwell.operators.maintenance import (
    recompute_published_points,
    refresh_station_facts,
    retry_quarantined_readings,
)
from stillwell.schemas import (
    ARRIVAL_ORDER,
    DELIMITED,
    DEDUP_KEY,
    LOG_ORDER,
    POINT_SCHEMA,
    SENDER_KEY,
)
from stillwell.scratch import checkpoint, temporary_tables
from stillwell.sources import folders
from stillwell.sources.claims import STAGING_DIR
from stillwell.sources.sinks import (
    rebalance_for_write,
    truncate_partitions,
    recover_partition_rewrites,
    insert_missing,
    read_or_empty,
    replace_partitions,
    rewrite_partitions,
    upsert,
)

# Backfilled tables are partitioned by arrival date; merged tables by record date, as the merge key includes record time.
ARRIVAL_PARTITION_COLUMNS = ("feed", "arrival_date")
RECORD_PARTITION_COLUMNS = ("record_date",)

_CORRECTED_SCHEMA = """
    feed STRING, name STRING, record_time TIMESTAMP_NTZ, station_key STRING, measurement DOUBLE,
    ingest_ts TIMESTAMP, seq BIGINT, pos INT"""
_QUARANTINE_SCHEMA = """
    feed STRING, station_ref STRING, name STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE,
    ingest_ts TIMESTAMP, seq BIGINT, pos INT, fault STRING, payload STRING, first_reason STRING"""


def backfill(
    spark: SparkSession,
    feeds: RawFeeds,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Build or overwrite a range of arrival dates (all by default) in the table at `path`, and return the table.

    If the table contains the day before the range, that day's points seed deduplication and no earlier
    messages are read. Existing partitions in the range that no longer have any points are truncated.
    """
    if folders.exists(spark, f"{path}/{STAGING_DIR}"):
        raise ValueError(
            f"{path} is the output of a streaming job; backfill into a table of its own"
        )
    schema = f"{POINT_SCHEMA}, arrival_date DATE"
    arrival_date = F.col("arrival_date")
    existing_df = read_or_empty(spark, path, schema)
    previous_day_df = existing_df.filter(
        arrival_date == F.date_sub(F.lit(first_day), 1)
    )
    in_range_df = existing_df.filter(
        arrival_date.between(first_day or arrival_date, last_day or arrival_date)
    )
    existing_partitions = checkpoint(
        in_range_df.select(*ARRIVAL_PARTITION_COLUMNS).distinct()
    )

    with temporary_tables(spark) as store:
        points = recompute_published_points(
            feeds,
            first_day,
            last_day,
            None if previous_day_df.isEmpty() else previous_day_df,
            store,
        )
        write_metrics = Observation()
        partition_name = F.concat_ws("/", *ARRIVAL_PARTITION_COLUMNS)
        observed_df = rebalance_for_write(points, ARRIVAL_PARTITION_COLUMNS).observe(
            write_metrics, F.collect_set(partition_name).alias("days")
        )
        replace_partitions(observed_df, path, ARRIVAL_PARTITION_COLUMNS)
        truncate_partitions(
            points,
            path,
            existing_partitions.filter(
                ~partition_name.isin(write_metrics.get.get("days", []))
            ),
        )
    return read_or_empty(spark, path, schema)


def refresh_stored_points(path: str, stations: DataFrame) -> DataFrame:
    """Apply `refresh_station_facts` to a table of delimited points, and return the table.

    The table must be partitioned by `ARRIVAL_PARTITION_COLUMNS`.
    """
    spark = stations.sparkSession
    recover_partition_rewrites(spark, path, ARRIVAL_PARTITION_COLUMNS)
    existing_df = read_or_empty(
        spark, path, f"{POINT_SCHEMA}, arrival_date DATE"
    ).filter(F.col("feed") == DELIMITED)
    refreshed_df = refresh_station_facts(existing_df, stations)
    rewrite_partitions(refreshed_df, path, ARRIVAL_PARTITION_COLUMNS)
    return read_or_empty(spark, path, refreshed_df.schema)


def retry_quarantine(
    quarantine_path: str, recovered_path: str, stations: DataFrame
) -> DataFrame:
    """Move quarantined readings that are valid for the current stations to the recovered table, and return it.

    Both tables are partitioned by feed. Points are inserted idempotently before their readings are removed
    from quarantine, so the job is safe to rerun after any failure.
    """
    spark = stations.sparkSession
    recover_partition_rewrites(spark, quarantine_path, ["feed"])
    quarantined_df = read_or_empty(spark, quarantine_path, _QUARANTINE_SCHEMA)
    points, remaining_df = retry_quarantined_readings(quarantined_df, stations)
    insert_missing(points, recovered_path, ["feed", *LOG_ORDER], ["feed"])
    cleared_feeds = checkpoint(
        quarantined_df.select("feed")
        .distinct()
        .subtract(remaining_df.select("feed").distinct())
    )
    rewrite_partitions(remaining_df, quarantine_path, ["feed"])
    truncate_partitions(quarantined_df, quarantine_path, cleared_feeds)
    return read_or_empty(spark, recovered_path, points.schema)


def merge_new_points(points: DataFrame, path: str) -> DataFrame:
    """Insert the already deduplicated `points` whose key is not in the table at `path`, and return the table."""
    insert_missing(
        _with_record_date(points),
        path,
        DEDUP_KEY,
        RECORD_PARTITION_COLUMNS,
        together=SENDER_KEY,
    )
    return read_or_empty(points.sparkSession, path, points.schema)


def apply_corrections(points: DataFrame, path: str) -> None:
    """Upsert points into a table, keeping the latest arrival for each reading."""
    valid_df = points.filter(
        "name IS NOT NULL AND record_time IS NOT NULL AND measurement IS NOT NULL"
    )
    updates = valid_df.select(*DEDUP_KEY, "station_key", "measurement", *ARRIVAL_ORDER)
    upsert(
        _with_record_date(updates),
        path,
        DEDUP_KEY,
        ARRIVAL_ORDER,
        RECORD_PARTITION_COLUMNS,
        together=SENDER_KEY,
    )


def read_corrected(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, _CORRECTED_SCHEMA)


def _with_record_date(points: DataFrame) -> DataFrame:
    return points.withColumn("record_date", F.col("record_time").cast("date"))
