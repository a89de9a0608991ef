"""Batch deduplication jobs."""

from pyspark.sql import DataFrame, SparkSession

from stillwell.operators import dedup
from stillwell.scratch import new_scratch_path
from stillwell.sources.sinks import write_table
from stillwell.sources.sized_jobs import with_input_sizing
from stillwell.sources.tables import read_table


@with_input_sizing("point_log")
def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the point log over its full history, keeping the first arrival of each reading."""
    return write_table(
        dedup.dedup_first(read_table(spark, data_dir, "point_log")),
        new_scratch_path(spark, "first-arrivals"),
    )


def dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop point log duplicates within 24 hours of a retained row, matching the streaming deduplicator."""
    return dedup.dedup_within_horizon(read_table(spark, data_dir, "point_log"))


def dedup_custom_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate user events with the same horizon rule: one row per user and event type in any 24 hours."""
    events = read_table(spark, data_dir, "events")
    return dedup.dedup_within_horizon(
        events, identity=["user_id", "event_type"], time="ts", order=["ts", "event_id"]
    )
