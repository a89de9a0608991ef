"""Streaming deduplication of points.

The recent partitions of the published table serve as the deduplication state. That state is as durable as the
output, stays consistent with it after a failure, and is never rewritten. A micro-batch reads at most three
arrival-date partitions per feed, and within them only the row groups that cover its own measurement hours.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwell.functions.clock import (
    MICROS_PER_DAY,
    format_epoch_day,
    to_epoch_hour,
    to_micros,
    to_utc_date,
)
from stillwell.operators.dedup import DEDUP_HORIZON, dedup_points
from stillwell.operators.joins import lookup_join, materialize_with_size
from stillwell.operators.ordered import offset_blocks, with_running_aggregate
from stillwell.operators.rows import union_all
from stillwell.schemas import DEDUP_KEY, LOG_ORDER, POINT_SCHEMA
from stillwell.sources import folders
from stillwell.sources.point_tables import ARRIVAL_PARTITION_COLUMNS
from stillwell.sources.sinks import (
    APPENDED_FILES_GLOB,
    append_batch_idempotent,
    read_or_empty,
)
from stillwell.sources.tables import batch_limit_options
from stillwell.streaming.running import start_foreach_batch
from stillwell.streaming.state import ScalarState

RETENTION = timedelta(hours=48)
# `hour_slot` is the measurement hour modulo this value, which bounds the size of a micro-batch's IN filter.
_HOUR_SLOTS = 512
_PUBLISHED_SCHEMA = f"{POINT_SCHEMA}, hour_slot INT, arrival_date DATE, batch BIGINT"


def publish_points(points: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to `<path>/feed=…/arrival_date=…`."""
    output_df = points.withColumns(
        {"hour_slot": _hour_slot(), "arrival_date": to_utc_date("ingest_ts")}
    )
    append_batch_idempotent(
        output_df,
        path,
        batch_id,
        ARRIVAL_PARTITION_COLUMNS,
        sort_by=["hour_slot", "station_key"],
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the points of all feeds, including their `arrival_date` and the `batch` that published them."""
    return read_or_empty(spark, path, _PUBLISHED_SCHEMA).drop("hour_slot")


def stream_published(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the published points as a stream for downstream jobs. The table must not be empty.

    Files written by compaction are skipped because they contain points that were already published.
    """
    reader = spark.readStream.schema(_PUBLISHED_SCHEMA).options(
        pathGlobFilter=APPENDED_FILES_GLOB, **batch_limit_options(max_batch_bytes)
    )
    return reader.parquet(path)


class Deduplicator:
    """Apply the `dedup_within_horizon` rule incrementally across micro-batches.

    A feed's high-water mark is the maximum `ingest_ts` seen in it so far. A published point expires from the
    state at the exact row that advances the mark more than `retention` past it, so the result is independent
    of micro-batch boundaries. Rows are never dropped for being late.

    `history` contains points published by an earlier job. They are part of the state and expire the same way.
    """

    def __init__(
        self,
        output: str,
        order: Sequence[str] = LOG_ORDER,
        horizon: timedelta = DEDUP_HORIZON,
        retention: timedelta = RETENTION,
        history: DataFrame | None = None,
    ) -> None:
        if retention < horizon / 2:
            raise ValueError("points must be retained for at least half the span")
        self.output = output
        self._order = order
        self._span = horizon
        self._history = history
        self._reach = to_micros(horizon) // 2
        self._retention = to_micros(retention)
        self._clocks = ScalarState(f"{output}/_clocks")

    def unseen(self, points: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate `points` against the state and within the batch. Dedup keys must be non-null."""
        spark = points.sparkSession
        previous_marks = self._clocks.load(spark, batch_id)
        feed_bounds = _collect_feed_bounds(points)
        updated_marks = previous_marks | {
            row.feed: max(row.latest, previous_marks.get(row.feed, row.latest))
            for row in feed_bounds
        }
        self._clocks.save(spark, batch_id, updated_marks)
        state_df = self._remembered(spark, feed_bounds, previous_marks, batch_id)
        if any(
            row.earliest - self._reach < updated_marks[row.feed] - self._retention
            for row in feed_bounds
        ):
            with_cutoff_df = self._with_memory_start(points, previous_marks)
            return dedup_points(
                with_cutoff_df, self._order, self._span, state_df, "memory_start"
            ).drop("memory_start")
        return dedup_points(points, self._order, self._span, state_df)

    def publish(self, points: DataFrame, batch_id: int) -> None:
        publish_points(self.unseen(points, batch_id), self.output, batch_id)

    def remembered(self, points: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the unexpired earlier points that `points` could duplicate, or None if there are none."""
        spark = points.sparkSession
        return self._remembered(
            spark,
            _collect_feed_bounds(points),
            self._clocks.load(spark, batch_id),
            batch_id,
        )

    def _remembered(
        self,
        spark: SparkSession,
        feed_bounds: list[Row],
        high_water_marks: dict[str, int],
        batch_id: int,
    ) -> DataFrame | None:
        state_dfs = []
        for feed, earliest, latest, hour_slots in feed_bounds:
            start = earliest - self._reach
            end = latest + self._reach
            if feed in high_water_marks:
                start = max(start, high_water_marks[feed] - self._retention)
                days = range(
                    start // MICROS_PER_DAY,
                    min(end, high_water_marks[feed]) // MICROS_PER_DAY + 1,
                )
                partition_paths = (
                    f"{self.output}/feed={folders.escape_partition_value(spark, feed)}/arrival_date={format_epoch_day(d)}"
                    for d in days
                )
                if existing_paths := [
                    path for path in partition_paths if folders.exists(spark, path)
                ]:
                    published_df = (
                        spark.read.schema(_PUBLISHED_SCHEMA)
                        .option("basePath", self.output)
                        .parquet(*existing_paths)
                    )
                    published_df = published_df.filter(
                        (F.col("batch") < batch_id)
                        & F.col("hour_slot").isin(hour_slots)
                    )
                    state_dfs.append(
                        published_df.filter(_arrived_between(feed, start, end))
                    )
            if self._history is not None:
                state_dfs.append(
                    self._history.dropna(subset=DEDUP_KEY).filter(
                        _arrived_between(feed, start, end)
                    )
                )
        return (
            union_all(df.select(*DEDUP_KEY, "ingest_ts") for df in state_dfs)
            if state_dfs
            else None
        )

    def _with_memory_start(
        self, points: DataFrame, high_water_marks: dict[str, int]
    ) -> DataFrame:
        """Add `memory_start`, the retention cutoff at each row's position, to rows late enough to be affected."""
        feed_cases = (
            F.when(F.col("feed") == feed, mark)
            for feed, mark in high_water_marks.items()
        )
        high_water_mark = F.coalesce(*feed_cases, F.lit(None).cast("long"))
        if self._order[0] == "ingest_ts":
            return points.withColumn("memory_start", high_water_mark - self._retention)
        sort_key = F.struct(*self._order).alias("turn")
        ingest_micros = F.unix_micros("ingest_ts").alias("at")
        arrivals_df = points.select("feed", *self._order, sort_key, ingest_micros)
        arrivals_df = with_running_aggregate(
            arrivals_df,
            ["feed"],
            "turn",
            offset_blocks(self._order[0]),
            F.max,
            "at",
            "newest",
        )
        cutoffs_df = arrivals_df.withColumn(
            "memory_start", F.greatest("newest", high_water_mark) - self._retention
        )
        late_df = cutoffs_df.filter(F.col("memory_start") > F.col("at") - self._reach)
        join_keys = ["feed", *self._order]
        return lookup_join(
            points,
            materialize_with_size(
                late_df.groupBy(*join_keys).agg(
                    F.max("memory_start").alias("memory_start")
                )
            ),
            join_keys,
            salts=1,
        )


def start_dedup(
    points: DataFrame,
    deduplicator: Deduplicator,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of typed points into one output per feed. Points with a null name or time pass through."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_dedup_key = F.isnotnull("name") & F.isnotnull("record_time")
        deduplicated_df = deduplicator.unseen(batch_df.filter(has_dedup_key), batch_id)
        publish_points(
            deduplicated_df.unionByName(batch_df.filter(~has_dedup_key)),
            deduplicator.output,
            batch_id,
        )

    return start_foreach_batch(points, process_batch, checkpoint_dir, trigger_interval)


def _hour_slot() -> Column:
    return F.pmod(to_epoch_hour(F.col("record_time")), F.lit(_HOUR_SLOTS))


def _collect_feed_bounds(points: DataFrame) -> list[Row]:
    """Collect each feed's min and max `ingest_ts` in epoch microseconds, and its distinct hour slots."""
    ingest_micros = F.unix_micros("ingest_ts")
    aggregations = (
        F.min(ingest_micros).alias("earliest"),
        F.max(ingest_micros).alias("latest"),
        F.collect_set(_hour_slot()),
    )
    return points.groupBy("feed").agg(*aggregations).collect()


def _arrived_between(feed: str, start: int, end: int) -> Column:
    return (F.col("feed") == feed) & F.col("ingest_ts").between(
        *(F.timestamp_micros(F.lit(micros)) for micros in (start, end))
    )
