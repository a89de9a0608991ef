"""Streaming jobs that maintain monitoring tables and alerts from the point stream.

Unless a job states otherwise, micro-batches must be in arrival order. Results are independent of batch boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwell.actions import run_concurrently
from stillwell.functions.clock import (
    ntz_to_micros,
    to_epoch_hour,
    hour_start,
    to_micros,
    to_utc_ntz,
    to_utc_date,
)
from stillwell.functions.levels import warning_stage
from stillwell.operators.cleaning import MAX_AGE, MAX_LEAD, DEFAULT_FRESHNESS, validate
from stillwell.operators.ordered import with_running_aggregate
from stillwell.operators.rows import first_per_key, last_per_key
from stillwell.operators.series import with_series_window, measured_points, time_block
from stillwell.schemas import ARRIVAL_ORDER, DELIMITED, FEEDS, JSON, SERIES_KEY
from stillwell.scratch import checkpoint, temporary_tables
from stillwell.sources.sinks import (
    append_batch_idempotent,
    rebalance_for_write,
    key_bucket,
    merge_into,
    read_appended_batches,
    upsert,
)
from stillwell.streaming.running import start_foreach_batch
from stillwell.streaming.state import TableState, ScalarState

SILENCE_THRESHOLD = timedelta(hours=8)
PAIRING_WINDOW = timedelta(hours=8)
_MIN_HOUR_NUMBER = -(2**31)

# Schemas of the monitors' output tables, for use with `read_or_empty`.
LATEST_LEVEL_SCHEMA = """
    feed STRING, station_key STRING, name STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE,
    lon DOUBLE, lat DOUBLE, stage INT, ingest_ts TIMESTAMP"""
HOURLY_LEVEL_SCHEMA = """
    feed STRING, station_key STRING, hour_start TIMESTAMP_NTZ, n_points BIGINT,
    min_level DOUBLE, max_level DOUBLE, mean_level DOUBLE"""
FEED_PAIR_SCHEMA = """
    station_key STRING, record_time TIMESTAMP_NTZ, delimited_level DOUBLE, json_level DOUBLE,
    difference DOUBLE, paired_ts TIMESTAMP"""
WARNING_CHANGE_SCHEMA = """
    feed STRING, station_key STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE,
    previous_stage INT, stage INT, ingest_ts TIMESTAMP"""
SILENCE_ALERT_SCHEMA = (
    "feed STRING, station_key STRING, last_seen_ts TIMESTAMP, resumed_ts TIMESTAMP"
)
REJECT_RATE_SCHEMA = """
    window_start TIMESTAMP, n_messages BIGINT, n_rejected BIGINT, n_stale BIGINT, n_unknown BIGINT,
    reject_share DOUBLE"""


def start_latest_levels(
    points: DataFrame,
    output: str,
    progress: str,
    every: timedelta | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Upsert each station's latest level and warning stage. Points may arrive in any order.

    Ties on record time are resolved in favor of the earliest arrival.
    """
    levels_df = _filter_plausible_record_times(points).select(
        *SERIES_KEY,
        "name",
        "record_time",
        "measurement",
        "lon",
        "lat",
        warning_stage().alias("stage"),
        *ARRIVAL_ORDER,
    )
    precedence_order = [
        "record_time",
        -F.unix_micros("ingest_ts"),
        F.bitwise_not("seq"),
        F.bitwise_not("pos"),
    ]
    bucket = key_bucket(points.sparkSession, output, "station_key", buckets)

    def process_batch(batch: DataFrame, _: int) -> None:
        latest_df = last_per_key(batch, SERIES_KEY, precedence_order).withColumn(
            "key_bucket", bucket
        )
        upsert(latest_df, output, SERIES_KEY, precedence_order, ["key_bucket"])

    return start_foreach_batch(levels_df, process_batch, progress, every)


def start_hourly_levels(
    points: DataFrame, output: str, progress: str, every: timedelta | None = None
) -> StreamingQuery:
    """Aggregate the first occurrence of each fresh point by station and measurement hour. Points may arrive late."""
    group_keys = [*SERIES_KEY, "hour_start"]
    open_hour_state = _OpenHourState(progress)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated_df = open_hour_state.advance(batch, batch_id).withColumn(
            "hour_start", hour_start(F.col("record_time"))
        )
        hourly_df = deduplicated_df.groupBy(*group_keys).agg(
            F.count("*").alias("n_points"),
            F.min("measurement").alias("min_level"),
            F.max("measurement").alias("max_level"),
            F.avg("measurement").alias("mean_level"),
            F.bool_or("is_new").alias("is_new"),
        )
        changed_df = (
            hourly_df.filter("is_new")
            .drop("is_new")
            .withColumn("record_date", F.col("hour_start").cast("date"))
        )
        upsert(
            changed_df,
            output,
            group_keys,
            ["n_points"],
            ["record_date"],
            together=SERIES_KEY,
        )

    return start_foreach_batch(
        _select_fresh_levels(points), process_batch, progress, every
    )


def start_feed_pairs(
    points: DataFrame, output: str, progress: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append a row when both feeds deliver the same station and record time within `PAIRING_WINDOW`.

    Only the first fresh occurrence in each feed is used. Points may arrive late.
    """
    open_hour_state = _OpenHourState(progress)

    def first_point_in_feed(feed: str) -> Column:
        return F.min(
            F.when(
                F.col("feed") == feed, F.struct("is_new", "ingest_ts", "measurement")
            )
        ).alias(feed)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pivoted_df = (
            open_hour_state.advance(batch, batch_id)
            .groupBy("record_time", "station_key")
            .agg(*map(first_point_in_feed, FEEDS))
        )
        delimited_point = F.col(DELIMITED)
        json_point = F.col(JSON)
        arrival_gap = F.abs(
            F.unix_micros(delimited_point.ingest_ts)
            - F.unix_micros(json_point.ingest_ts)
        )
        pairs_df = pivoted_df.filter(
            (delimited_point.is_new | json_point.is_new)
            & (arrival_gap <= to_micros(PAIRING_WINDOW))
        ).select(
            "station_key",
            "record_time",
            delimited_point.measurement.alias("delimited_level"),
            json_point.measurement.alias("json_level"),
            (json_point.measurement - delimited_point.measurement).alias("difference"),
            F.greatest(delimited_point.ingest_ts, json_point.ingest_ts).alias(
                "paired_ts"
            ),
        )
        append_batch_idempotent(pairs_df, output, batch_id)

    return start_foreach_batch(
        _select_fresh_levels(points), process_batch, progress, every
    )


def start_warning_changes(
    points: DataFrame, output: str, progress: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append an alert whenever a station's warning stage changes. Duplicate and out-of-order readings are ignored."""
    stages_df = _filter_plausible_record_times(points).select(
        *SERIES_KEY,
        "record_time",
        "measurement",
        warning_stage().alias("stage"),
        *ARRIVAL_ORDER,
    )
    last_accepted_state = TableState(f"{progress}/last_accepted")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession) as materialize:
            deduplicated_df = materialize(
                _deduplicate_with_state(
                    last_accepted_state.load(batch_id, batch),
                    batch,
                    together=SERIES_KEY,
                )
            )
            accepted_df = materialize(_drop_out_of_order_points(deduplicated_df))
            lagged_df = with_series_window(
                accepted_df, lambda w: {"previous_stage": F.lag("stage", 1, 0).over(w)}
            )
            append_batch_idempotent(
                lagged_df.filter("is_new AND stage != previous_stage").drop("is_new"),
                output,
                batch_id,
            )
            last_accepted_state.save(
                batch_id,
                last_per_key(accepted_df, SERIES_KEY, ["record_time"]).select(
                    *batch.columns
                ),
            )

    return start_foreach_batch(stages_df, process_batch, progress, every)


def start_silences(
    points: DataFrame,
    output: str,
    progress: str,
    silence: timedelta = SILENCE_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Open an alert when a station sends nothing for longer than `silence`, and close it when the station resumes.

    The current time is the stream's maximum `ingest_ts`, not wall-clock time. An open alert has a null `resumed_ts`.
    """
    threshold_micros = to_micros(silence)
    arrivals_df = points.select(*SERIES_KEY, F.unix_micros("ingest_ts").alias("at"))
    last_seen_state = TableState(f"{progress}/last_seen")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # No gap within a time bucket can exceed the threshold, so pre-aggregate to a few rows per station and day.
        time_buckets_df = (
            batch.filter("station_key IS NOT NULL")
            .groupBy(*SERIES_KEY, F.floor(F.col("at") / threshold_micros))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select(*SERIES_KEY, "first", "last", F.lit(False).alias("alerted"))
        )
        series_window = Window.partitionBy(*SERIES_KEY).orderBy(
            F.asc_nulls_first("first")
        )
        timeline_df = checkpoint(
            last_seen_state.load(batch_id, time_buckets_df)
            .unionByName(time_buckets_df)
            .withColumns(
                {
                    "last": F.max("last").over(series_window),
                    "next": F.lead("first").over(series_window),
                }
            )
        )
        stream_time = F.lit(batch.agg(F.max("at")).first()[0])
        is_silent = F.coalesce(
            F.coalesce("next", stream_time) - F.col("last") > threshold_micros,
            F.lit(False),
        )
        alerts_df = timeline_df.filter(
            is_silent & (F.isnotnull("next") | ~F.col("alerted"))
        ).select(
            *SERIES_KEY,
            F.timestamp_micros("last").alias("last_seen_ts"),
            F.timestamp_micros("next").alias("resumed_ts"),
        )
        output_df = alerts_df.withColumn("last_seen_date", to_utc_date("last_seen_ts"))
        upsert(
            output_df,
            output,
            [*SERIES_KEY, "last_seen_ts"],
            ["resumed_ts"],
            ["last_seen_date"],
        )
        state_columns = {
            "first": F.lit(None).cast("long"),
            "alerted": F.col("alerted") | is_silent,
        }
        last_seen_state.save(
            batch_id,
            timeline_df.filter("next IS NULL").withColumns(state_columns).drop("next"),
        )

    return start_foreach_batch(arrivals_df, process_batch, progress, every)


def start_reject_rates(
    readings: DataFrame,
    stations: DataFrame,
    output: str,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count readings and rejects in one-hour windows of ingest time that slide by 15 minutes.

    Each micro-batch adds its counts to the stored totals. No state is held in memory between batches, so there
    is no watermark, and a message is counted no matter how late or early its timestamp is.
    """
    reject_reason = F.col("reject_reason")
    ingest_micros = F.unix_micros("ingest_ts")
    slide_micros = to_micros(timedelta(minutes=15))
    window_starts = F.array(
        *(
            F.timestamp_micros(
                ingest_micros
                - F.pmod(ingest_micros, F.lit(slide_micros))
                - i * slide_micros
            )
            for i in range(4)
        )
    )
    count_exprs = {
        "n_messages": F.count("*"),
        "n_rejected": F.count(reject_reason),
        "n_stale": F.count_if(reject_reason == "stale"),
        "n_unknown": F.count_if(reject_reason == "unknown_station"),
    }
    derived_columns = {
        "reject_share": F.col("n_rejected") / F.col("n_messages"),
        "window_month": F.trunc(to_utc_date("window_start"), "month"),
    }

    def merge_counts(df: DataFrame) -> DataFrame:
        # Avoid double counting on retry: a stored row with this micro-batch's ID already includes its counts.
        grouped = last_per_key(df, ["window_start", "batch"], ["n_messages"]).groupBy(
            "window_start"
        )
        totals_df = grouped.agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.max("batch").alias("batch"),
        )
        return totals_df.withColumns(derived_columns)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        grouped = batch.withColumn("window_start", F.explode(window_starts)).groupBy(
            "window_start"
        )
        counts_df = grouped.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        updates_df = counts_df.withColumns(
            {"batch": F.lit(batch_id).cast("long"), **derived_columns}
        )
        merge_into(updates_df, output, ["window_month"], merge_counts)

    validated_df = (
        validate(readings, stations)
        .select("ingest_ts", reject_reason)
        .filter("ingest_ts IS NOT NULL")
    )
    return start_foreach_batch(validated_df, process_batch, progress, every)


class _OpenHourState:
    """Deduplication state for the measurement hours that can still receive fresh points.

    Hours close based on ingest time, so a future-dated reading can't close one early. Closed hours are evicted
    to an archive, which is read only when a message was delayed in the log itself.
    """

    def __init__(self, progress: str) -> None:
        self._points = TableState(f"{progress}/open_hours")
        self._bounds = ScalarState(f"{progress}/first_open_hour")
        self._archive = f"{progress}/closed_hours"

    def advance(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Update the state and return all points of at least the hours in `batch`; see `_deduplicate_with_state`."""
        spark = batch.sparkSession
        record_hour = to_epoch_hour(F.col("record_time"))
        oldest_fresh_hour = to_epoch_hour(to_utc_ntz("ingest_ts") - F.lit(MAX_AGE))
        min_hour, first_open_hour = batch.agg(
            F.min(record_hour), F.max(oldest_fresh_hour)
        ).first()
        prev_open_hour = self._bounds.load(spark, batch_id).get(
            "hour", _MIN_HOUR_NUMBER
        )
        min_hour, first_open_hour = (
            (prev_open_hour, prev_open_hour)
            if min_hour is None
            else (min_hour, max(first_open_hour, prev_open_hour))
        )
        self._bounds.save(spark, batch_id, {"hour": first_open_hour})

        state_df = self._points.load(batch_id, batch)
        partition_columns = {"day": F.floor(record_hour / 24)}
        if min_hour < prev_open_hour:
            archived_df = read_appended_batches(
                batch.withColumns(partition_columns), self._archive, before=batch_id
            )
            state_df = state_df.unionByName(
                archived_df.filter(F.col("day") >= min_hour // 24).drop("day")
            )
        deduplicated_df = checkpoint(_deduplicate_with_state(state_df, batch))
        evicted_df = deduplicated_df.filter(
            (record_hour < first_open_hour)
            & (F.col("is_new") | (record_hour >= prev_open_hour))
        ).select(*batch.columns)
        run_concurrently(
            spark,
            lambda: append_batch_idempotent(
                rebalance_for_write(evicted_df.withColumns(partition_columns), ["day"]),
                self._archive,
                batch_id,
                ["day"],
            ),
            lambda: self._points.save(
                batch_id,
                deduplicated_df.filter(record_hour >= first_open_hour).select(
                    *batch.columns
                ),
            ),
        )
        return deduplicated_df


def _filter_plausible_record_times(points: DataFrame) -> DataFrame:
    return measured_points(points).filter(
        F.col("record_time") <= to_utc_ntz("ingest_ts") + F.lit(MAX_LEAD)
    )


def _select_fresh_levels(points: DataFrame) -> DataFrame:
    fresh_df = measured_points(points).filter(DEFAULT_FRESHNESS.is_fresh())
    return fresh_df.select(*SERIES_KEY, "record_time", "measurement", *ARRIVAL_ORDER)


def _deduplicate_with_state(
    state_df: DataFrame, batch: DataFrame, together: Sequence[str] = ()
) -> DataFrame:
    """Return the first point per station and record time, with `is_new` marking those from this micro-batch."""
    points = state_df.withColumn("is_new", F.lit(False)).unionByName(
        batch.withColumn("is_new", F.lit(True))
    )
    return first_per_key(
        points,
        [*SERIES_KEY, "record_time"],
        ["is_new", *ARRIVAL_ORDER],
        together=together,
    )


def _drop_out_of_order_points(deduplicated_df: DataFrame) -> DataFrame:
    """Keep only the points that arrived before every point of the same station with a later record time."""
    record_time_desc = -ntz_to_micros(F.col("record_time"))
    keyed_df = deduplicated_df.withColumns(
        {"_back": record_time_desc, "_arrival": F.struct("is_new", *ARRIVAL_ORDER)}
    )
    min_arrival_df = with_running_aggregate(
        keyed_df,
        SERIES_KEY,
        "_back",
        [-time_block(deduplicated_df)],
        F.min,
        "_arrival",
        "_rival",
    )
    return min_arrival_df.filter("_rival IS NULL OR _arrival < _rival").select(
        *deduplicated_df.columns
    )
