"""Streaming pipelines that validate raw feeds, enrich points with station data and quarantine rejected readings.

The output directory contains one table per feed in `points/feed=<feed>`, and the rejects in `rejects/feed=<feed>`.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwell.actions import run_concurrently
from stillwell.operators.cleaning import (
    DEFAULT_FRESHNESS,
    Freshness,
    flag_stale,
    select_rejected_readings,
    valid_points,
    with_current_station,
    with_reject_reason,
    with_station_as_of_ingest,
)
from stillwell.operators.feeds import READING_COLUMNS, RawFeeds
from stillwell.operators.lines import extract_keyed_readings, extract_keyed_stations
from stillwell.operators.rows import union_all
from stillwell.schemas import ARRIVAL_ORDER, STATION_ID_COLUMNS
from stillwell.scratch import checkpoint, temporary_tables
from stillwell.sources.broker import points_to_records, records_to_feeds
from stillwell.sources.message_tables import append_messages
from stillwell.sources.sinks import (
    append_batch_idempotent,
    key_bucket,
    read_appended_batches,
)
from stillwell.streaming.dedup import Deduplicator, publish_points
from stillwell.streaming.running import (
    BatchHandler,
    start_parquet_append,
    start_foreach_batch,
)
from stillwell.streaming.waiting_room import PendingReadingsBuffer

KEYED_LINE_SCHEMA = (
    "source STRING, seq BIGINT, station_key STRING, line STRING, ingest_ts TIMESTAMP"
)


def start_keying(
    feeds: RawFeeds,
    output: str,
    progress: str,
    buckets: int | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Key the delimited streams by station and write them to `lines/source=readings` and `lines/source=stations`."""
    keyed_streams = {
        "readings": extract_keyed_readings(feeds.line_readings),
        "stations": extract_keyed_stations(feeds.line_stations),
    }
    lines_df = union_all(
        df.withColumn("source", F.lit(source)) for source, df in keyed_streams.items()
    )
    bucketed_df = lines_df.withColumn(
        "key_bucket",
        key_bucket(lines_df.sparkSession, f"{output}/lines", "station_key", buckets),
    )
    return start_parquet_append(
        bucketed_df, f"{output}/lines", progress, ["source", "key_bucket"], every
    )


def start_formatting(
    feeds: RawFeeds,
    output: str,
    progress: str,
    freshness: Freshness = DEFAULT_FRESHNESS,
    every: timedelta | None = None,
    hold: bool = False,
) -> StreamingQuery:
    """Publish every valid, fresh reading, including duplicates, joined to its station as of ingest time.

    With `hold`, readings are buffered until their feed's station stream catches up; see `PendingReadingsBuffer`.
    """

    def publish(points_df: DataFrame, batch_id: int) -> None:
        publish_points(points_df, f"{output}/points", batch_id)

    return _start_with_live_stations(
        feeds, publish, output, progress, freshness, every, hold
    )


def start_application(
    feeds: RawFeeds,
    output: str,
    progress: str,
    freshness: Freshness = DEFAULT_FRESHNESS,
    every: timedelta | None = None,
    hold: bool = False,
    history: DataFrame | None = None,
    forward: BatchHandler | None = None,
) -> StreamingQuery:
    """Run the `start_formatting` pipeline and drop duplicates that arrive within 24 hours of a published point.

    `history` is a read-only table of points already delivered by a backfill or an earlier deployment. Duplicates
    of those points are dropped too. `forward` is called with the new points of each micro-batch.
    """
    deduplicator = Deduplicator(f"{output}/points", ARRIVAL_ORDER, history=history)

    def publish_and_forward(points_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(points_df.sparkSession) as materialize:
            deduplicated_df = materialize(deduplicator.unseen(points_df, batch_id))
            publish_points(deduplicated_df, deduplicator.output, batch_id)
            forward(deduplicated_df, batch_id)

    publish = publish_and_forward if forward else deduplicator.publish
    return _start_with_live_stations(
        feeds, publish, output, progress, freshness, every, hold
    )


def start_delivery(
    feeds: RawFeeds, output: str, progress: str, buckets: int | None = None, **options
) -> StreamingQuery:
    """Run `start_application` and also append each point, exactly once, to the `messages` table in `output`.

    Messages are written in arrival order within each station key.
    """

    def forward(points_df: DataFrame, batch_id: int) -> None:
        append_messages(points_df, f"{output}/messages", batch_id, buckets)

    return start_application(feeds, output, progress, forward=forward, **options)


def start_relay(
    topic_streams: Mapping[str, DataFrame],
    topic_by_feed: Mapping[str, str],
    send: Callable[[DataFrame], None],
    output: str,
    progress: str,
    **options,
) -> StreamingQuery:
    """Run `start_application` on broker records and pass the resulting points to `send` as broker records.

    Records are sent in arrival order within each key. Writes to the table in `output` are exactly-once. A broker
    can't roll back a failed micro-batch, so delivery to its consumers is at-least-once.
    """

    def forward(points_df: DataFrame, _: int) -> None:
        send(points_to_records(points_df, topic_by_feed))

    return start_application(
        records_to_feeds(topic_streams), output, progress, forward=forward, **options
    )


def start_snapshot_cleaning(
    readings: DataFrame,
    stations: DataFrame,
    output: str,
    progress: str,
    freshness: Freshness = DEFAULT_FRESHNESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Clean and deduplicate a stream of readings against a static snapshot of the current stations."""
    deduplicator = Deduplicator(f"{output}/points", ARRIVAL_ORDER)
    snapshot_df = checkpoint(stations)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Join inside the batch handler so that station columns aren't cached with every reading.
        validated_df = with_reject_reason(with_current_station(batch_df, snapshot_df))
        _publish_and_quarantine(validated_df, deduplicator.publish, output, batch_id)

    return start_foreach_batch(
        flag_stale(readings, freshness), process_batch, progress, every
    )


def _start_with_live_stations(
    feeds: RawFeeds,
    publish: BatchHandler,
    output: str,
    progress: str,
    freshness: Freshness,
    every: timedelta | None,
    hold: bool,
) -> StreamingQuery:
    """Process readings and station changes in one query, so that a single commit covers all inputs and outputs.

    The changelog is append-only and retained in full, so even a late reading joins to the station version as of
    its ingest time. Station changes may be arbitrarily far ahead of the readings, but may lag only with `hold`.
    """
    input_streams = [
        flag_stale(feeds.readings, freshness),
        feeds.versions.select(F.struct("*").alias("version")),
    ]
    changelog_path = f"{progress}/stations"
    pending_buffer = PendingReadingsBuffer(progress)
    if hold:
        input_streams.append(pending_buffer.station_progress(feeds))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_df = batch_df.filter("feed IS NOT NULL").select(*READING_COLUMNS)
        new_versions_df = batch_df.filter("version IS NOT NULL").select("version.*")
        if hold:
            readings_df = pending_buffer.released(readings_df, batch_df, batch_id)

        def append_station_changes() -> None:
            if not new_versions_df.isEmpty():
                append_batch_idempotent(
                    new_versions_df.hint("rebalance"), changelog_path, batch_id
                )

        def validate_and_publish() -> None:
            station_ids_df = readings_df.select(*STATION_ID_COLUMNS).distinct()
            stored_versions_df = read_appended_batches(
                new_versions_df, changelog_path, before=batch_id
            ).join(station_ids_df, list(STATION_ID_COLUMNS), "left_semi")
            validated_df = with_reject_reason(
                with_station_as_of_ingest(
                    readings_df, stored_versions_df.unionByName(new_versions_df)
                )
            )
            _publish_and_quarantine(validated_df, publish, output, batch_id)

        run_concurrently(
            batch_df.sparkSession, append_station_changes, validate_and_publish
        )

    return start_foreach_batch(union_all(input_streams), process_batch, progress, every)


def _publish_and_quarantine(
    validated_df: DataFrame, publish: BatchHandler, output: str, batch_id: int
) -> None:
    """Publish valid points and quarantine rejects. The station join is materialized because publishing rereads it."""
    spark = validated_df.sparkSession
    with temporary_tables(spark) as materialize:
        materialized_df = materialize(
            validated_df.withColumn(
                "payload", F.when(F.isnotnull("reject_reason"), F.col("payload"))
            )
        )
        run_concurrently(
            spark,
            lambda: publish(valid_points(materialized_df), batch_id),
            lambda: append_batch_idempotent(
                select_rejected_readings(materialized_df),
                f"{output}/rejects",
                batch_id,
                ["feed"],
            ),
        )
