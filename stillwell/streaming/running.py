"""Helpers for starting and stopping streaming queries.

Every job takes a durable checkpoint directory to resume from (`checkpoint_dir` or `progress`) and a trigger
interval (`trigger_interval` or `every`). With an interval of None, it processes the available input and stops.
"""

import signal
import threading
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start_parquet_append(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    partition_by: Sequence[str],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return (
        _build_stream_writer(stream_df, checkpoint_dir, trigger_interval)
        .format("parquet")
        .partitionBy(*partition_by)
        .start(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Call `handler(batch_df, batch_id)` on every micro-batch, caching the batch for the duration of the call.

    After a failure Spark replays the last micro-batch with the same ID, so the handler must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return (
        _build_stream_writer(stream_df, checkpoint_dir, trigger_interval)
        .foreachBatch(process_cached_batch)
        .start()
    )


def run_until_stopped(
    query: StreamingQuery, stop_event: threading.Event | None = None
) -> None:
    """Block until the query terminates or `stop_event` is set. By default, SIGTERM and SIGINT set the event.

    Shutdown is graceful: the micro-batch in progress is allowed to finish first.
    """
    if stop_event is None:
        stop_event = threading.Event()
        for signum in (signal.SIGTERM, signal.SIGINT):
            signal.signal(signum, lambda *_: stop_event.set())
    while not stop_event.is_set():
        if query.awaitTermination(0.2):
            return
    completed_batch_id = last_batch_id(query)
    while (
        query.status["isTriggerActive"] and last_batch_id(query) == completed_batch_id
    ):
        if query.awaitTermination(0.05):
            return
    query.stop()


def last_batch_id(query: StreamingQuery) -> int:
    """Return the ID of the last micro-batch with input completed in this run of the query, or -1 if none."""
    return max(
        (
            report["batchId"]
            for report in query.recentProgress
            if "addBatch" in report["durationMs"]
        ),
        default=-1,
    )


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_interval: timedelta | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{checkpoint_dir}/query"
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
    )
