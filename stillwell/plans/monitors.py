"""Streaming monitors, run to completion over a replay of the stored logs in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stillwell.operators.feeds import delimited_readings, delimited_versions
from stillwell.operators.stations import get_current_stations
from stillwell.scratch import checkpoint
from stillwell.sources.replay import replay_by_arrival, resolve_replay_output
from stillwell.sources.sinks import read_or_empty
from stillwell.sources.sized_jobs import with_input_sizing
from stillwell.sources.tables import read_table, stream_table
from stillwell.streaming import monitors


def stream_latest_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Maintain a live table of each station's latest water level and warning stage."""
    return _run_monitor(
        spark,
        data_dir,
        monitors.start_latest_levels,
        monitors.LATEST_LEVEL_SCHEMA,
        output,
        slices,
    )


@with_input_sizing("point_log")
def stream_hourly_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Deduplicate fresh points as they arrive and aggregate them per station and event-time hour."""
    return _run_monitor(
        spark,
        data_dir,
        monitors.start_hourly_levels,
        monitors.HOURLY_LEVEL_SCHEMA,
        output,
        slices,
    )


@with_input_sizing("point_log")
def stream_warning_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Emit an alert whenever a station's warning stage rises or falls."""
    return _run_monitor(
        spark,
        data_dir,
        monitors.start_warning_changes,
        monitors.WARNING_CHANGE_SCHEMA,
        output,
        slices,
    )


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Open an alert when no data has arrived from a station for over 8 hours, and close it when data resumes."""
    return _run_monitor(
        spark,
        data_dir,
        monitors.start_silences,
        monitors.SILENCE_ALERT_SCHEMA,
        output,
        slices,
    )


@with_input_sizing("point_log")
def stream_cross_feed_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Join the two portals' readings on station and record time as they arrive."""
    return _run_monitor(
        spark,
        data_dir,
        monitors.start_feed_pairs,
        monitors.FEED_PAIR_SCHEMA,
        output,
        slices,
    )


def stream_reject_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Track the delimited feed's reject rate over a one-hour sliding window to detect portal failures quickly."""
    stations = checkpoint(
        get_current_stations(
            delimited_versions(read_table(spark, data_dir, "line_stations"))
        )
    )

    def start_query(
        messages: DataFrame, table_path: str, checkpoint_dir: str
    ) -> StreamingQuery:
        return monitors.start_reject_rates(
            delimited_readings(messages), stations, table_path, checkpoint_dir
        )

    return _run_monitor(
        spark,
        data_dir,
        start_query,
        monitors.REJECT_RATE_SCHEMA,
        output,
        slices,
        "line_readings",
    )


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, str, str], StreamingQuery],
    schema: str,
    output: str | None,
    slices: int | None,
    source: str = "point_log",
) -> DataFrame:
    """Run `start(stream, table_path, checkpoint_dir)` over the `source` log and return its output table."""
    output = resolve_replay_output(spark, output)
    replay = replay_by_arrival(spark, data_dir, (source,), slices)
    stream = stream_table(spark, replay.inbox, source)
    replay.run(lambda: start(stream, f"{output}/table", f"{output}/progress"))
    return read_or_empty(spark, f"{output}/table", schema)
