"""Streaming cleaning jobs, run to completion over a replay of the stored logs.

Each job is restarted for every slice of the replay and resumes from its checkpoint. The
`stillwell live` command runs the same jobs continuously on incoming files.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwell.functions.clock import to_micros
from stillwell.operators.cleaning import Freshness
from stillwell.operators.dedup import dedup_within_horizon
from stillwell.operators.feeds import RawFeeds
from stillwell.operators.stations import get_current_stations
from stillwell.schemas import (
    DELIMITED_COLUMNS,
    JSON_COLUMNS,
    POINT_SCHEMA,
    POINT_COLUMNS,
)
from stillwell.sources.replay import (
    Replay,
    arrival_position,
    replay_by_arrival,
    replay_by_offset,
    resolve_replay_output,
)
from stillwell.sources.sinks import read_or_empty, write_table
from stillwell.sources.sized_jobs import with_input_sizing
from stillwell.sources.tables import (
    DELIMITED_TABLES,
    JSON_TABLES,
    RAW_TABLES,
    READING_TABLES,
    STATION_TABLES,
    read_feeds,
    read_table,
    stream_feeds,
    stream_table,
)
from stillwell.streaming import live
from stillwell.streaming.dedup import Deduplicator, read_published, start_dedup
from stillwell.streaming.running import last_batch_id
from stillwell.streaming.station_table import read_station_table, start_station_table
from stillwell.streaming.waiting_room import declare_caught_up

STOP_TIME = datetime(2024, 10, 27, 12, tzinfo=UTC)
STATIONS_LAG_FROM = datetime(2024, 10, 26, tzinfo=UTC)


def key_line_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Publish the raw delimited readings and stations as two text feeds keyed by station name."""
    output = _run_feed_replay(
        spark, data_dir, DELIMITED_TABLES, live.start_keying, output, slices
    )
    return read_or_empty(spark, f"{output}/lines", live.KEYED_LINE_SCHEMA)


@with_input_sizing(*DELIMITED_TABLES)
def format_line_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Join delimited readings to the live station table and publish the valid, fresh points, keeping duplicates."""
    output = _run_feed_replay(
        spark, data_dir, DELIMITED_TABLES, live.start_formatting, output, slices
    )
    return read_published(spark, f"{output}/points").select(*DELIMITED_COLUMNS)


@with_input_sizing(*JSON_TABLES)
def format_json_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Split JSON batches, join them to the live station table and publish the valid, fresh points."""
    output = _run_feed_replay(
        spark, data_dir, JSON_TABLES, live.start_formatting, output, slices
    )
    return read_published(spark, f"{output}/points").select(*JSON_COLUMNS)


@with_input_sizing(*RAW_TABLES)
def run_all_feeds_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Run the full application, turning four raw streams into two clean, geolocated, deduplicated point feeds."""
    output = _run_feed_replay(
        spark, data_dir, RAW_TABLES, live.start_application, output, slices
    )
    return read_published(spark, f"{output}/points").select(*POINT_COLUMNS)


@with_input_sizing(*RAW_TABLES)
def clean_feeds_wall_clock(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Run the full application with freshness measured against processing time, as in production.

    On an old log, only readings dated far in the future pass; the rest are quarantined as stale.
    """

    def start_query(
        feeds: RawFeeds, output: str, checkpoint_dir: str
    ) -> StreamingQuery:
        return live.start_application(
            feeds, output, checkpoint_dir, Freshness(wall_clock=True)
        )

    output = _run_feed_replay(spark, data_dir, RAW_TABLES, start_query, output, slices)
    return read_published(spark, f"{output}/points").select(*POINT_COLUMNS)


@with_input_sizing(*RAW_TABLES)
def clean_feeds_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Clean and deduplicate both reading streams against a static snapshot of the stations."""
    stations = get_current_stations(
        read_feeds(spark, data_dir, STATION_TABLES).versions
    )

    def start_query(
        feeds: RawFeeds, output: str, checkpoint_dir: str
    ) -> StreamingQuery:
        return live.start_snapshot_cleaning(
            feeds.readings, stations, output, checkpoint_dir
        )

    output = _run_feed_replay(
        spark, data_dir, READING_TABLES, start_query, output, slices
    )
    return read_published(spark, f"{output}/points").select(*POINT_COLUMNS)


@with_input_sizing(*RAW_TABLES)
def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_time: datetime = STOP_TIME,
) -> DataFrame:
    """Simulate restarts: run the application up to `stop_time`, then on the remaining input, then with no new input.

    `run_no` identifies the run that published each point. The points match those of an uninterrupted run.
    """
    output = resolve_replay_output(spark, output)
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    with Replay(tables, arrival_position(), [_to_replay_position(stop_time)]) as replay:
        start_query = partial(
            live.start_application,
            stream_feeds(spark, replay.inbox),
            output,
            f"{output}/progress",
        )
        last_batch_ids = [_drain_query(start_query()) for _ in replay]
        _drain_query(start_query())
    return _read_points_with_run_number(spark, output, *last_batch_ids)


@with_input_sizing(*RAW_TABLES)
def hold_readings_for_stations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lag_from: datetime = STATIONS_LAG_FROM,
) -> DataFrame:
    """Simulate lagging station streams, buffering readings until the stations catch up instead of rejecting them.

    The first run receives all readings, but only the station changes before `lag_from`. The second receives the
    remaining changes. Before the third, the stations are marked as caught up. `run_no` identifies the run that
    published each point.
    """
    output = resolve_replay_output(spark, output)
    is_late = dict.fromkeys(
        STATION_TABLES, arrival_position() >= _to_replay_position(lag_from)
    )
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    flagged_tables = {
        name: df.withColumn("late", is_late.get(name, F.lit(False)))
        for name, df in tables.items()
    }
    with Replay(flagged_tables, F.col("late").cast("int"), [1]) as replay:
        feeds = stream_feeds(spark, replay.inbox)
        checkpoint_dir = f"{output}/progress"
        start_query = partial(
            live.start_application, feeds, output, checkpoint_dir, hold=True
        )
        last_batch_ids = [_drain_query(start_query()) for _ in replay]
        declare_caught_up(spark, checkpoint_dir)
        _drain_query(start_query())
    return _read_points_with_run_number(spark, output, *last_batch_ids)


@with_input_sizing("point_log", *RAW_TABLES)
def start_live_from_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
    history: str | None = None,
) -> DataFrame:
    """Cut over to the live application without republishing points that consumers already have.

    `history` is the path of the previous system's point table. By default, the deduplicated point log is written
    out and used instead.
    """
    output = resolve_replay_output(spark, output)
    if history is None:
        history = f"{output}/history"
        write_table(
            dedup_within_horizon(read_table(spark, data_dir, "point_log")), history
        )
    start_query = partial(
        live.start_application, history=spark.read.schema(POINT_SCHEMA).parquet(history)
    )
    _run_feed_replay(spark, data_dir, RAW_TABLES, start_query, output, slices)
    return read_published(spark, f"{output}/points").select(*POINT_COLUMNS)


@with_input_sizing("point_log")
def deduplicate_point_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Stream the point log in offset order, dropping duplicates within 24 hours before or after a published point."""
    output = resolve_replay_output(spark, output)
    replay = replay_by_offset(spark, data_dir, "point_log", slices)
    points = stream_table(spark, replay.inbox, "point_log")
    replay.run(
        lambda: start_dedup(
            points, Deduplicator(f"{output}/points"), f"{output}/progress"
        )
    )
    return read_published(spark, f"{output}/points").select(*POINT_COLUMNS)


def upsert_station_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Stream the JSON station changelog in offset order and upsert it into a table of current stations."""
    output = resolve_replay_output(spark, output)
    replay = replay_by_offset(spark, data_dir, "json_stations", slices)
    changelog = stream_table(spark, replay.inbox, "json_stations")
    replay.run(
        lambda: start_station_table(
            changelog, f"{output}/stations", f"{output}/progress"
        )
    )
    return read_station_table(spark, f"{output}/stations")


def _run_feed_replay(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...],
    start: Callable[[RawFeeds, str, str], StreamingQuery],
    output: str | None,
    slices: int | None,
) -> str:
    """Run `start(feeds, output, checkpoint_dir)` over the tables, aligned by arrival time; return the output path."""
    output = resolve_replay_output(spark, output)
    replay = replay_by_arrival(spark, data_dir, tables, slices)
    feeds = stream_feeds(spark, replay.inbox, tables)
    replay.run(lambda: start(feeds, output, f"{output}/progress"))
    return output


def _to_replay_position(timestamp: datetime) -> int:
    return to_micros(timestamp - datetime.fromtimestamp(0, UTC))


def _drain_query(query: StreamingQuery) -> int:
    query.awaitTermination()
    return last_batch_id(query)


def _read_points_with_run_number(
    spark: SparkSession, output: str, first_end: int, second_end: int
) -> DataFrame:
    run_no = (
        F.when(F.col("batch") <= first_end, 1)
        .when(F.col("batch") <= second_end, 2)
        .otherwise(3)
    )
    return read_published(spark, f"{output}/points").select(
        *POINT_COLUMNS, run_no.alias("run_no")
    )
