"""The `stillwell` command-line interface."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stillwell.operators.cleaning import MAX_AGE, Freshness
from stillwell.plans import (
    audit,
    cleaning,
    dedup,
    estimates,
    live,
    maintenance,
    models,
    monitors,
    parsing,
    series,
    stations,
)
from stillwell.schemas import FEEDS, POINT_SCHEMA
from stillwell.session import build_session
from stillwell.sources import broker, point_tables
from stillwell.sources.compaction import TARGET_FILE_BYTES, compact_closed_days
from stillwell.sources.landing import start_landing_load
from stillwell.sources.sinks import KEY_BUCKETS_CONF, write_table
from stillwell.sources.tables import (
    RAW_TABLES,
    READING_TABLES,
    read_feeds,
    stream_feeds,
)
from stillwell.streaming.dedup import stream_published
from stillwell.streaming.live import start_application, start_delivery, start_relay
from stillwell.streaming.monitors import (
    start_feed_pairs,
    start_hourly_levels,
    start_latest_levels,
    start_silences,
    start_warning_changes,
)
from stillwell.streaming.running import run_until_stopped
from stillwell.streaming.waiting_room import declare_caught_up

BATCH_BYTES = 16 << 30
BATCH_RECORDS = 100_000_000
JOB_MODULES = (
    parsing,
    cleaning,
    dedup,
    live,
    maintenance,
    audit,
    stations,
    series,
    monitors,
    estimates,
    models,
)
MONITORS = {
    "latest-levels": start_latest_levels,
    "hourly-levels": start_hourly_levels,
    "warning-changes": start_warning_changes,
    "silences": start_silences,
    "feed-pairs": start_feed_pairs,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `plans` modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    else:
        spark = build_session(options.cores)
        if options.buckets:
            spark.conf.set(KEY_BUCKETS_CONF, options.buckets)
        options.action(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    if options.output and not output_kwargs:
        raise SystemExit(
            f"{options.job} stores nothing of its own; use --result to save what it returns"
        )
    result_df = job(spark, options.data, **output_kwargs)
    if options.result:
        write_table(result_df, options.result)
    else:
        result_df.show()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    point_tables.backfill(
        spark,
        read_feeds(spark, options.data),
        options.output,
        options.first_day,
        options.last_day,
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compact_closed_days(spark, options.points, options.file_bytes)


def _live(spark: SparkSession, options: argparse.Namespace) -> None:
    feeds = stream_feeds(
        spark,
        options.inbox,
        file_format=options.format,
        batch_bytes=options.batch_bytes,
    )
    start_fn = start_delivery if options.messages else start_application
    run_until_stopped(
        start_fn(
            feeds,
            options.output,
            options.progress,
            **_build_cleaning_kwargs(spark, options),
        )
    )


def _relay(spark: SparkSession, options: argparse.Namespace) -> None:
    batch_limits = dict.fromkeys(READING_TABLES, options.batch_records)
    read = partial(broker.read_topic, spark, options.servers)
    streams = {
        name: read(getattr(options, name), batch_limits.get(name))
        for name in RAW_TABLES
    }
    topic_by_feed = {feed: getattr(options, f"{feed}_points") for feed in FEEDS}
    send = partial(broker.send_records, servers=options.servers)
    run_until_stopped(
        start_relay(
            streams,
            topic_by_feed,
            send,
            options.output,
            options.progress,
            **_build_cleaning_kwargs(spark, options),
        )
    )


def _caught_up(spark: SparkSession, options: argparse.Namespace) -> None:
    declare_caught_up(spark, options.progress, options.feeds, options.until)


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    points = stream_published(spark, options.points, options.batch_bytes)
    run_until_stopped(
        MONITORS[options.kind](
            points, options.output, options.progress, every=options.every
        )
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    locations = options.landing, options.sources, options.output, options.progress
    run_until_stopped(
        start_landing_load(spark, *locations, options.every, options.batch_bytes)
    )


def _build_cleaning_kwargs(spark: SparkSession, options: argparse.Namespace) -> dict:
    return {
        "freshness": Freshness(options.max_age, options.zone, options.wall_clock),
        "every": options.every,
        "hold": options.hold,
        "history": (
            spark.read.schema(POINT_SCHEMA).parquet(options.history)
            if options.history
            else None
        ),
    }


def _make_duration_parser(unit: str) -> Callable[[str], timedelta]:
    def duration(text: str) -> timedelta:
        return timedelta(**{unit: float(text)})

    return duration


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stillwell", description="Clean and analyse river-gauge feeds on Spark."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    parser.add_argument(
        "--buckets", type=int, help="key buckets of the tables that this run creates"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, description: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--data", required=True, help="folder with the input tables"
    )

    streaming_args = argparse.ArgumentParser(add_help=False)
    streaming_args.add_argument("--output", required=True)
    streaming_args.add_argument(
        "--progress", required=True, help="durable folder from which the job resumes"
    )
    streaming_args.add_argument(
        "--every",
        type=_make_duration_parser("seconds"),
        metavar="SECONDS",
        help="keep running, at this interval",
    )

    file_source_args = argparse.ArgumentParser(add_help=False)
    file_source_args.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="leave input beyond this to later micro-batches",
    )

    cleaning_args = argparse.ArgumentParser(add_help=False)
    cleaning_args.add_argument(
        "--max-age",
        type=_make_duration_parser("hours"),
        default=MAX_AGE,
        metavar="HOURS",
    )
    cleaning_args.add_argument(
        "--zone",
        default="UTC",
        help="zone of the clock that record times are compared with",
    )
    cleaning_args.add_argument(
        "--wall-clock",
        action="store_true",
        help="take the age now, not at the message's timestamp",
    )
    cleaning_args.add_argument(
        "--hold",
        action="store_true",
        help="let readings wait until their stations have caught up",
    )
    cleaning_args.add_argument(
        "--history", help="a table of points that consumers already have"
    )

    subparsers.add_parser("list", help="name the ready-made jobs")

    run_cmd = add_command(
        "run", _run, "run a ready-made job over stored tables", table_args
    )
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_cmd.add_argument("--output", help="where the job keeps its tables or model")
    run_cmd.add_argument(
        "--result", help="write the returned rows here instead of showing the first few"
    )

    backfill_cmd = add_command(
        "backfill",
        _backfill,
        "build or replace arrival days of the point table",
        table_args,
    )
    backfill_cmd.add_argument("--output", required=True)
    backfill_cmd.add_argument("--first-day", type=date.fromisoformat)
    backfill_cmd.add_argument("--last-day", type=date.fromisoformat)

    compact_cmd = add_command(
        "compact", _compact, "merge the small files of closed arrival days"
    )
    compact_cmd.add_argument(
        "--points",
        required=True,
        help="the folder `points` in the application's output",
    )
    compact_cmd.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    live_cmd = add_command(
        "live",
        _live,
        "run the application on arriving files",
        streaming_args,
        file_source_args,
        cleaning_args,
    )
    live_cmd.add_argument(
        "--inbox",
        required=True,
        help=f"folder with the subfolders {', '.join(RAW_TABLES)}",
    )
    live_cmd.add_argument("--format", default="parquet", choices=("parquet", "json"))
    live_cmd.add_argument(
        "--messages",
        action="store_true",
        help="also deliver the points as ordered, keyed messages",
    )

    relay_cmd = add_command(
        "relay",
        _relay,
        "run the application between Kafka topics",
        streaming_args,
        cleaning_args,
    )
    relay_cmd.add_argument("--servers", required=True, metavar="HOST:PORT")
    relay_cmd.add_argument(
        "--batch-records",
        type=int,
        default=BATCH_RECORDS,
        help="most readings per micro-batch",
    )
    for name in (*RAW_TABLES, *(f"{feed}_points" for feed in FEEDS)):
        relay_cmd.add_argument(
            f"--{name.replace('_', '-')}", required=True, metavar="TOPIC"
        )

    caught_up_cmd = add_command(
        "caught-up",
        _caught_up,
        "release the readings that wait for a quiet station stream",
    )
    caught_up_cmd.add_argument(
        "--progress",
        required=True,
        help="the progress folder of the job that holds them",
    )
    caught_up_cmd.add_argument("--feeds", nargs="+", choices=FEEDS, default=FEEDS)
    caught_up_cmd.add_argument(
        "--until", type=datetime.fromisoformat, help="an instant; without it, for good"
    )

    monitor_cmd = add_command(
        "monitor",
        _monitor,
        "keep levels or alerts from the published points",
        streaming_args,
        file_source_args,
    )
    monitor_cmd.add_argument("kind", choices=MONITORS)
    monitor_cmd.add_argument(
        "--points",
        required=True,
        help="the folder `points` in the application's output",
    )

    load_cmd = add_command(
        "load",
        _load,
        "load JSON-lines files into one raw table",
        streaming_args,
        file_source_args,
    )
    load_cmd.add_argument(
        "--landing", required=True, help="folder with one subfolder per source"
    )
    load_cmd.add_argument("--sources", nargs="+", required=True)
    return parser
