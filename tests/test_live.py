"""Tests for the streaming application and deduplicator across micro-batches."""

import json
import threading
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stillwell.functions.clock import MICROS_PER_DAY
from stillwell.operators.cleaning import Freshness
from stillwell.operators.feeds import delimited_versions
from stillwell.operators.maintenance import (
    select_quarantined_readings,
    retry_quarantined_readings,
)
from stillwell.operators.stations import get_current_stations
from stillwell.plans.live import (
    clean_feeds_wall_clock,
    deduplicate_point_stream,
    key_line_feeds,
)
from stillwell.schemas import MESSAGE_SCHEMA, POINT_SCHEMA
from stillwell.sources import folders
from stillwell.sources.broker import points_to_records, records_to_feeds
from stillwell.sources.landing import read_raw_table, start_landing_load
from stillwell.sources.message_tables import read_messages
from stillwell.sources.replay import Replay
from stillwell.sources.tables import (
    DELIMITED_TABLES,
    JSON_TABLES,
    stream_feeds,
    stream_table,
)
from stillwell.streaming.dedup import Deduplicator, read_published, start_dedup
from stillwell.streaming.live import (
    start_application,
    start_delivery,
    start_formatting,
    start_relay,
)
from stillwell.streaming.running import run_until_stopped
from stillwell.streaming.station_table import read_station_table, start_station_table
from stillwell.streaming.waiting_room import declare_caught_up
from tests.build import (
    make_json_batch,
    make_df,
    utc_timestamp,
    make_json_station,
    make_message,
    make_point,
    make_reading_line,
    make_station_line,
    values,
    write_tables,
)

BROKER_RECORD_SCHEMA = (
    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
)


def run_and_read_published(
    spark, inbox, start_query=start_application, tables=DELIMITED_TABLES, **options
):
    start_query(
        stream_feeds(spark, inbox.path, tables), inbox.output, inbox.progress, **options
    ).awaitTermination()
    return read_published(spark, f"{inbox.output}/points")


def test_reading_joins_station_version_as_of_ingest_time(spark, inbox):
    versions = [
        make_station_line("Au", 1, level1=100),
        make_station_line("Au", 3, level1=200),
        make_station_line("Au", 5, level1=" "),
    ]
    inbox.deliver(line_stations=versions, line_readings=[make_reading_line("Au", 0)])
    run_and_read_published(spark, inbox, start_formatting)
    inbox.deliver(
        line_readings=[make_reading_line("au", hour) for hour in (2, 3, 3, 6)]
    )
    points_df = run_and_read_published(spark, inbox, start_formatting)
    assert values(points_df, "ingest_ts", "level1") == [
        (utc_timestamp(2), 100),
        (utc_timestamp(3), 200),
        (utc_timestamp(3), 200),
    ]
    assert values(spark.read.parquet(f"{inbox.output}/rejects"), "reject_reason") == [
        "bad_station",
        "unknown_station",
    ]


def test_rejects_can_be_retried_once_their_station_is_known(spark, inbox):
    inbox.deliver(
        line_readings=[
            make_reading_line("Au", 0),
            make_reading_line("Au", 0, at=9),
            make_reading_line("Berg", 0),
        ]
    )
    run_and_read_published(spark, inbox)
    stations_df = get_current_stations(
        delimited_versions(
            make_df(spark, MESSAGE_SCHEMA, [make_station_line("Au", 20)])
        )
    )
    recovered_df, quarantined_df = retry_quarantined_readings(
        select_quarantined_readings(spark.read.parquet(f"{inbox.output}/rejects")),
        stations_df,
    )
    assert values(recovered_df, "name", "ingest_ts") == [("Au", utc_timestamp(0))]
    assert values(quarantined_df, "name") == ["Berg"]


def test_station_changelog_is_fully_retained_and_never_rewritten(spark, inbox):
    renames = [make_json_station("a", f"Name {hour}", hour) for hour in range(5)]
    deleted_station_changes = [
        make_json_station("b", "Gone", 0),
        make_json_station("b", None, 1, deleted=True),
    ]
    inbox.deliver(
        json_stations=renames + deleted_station_changes,
        json_batches=[make_json_batch("a", (100, 1), at=100)],
    )
    run_and_read_published(spark, inbox, start_formatting, JSON_TABLES)
    state_files = set(inbox.folder.glob("progress/stations/**/*"))

    inbox.deliver(
        json_batches=[
            make_json_batch(station, (hour, 2), at=hour)
            for station in "ab"
            for hour in (0, 101)
        ]
    )
    points_df = run_and_read_published(spark, inbox, start_formatting, JSON_TABLES)
    assert values(points_df, "station_key") == ["GONE", "NAME 0", "NAME 4", "NAME 4"]
    assert (
        state_files and set(inbox.folder.glob("progress/stations/**/*")) == state_files
    )


@pytest.mark.parametrize("micro_batches", [[(60, 5)], [(60,), (5,)]])
def test_very_late_reading_joins_historical_station_version(
    spark, inbox, micro_batches
):
    inbox.deliver(
        line_stations=[
            make_station_line("Au", 0, level1=100),
            make_station_line("Au", 10, level1=200),
        ]
    )
    for hours in micro_batches:
        inbox.deliver(line_readings=[make_reading_line("Au", hour) for hour in hours])
        points_df = run_and_read_published(spark, inbox)
    assert values(points_df, "ingest_ts", "level1") == [
        (utc_timestamp(5), 100),
        (utc_timestamp(60), 200),
    ]


def test_readings_are_buffered_until_station_feed_catches_up(spark, inbox):
    def run_and_collect():
        return values(
            run_and_read_published(spark, inbox, start_formatting, hold=True),
            "ingest_ts",
            "level1",
        )

    inbox.deliver(line_readings=[make_reading_line("Au", hour) for hour in (5, 7, 9)])
    assert run_and_collect() == []
    inbox.deliver(
        line_stations=[make_station_line("Au", 0, level1=100), make_message(None, at=7)]
    )
    assert run_and_collect() == [(utc_timestamp(5), 100)]
    inbox.deliver(line_stations=[make_station_line("Au", 7, level1=200)])
    declare_caught_up(spark, inbox.progress, until=utc_timestamp(9))
    assert run_and_collect() == [(utc_timestamp(5), 100), (utc_timestamp(7), 200)]
    declare_caught_up(spark, inbox.progress)
    assert run_and_collect() == [
        (utc_timestamp(5), 100),
        (utc_timestamp(7), 200),
        (utc_timestamp(9), 200),
    ]
    assert spark.read.parquet(f"{inbox.progress}/held/3-*").isEmpty()
    assert not list(inbox.folder.glob("output/rejects/feed=*"))


def test_backlog_is_processed_in_multiple_micro_batches(spark, inbox):
    for hour in range(3):
        inbox.deliver(
            line_readings=[make_reading_line("Au", hour)],
            line_stations=[make_station_line(["X", "Y", "Au"][hour])],
        )
    feeds = stream_feeds(spark, inbox.path, DELIMITED_TABLES, batch_bytes=1)
    start_formatting(feeds, inbox.output, inbox.progress).awaitTermination()
    assert values(read_published(spark, f"{inbox.output}/points"), "batch") == [0, 1, 2]


def test_history_suppresses_duplicates_until_it_expires(spark, inbox):
    history_df = make_df(
        spark,
        POINT_SCHEMA,
        [
            make_point("Au", 30, at=0),
            make_point("Au", 31, at=1),
            make_point("Au", None, at=0),
        ],
    )
    inbox.deliver(line_stations=[make_station_line("Au")])
    inbox.deliver(
        line_readings=[
            make_reading_line("Au", 30, at=20),
            make_reading_line("Au", 30, at=25),
            make_reading_line("Au", 50),
        ]
    )
    assert values(
        run_and_read_published(spark, inbox, history=history_df), "ingest_ts"
    ) == [utc_timestamp(25), utc_timestamp(50)]
    inbox.deliver(line_readings=[make_reading_line("Au", 31, at=3)])
    assert values(
        run_and_read_published(spark, inbox, history=history_df), "ingest_ts"
    ) == [utc_timestamp(3), utc_timestamp(25), utc_timestamp(50)]


def test_wall_clock_job_checks_freshness_at_processing_time(spark, tmp_path):
    now_hours = (datetime.now(UTC) - utc_timestamp()) / timedelta(hours=1)
    readings = [
        make_reading_line("Au", now_hours - age, level=age) for age in (9, 7, -1)
    ]
    tables = write_tables(
        tmp_path, line_stations=[make_station_line("Au")], line_readings=readings
    )
    assert values(clean_feeds_wall_clock(spark, tables, slices=1), "measurement") == [
        -1,
        7,
    ]


def test_micro_batch_retry_after_partial_write_is_idempotent(spark, inbox, monkeypatch):
    inbox.deliver(
        line_stations=[make_station_line("Au")],
        line_readings=[make_reading_line("Au", 0, level=1)],
    )
    run_and_read_published(spark, inbox)
    inbox.deliver(
        line_readings=[
            make_reading_line("Au", 0, level=2, at=1),
            make_reading_line("Au", 1, level=3),
        ]
    )
    inbox.deliver(line_readings=[make_reading_line("Au", 30, level=4)])
    original_move = folders.move

    def move_one_file_and_fail(*args):
        original_move(*args)
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "move", move_one_file_and_fail)
        run_and_read_published(spark, inbox)
    assert values(run_and_read_published(spark, inbox), "measurement") == [1, 3, 4]

    with pytest.raises(StreamingQueryException, match="another progress folder"):
        start_application(
            stream_feeds(spark, inbox.path), inbox.output, f"{inbox.progress}-new"
        ).awaitTermination()


def test_wall_clock_query_runs_until_stop_is_requested(spark, inbox):
    now_hours = (datetime.now(UTC) - utc_timestamp()) / timedelta(hours=1)
    inbox.deliver(line_stations=[make_station_line("Au")])
    feeds = stream_feeds(spark, inbox.path, DELIMITED_TABLES)
    query = start_application(
        feeds,
        inbox.output,
        inbox.progress,
        Freshness(wall_clock=True),
        timedelta(seconds=0.2),
    )
    query.processAllAvailable()
    for age in (9, 7):
        inbox.deliver(
            line_readings=[make_reading_line("Au", now_hours - age, level=age)]
        )
        time.sleep(0.5)
        query.processAllAvailable()
    stop_event = threading.Event()
    stop_event.set()
    run_until_stopped(query, stop_event)

    assert not query.isActive and query.exception() is None
    assert values(read_published(spark, f"{inbox.output}/points"), "measurement") == [7]
    assert len(list(inbox.folder.glob("output/points/_clocks/*"))) == 2


def test_dedup_state_survives_restarts_and_expires(spark, inbox):
    deduplicator = Deduplicator(inbox.output)

    def publish(*points):
        inbox.deliver(point_log=list(points))
        start_dedup(
            stream_table(spark, inbox.path, "point_log"), deduplicator, inbox.progress
        ).awaitTermination()
        return values(
            read_published(spark, inbox.output).filter("name = 'A'"),
            "feed",
            "measurement",
        )

    initial_rows = [("delimited", 1), ("json", 1)]
    assert (
        publish(make_point("A", 0, 1.0), make_point("A", 0, 1.0, feed="json"))
        == initial_rows
    )
    assert publish(make_point("B", 48), make_point("A", 0, 2.0, at=24)) == initial_rows
    late_duplicates = [
        make_point("A", 0, 3.0, at=24, feed=feed) for feed in ("delimited", "json")
    ]
    assert publish(make_point("B", 49), *late_duplicates) == [
        ("delimited", 1),
        ("delimited", 3),
        ("json", 1),
    ]
    assert (
        deduplicator.remembered(
            make_df(spark, POINT_SCHEMA, [make_point("A", 0, at=200)]), batch_id=3
        )
        is None
    )


@pytest.mark.parametrize("slices", [1, 2, 8])
def test_dedup_state_expiry_is_independent_of_batch_boundaries(spark, tmp_path, slices):
    points = [
        make_point("A", 0),
        make_point("B", 48),
        make_point("A", 0, at=20),
        make_point("B", 49),
        *[make_point("A", 0, at=21)] * 2,
    ]
    tables = write_tables(tmp_path, point_log=points)
    assert values(deduplicate_point_stream(spark, tables, slices=slices), "seq") == [
        0,
        1,
        3,
        4,
    ]


@pytest.mark.parametrize("slices", [1, 3])
def test_rows_older_than_state_retention_are_each_published_once(
    spark, tmp_path, slices
):
    tables = write_tables(
        tmp_path,
        point_log=[make_point("B", 100), make_point("A", 0), make_point("A", 0, at=1)],
    )
    assert values(deduplicate_point_stream(spark, tables, slices=slices), "seq") == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("year", [-3, 999, 12_000])
def test_deduplicates_points_with_extreme_ingest_years(spark, tmp_path, year):
    deduplicator = Deduplicator(f"{tmp_path}/points")
    point_df = make_df(
        spark,
        POINT_SCHEMA,
        [
            make_point(
                "A", 0, feed="a/b", ingest_ts=(year - 1970) * 365 * MICROS_PER_DAY
            )
        ],
    )
    for batch_id in range(2):
        deduplicator.publish(point_df, batch_id)
    assert read_published(spark, deduplicator.output).count() == 1


def test_dedup_state_scan_is_pruned_to_unexpired_days_and_batch_hours(spark, tmp_path):
    deduplicator = Deduplicator(f"{tmp_path}/points")
    deduplicator.publish(
        make_df(spark, POINT_SCHEMA, [make_point("A", 24 * day) for day in range(30)]),
        0,
    )
    batch_with_old_row_df = make_df(
        spark, POINT_SCHEMA, [make_point("A", 0), make_point("A", 24 * 29)]
    )
    assert len(deduplicator.remembered(batch_with_old_row_df, 1).inputFiles()) == 3

    for batch_id in range(1, 5):
        deduplicator.publish(
            make_df(spark, POINT_SCHEMA, [make_point("A", 24 * 29 + batch_id)]),
            batch_id,
        )
    state_df = deduplicator.remembered(
        make_df(spark, POINT_SCHEMA, [make_point("A", 24 * 29 + 4)]), 5
    )
    assert len(state_df.collect()) == 1
    scan = state_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_replay_handles_many_batch_boundaries_and_deletes_staged_data(spark):
    log_df = spark.range(0, 3000, 100, numPartitions=10).withColumn(
        "nth", F.explode(F.lit([0, 1]))
    )
    with Replay({"log": log_df}, F.col("id"), range(1, 3000, 2)) as replay:
        for slice_index in replay:
            if slice_index == 100:
                break
        assert values(spark.read.parquet(f"{replay.inbox}/log/*"), "id") == [
            0,
            0,
            100,
            100,
            200,
            200,
        ]
    assert not folders.exists(spark, replay.inbox)


def test_delivered_messages_preserve_order_and_station_metadata(spark, inbox):
    inbox.deliver(
        json_stations=[
            make_json_station("a", "Au", level1=7.0),
            make_json_station("b", "AU"),
        ]
    )
    inbox.deliver(
        json_batches=[
            make_json_batch("a", (3, 3), (1, 4), at=4),
            make_json_batch("b", (9, 1), (2, 2), at=2),
        ]
    )
    run_and_read_published(spark, inbox, start_delivery, JSON_TABLES, buckets=3)
    inbox.deliver(json_batches=[make_json_batch("a", (0, 5), (1, 99), at=5)])
    run_and_read_published(spark, inbox, start_delivery, JSON_TABLES)
    received = values(
        read_messages(spark, f"{inbox.output}/messages"), "key_position", "msg_value"
    )
    assert [
        (position, json.loads(value)["measurement"]) for position, value in received
    ] == [(n, n) for n in range(1, 6)]
    assert [json.loads(value).get("level1") for _, value in received] == [
        None,
        None,
        7,
        7,
        7,
    ]
    assert len(list(inbox.folder.glob("output/messages/feed=json/*"))) == 1


def test_relay_sends_each_point_once_in_arrival_order(spark, inbox):
    def make_topic_stream(name, messages):
        rows = [
            {
                "key": m["msg_key"],
                "value": m["msg_value"],
                "partition": 0,
                "offset": n,
                "timestamp": m["ingest_ts"],
            }
            for n, m in enumerate(messages)
        ]
        make_df(spark, BROKER_RECORD_SCHEMA, rows).repartition(4).write.parquet(
            f"{inbox.folder}/{name}"
        )
        return spark.readStream.schema(BROKER_RECORD_SCHEMA).parquet(
            f"{inbox.folder}/{name}"
        )

    topics = {
        "json_stations": make_topic_stream(
            "stations", [make_message('{"name":"Au","mhw":250}', at=-1, key="a")]
        ),
        "json_batches": make_topic_stream(
            "batches",
            [
                make_json_batch("a", (90 - hour, hour), at=hour)
                for hour in [*range(20, 0, -1), 3]
            ],
        ),
    }
    sent_records = []
    query = start_relay(
        topics,
        {"json": "out"},
        lambda df: sent_records.extend(df.collect()),
        inbox.output,
        inbox.progress,
    )
    query.awaitTermination()
    assert [json.loads(record.value)["measurement"] for record in sent_records] == list(
        range(1, 21)
    )
    assert {
        (record.topic, record.key, json.loads(record.value)["mhw"])
        for record in sent_records
    } == {("out", b"AU", 250)}


def test_stale_change_does_not_restore_deleted_station(spark, inbox):
    def apply_changes(*changes):
        inbox.deliver(json_stations=list(changes))
        changelog_df = stream_table(spark, inbox.path, "json_stations")
        start_station_table(
            changelog_df, inbox.output, inbox.progress
        ).awaitTermination()
        return values(
            read_station_table(spark, inbox.output), "station_id", "name", "river"
        )

    create_event = make_json_station("a", "Au", 9, seq=1, river="Ems")
    assert apply_changes(create_event) == [("a", "Au", "Ems")]
    assert apply_changes(make_json_station("a", None, 2, seq=2, deleted=True)) == []
    assert apply_changes(create_event) == []
    assert apply_changes(make_json_station("a", "Aue", 1, seq=3)) == [
        ("a", "Aue", None)
    ]


def test_keyed_feed_assigns_each_key_to_one_bucket(spark, small_tables, tmp_path):
    key_line_feeds(spark, small_tables, str(tmp_path))
    key_bucket_pairs = values(
        spark.read.parquet(f"{tmp_path}/lines")
        .select("station_key", "key_bucket")
        .distinct()
    )
    assert len(dict(key_bucket_pairs)) == len(key_bucket_pairs)
    assert len({bucket for _, bucket in key_bucket_pairs}) > 1
    with pytest.raises(FileExistsError):
        key_line_feeds(spark, small_tables, str(tmp_path))


def test_landing_files_are_loaded_once_and_corrupt_records_are_kept(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = f"{tmp_path}/raw"
    (landing_dir / "portal").mkdir(parents=True)

    def load_file(filename, line):
        (landing_dir / "portal" / filename).write_text(line)
        start_landing_load(
            spark, str(landing_dir), ["portal"], table_path, f"{tmp_path}/progress"
        ).awaitTermination()
        return values(read_raw_table(spark, table_path))

    message = {
        "seq": 1,
        "msg_key": "",
        "msg_value": ' \x02\n"ß" ',
        "ingest_ts": "2024-03-09T01:00:00.000001+01:00",
    }
    expected_row = ("portal", 1, "", ' \x02\n"ß" ', utc_timestamp(microseconds=1), None)
    assert load_file("first.json", json.dumps(message)) == [expected_row]
    assert load_file("second.json", '{"seq": 2,') == [
        expected_row,
        ("portal", None, None, None, None, '{"seq": 2,'),
    ]


def test_broker_record_deserialization_and_serialization(spark):
    def make_records(*pairs):
        rows = [
            {
                "key": key,
                "value": value,
                "partition": partition,
                "offset": 5,
                "timestamp": utc_timestamp(),
            }
            for partition, (key, value) in enumerate(pairs)
        ]
        return make_df(spark, BROKER_RECORD_SCHEMA, rows)

    # Synthetic frame whose two length bytes are not valid UTF-8.
    station_payload = b"\x02\x01\x01\x01\x15\x96\x01" + "Öl;x;;;;;;;x;500000;0".encode()
    changes_df = make_records((b"a", b'{"name":"Au","lon":7}'), (b"a", None))
    versions_df = records_to_feeds(
        {
            "line_stations": make_records((None, station_payload)),
            "json_stations": changes_df,
        }
    ).versions
    assert values(versions_df, "station_ref", "lon", "deleted") == [
        ("a", 7, False),
        ("a", None, True),
        ("ÖL", 9, False),
    ]
    assert len(set(values(versions_df, "feed", "seq"))) == 3

    [(topic, key, value)] = values(
        points_to_records(
            make_df(spark, POINT_SCHEMA, [make_point("Öl", 0)]), {"delimited": "levels"}
        )
    )
    assert (topic, key) == ("levels", "ÖL".encode())
    expected_payload = {
        "feed": "delimited",
        "name": "Öl",
        "record_time": "2024-03-09T00:00:00",
        "measurement": 1,
    }
    assert json.loads(value) == expected_payload
