"""Tests that runtime, disk and memory usage stay proportional to input size."""

from contextlib import ExitStack
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stillwell.operators.cleaning import with_station_as_of_ingest
from stillwell.operators.dedup import dedup_first, dedup_within_horizon
from stillwell.operators.feeds import RawFeeds
from stillwell.operators.joins import BROADCAST_BYTES_CONF
from stillwell.operators.rows import first_per_key, last_per_key
from stillwell.operators.series import build_level_series
from stillwell.plans import dedup, live, maintenance, models, monitors, parsing, series
from stillwell.schemas import (
    ARRIVAL_ORDER,
    DEDUP_KEY,
    MESSAGE_SCHEMA,
    POINT_SCHEMA,
    SENDER_KEY,
)
from stillwell.sizing import TASK_BYTES_CONF, sized_for
from stillwell.sources.broker import points_to_records
from stillwell.sources.message_tables import append_messages, read_messages
from stillwell.sources.replay import Replay
from stillwell.sources.sinks import insert_missing, read_or_empty
from stillwell.sources.tables import stream_feeds
from stillwell.streaming.live import start_application
from tests.build import (
    make_df,
    values_in_order,
    make_point,
    make_reading_line,
    make_station_line,
    values,
)
from tests.sizes import assert_tasks_scale_with_input

JOBS = [
    live.start_live_from_history,
    maintenance.merge_new_points,
    live.hold_readings_for_stations,
    live.resume_after_stop,
    live.run_all_feeds_live,
    live.clean_feeds_wall_clock,
    live.format_line_feed,
    live.format_json_feed,
    series.flood_episodes,
    parsing.publish_point_messages,
    maintenance.upsert_corrected_points,
    live.clean_feeds_stream,
    dedup.dedup_first_arrival,
    live.deduplicate_point_stream,
    monitors.stream_hourly_levels,
    monitors.stream_cross_feed_pairs,
    maintenance.refresh_point_metadata,
    models.score_sensor_anomalies,
    series.stuck_sensor_runs,
    monitors.stream_warning_changes,
    maintenance.backfill_feeds,
]


@pytest.mark.parametrize("job", JOBS)
def test_task_count_scales_with_input(spark, job, small_tables, settings, monkeypatch):
    assert_tasks_scale_with_input(spark, job, small_tables, settings, monkeypatch)


@pytest.fixture
def tasks_of_twenty_rows(settings):
    settings(
        {
            TASK_BYTES_CONF: "320",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def get_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_hot_keys_are_counted_per_file(spark, tmp_path, tasks_of_twenty_rows):
    path, rows = str(tmp_path / "messages"), []
    for batch_id, names in enumerate([["A", "B", None] * 2, ["A", None] * 12 + ["B"]]):
        batch_rows = [
            make_point(name, seq, seq=seq) for seq, name in enumerate(names, len(rows))
        ]
        rows += batch_rows
        append_messages(make_df(spark, POINT_SCHEMA, batch_rows), path, batch_id)
        messages = read_messages(spark, path)
        assert ("Join" in get_plan(messages)) == (batch_id == 1)
        assert values(messages, "seq", "key_position") == [
            (seq, sum(other["name"] == row["name"] for other in rows[: seq + 1]))
            for seq, row in enumerate(rows)
        ]


def test_forwarded_points_are_read_from_temp_table_that_is_cleaned_up(spark, inbox):
    files, level_sums = [], []

    def forward(points, _):
        files.extend(points.inputFiles())
        level_sums.append(points.agg(F.sum("measurement")).first()[0])

    inbox.deliver(
        line_stations=[make_station_line("Au")],
        line_readings=[make_reading_line("Au", 1, 7)] * 2,
    )
    start_application(
        stream_feeds(spark, inbox.path), inbox.output, inbox.progress, forward=forward
    ).awaitTermination()
    assert level_sums == [7]
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )


def resent_points(spark):
    """Build 12 stations with 4 readings each and one hot station with 40, duplicating each reading with a different level."""
    readings = [(f"Calm{number}", hour) for number in range(12) for hour in range(4)]
    readings += [("Busy", hour / 10) for hour in range(40)]
    return make_df(
        spark,
        POINT_SCHEMA,
        [
            make_point(*reading, level, at=4 + level)
            for level in (2.0, 1.0)
            for reading in readings
        ],
    )


def assert_only_hot_key_is_split(deduped_df, expected_level=1.0):
    rows = values(
        deduped_df.withColumn("task", F.spark_partition_id()),
        "station_key",
        "task",
        "measurement",
    )
    assert [row[2] for row in rows] == [expected_level] * 88
    stations = [station for station, _, _ in set(rows)]
    assert {station for station in stations if stations.count(station) > 1} == {"BUSY"}


def test_dedup_within_horizon_splits_only_hot_keys(spark, tasks_of_twenty_rows):
    assert_only_hot_key_is_split(
        dedup_within_horizon(resent_points(spark), order=ARRIVAL_ORDER)
    )


@pytest.mark.parametrize(("pick", "level"), [(first_per_key, 1.0), (last_per_key, 2.0)])
def test_first_and_last_per_key_split_only_hot_keys(
    spark, tasks_of_twenty_rows, pick, level
):
    assert_only_hot_key_is_split(
        pick(resent_points(spark), DEDUP_KEY, ARRIVAL_ORDER, together=SENDER_KEY), level
    )


def test_insert_missing_by_station_matches_anti_join(
    spark, tmp_path, tasks_of_twenty_rows
):
    def make_points_df(level, hours):
        readings = [
            *(("Busy", hour) for hour in hours),
            ("Calm", 0),
            ("Calm", level),
            (None, 0),
        ]
        return make_df(
            spark, POINT_SCHEMA, [make_point(*reading, level) for reading in readings]
        )

    path = str(tmp_path / "points")
    existing_df = make_points_df(1.0, range(15))
    new_df = make_points_df(2.0, range(10, 25))
    for df in (existing_df, new_df):
        insert_missing(df, path, DEDUP_KEY, ["feed"], together=SENDER_KEY)
    expected = existing_df.unionByName(
        new_df.join(existing_df, list(DEDUP_KEY), "left_anti")
    )
    assert values(read_or_empty(spark, path, POINT_SCHEMA)) == values(expected)


def test_multi_partition_log_is_replayed_without_shuffle(spark):
    with Replay(
        {"log": spark.range(120, numPartitions=12)}, F.col("id"), [60]
    ) as replay:
        assert list(replay) == [0, 1]
        by_file = spark.read.parquet(f"{replay.inbox}/log/*").groupBy(
            F.col("_metadata.file_path")
        )
        id_ranges = by_file.agg(F.min("id").alias("first"), F.max("id").alias("last"))
        assert values(id_ranges, "first", "last") == [
            (first, first + 9) for first in range(0, 120, 10)
        ]


def test_records_with_same_key_are_contiguous(spark):
    points = make_df(
        spark,
        POINT_SCHEMA,
        [make_point(name, hour) for hour in range(3) for name in "ABCDEF"],
    )
    keys = [
        bytes(row.key)
        for row in points_to_records(points, {"delimited": "points"}).collect()
    ]
    assert [len(list(group)) for _, group in groupby(keys)] == [3] * 6


def test_unchanged_station_versions_do_not_prevent_broadcast_join(spark, settings):
    settings({BROADCAST_BYTES_CONF: "2000"})
    levels = ["0"] * 10 + ["-0"] * 10 + ["7"] * 5 + ["0"] * 5
    feeds = RawFeeds(
        line_readings=make_df(
            spark,
            MESSAGE_SCHEMA,
            [make_reading_line("Au", hour) for hour in range(-1, 30)],
        ),
        line_stations=make_df(
            spark,
            MESSAGE_SCHEMA,
            [make_station_line("Au", hour, level) for hour, level in enumerate(levels)],
        ),
    )
    joined = with_station_as_of_ingest(feeds.readings, feeds.versions)
    assert "BroadcastHashJoin" in get_plan(joined)
    assert repr(values_in_order(joined, "station.level1")) == repr(
        [None, *values_in_order(feeds.versions, "level1")]
    )


def test_build_level_series_splits_only_hot_keys(spark, tasks_of_twenty_rows):
    assert_only_hot_key_is_split(build_level_series(resent_points(spark)))


def test_dedup_first_splits_only_hot_keys(spark, tasks_of_twenty_rows):
    assert_only_hot_key_is_split(dedup_first(resent_points(spark)))


def test_overlapping_jobs_restore_session_config(spark):
    original_conf = spark.conf.getAll
    with ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(sized_for(spark, 1 << 30))
        second_job.enter_context(sized_for(spark, 1 << 31))
        first_job.close()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "256"
    assert spark.conf.getAll == original_conf
