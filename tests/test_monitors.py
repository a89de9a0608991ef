"""Tests for monitor output and state across micro-batches. `test_jobs` checks the final tables."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from stillwell.operators.feeds import delimited_readings, delimited_versions
from stillwell.operators.stations import get_current_stations
from stillwell.plans.monitors import stream_reject_monitor
from stillwell.schemas import MESSAGE_SCHEMA
from stillwell.sources.sinks import read_or_empty
from stillwell.sources.tables import stream_table
from stillwell.streaming import monitors
from tests.build import (
    clock,
    make_df,
    utc_timestamp,
    make_point,
    make_reading_line,
    make_station_line,
    values,
    write_tables,
)


def make_monitor_runner(spark, inbox, start_query, schema, **options):
    """Return a function that writes input points, runs the monitor to completion, and reads its output table."""

    def run_monitor(*points):
        inbox.deliver(point_log=list(points))
        start_query(
            stream_table(spark, inbox.path, "point_log"),
            inbox.output,
            inbox.progress,
            **options,
        ).awaitTermination()
        return read_or_empty(spark, inbox.output, schema)

    return run_monitor


def read_state_record_times(spark, inbox, batch_id):
    return values(
        spark.read.parquet(f"{inbox.progress}/open_hours/{batch_id}-*"), "record_time"
    )


def test_silence_alert_stays_open_until_station_resumes(spark, inbox):
    run_monitor = make_monitor_runner(
        spark, inbox, monitors.start_silences, monitors.SILENCE_ALERT_SCHEMA
    )
    assert values(run_monitor(make_point("A", 0), make_point(None, 8))) == []
    assert values(run_monitor(make_point(None, 8 + 1e-9))) == [
        ("delimited", "A", utc_timestamp(0), None)
    ]
    assert values(run_monitor(make_point("A", 20))) == [
        ("delimited", "A", utc_timestamp(0), utc_timestamp(20))
    ]
    assert values(run_monitor(make_point("A", -30), make_point("A", 21))) == [
        ("delimited", "A", utc_timestamp(0), utc_timestamp(20))
    ]


def test_hourly_windows_are_updated_while_open_then_evicted_from_state(spark, inbox):
    run_monitor = make_monitor_runner(
        spark, inbox, monitors.start_hourly_levels, monitors.HOURLY_LEVEL_SCHEMA
    )
    initial_df = run_monitor(make_point("A", 0, 10.0), make_point("A", 1000, 1.0, at=0))
    assert values(initial_df, "hour_start", "mean_level") == [
        (clock(0), 10),
        (clock(1000), 1),
    ]
    updated_df = run_monitor(
        make_point("A", 0, 99.0, at=8),
        make_point("A", 0.5, 20.0, at=8),
        make_point("A", 1000, 99.0, at=9),
    )
    assert values(updated_df, "hour_start", "mean_level") == [
        (clock(0), 15),
        (clock(1000), 1),
    ]
    assert read_state_record_times(spark, inbox, 1) == [clock(1000)]


def test_feed_pair_is_appended_once_and_evicted_from_state(spark, inbox):
    run_monitor = make_monitor_runner(
        spark, inbox, monitors.start_feed_pairs, monitors.FEED_PAIR_SCHEMA
    )
    assert values(run_monitor(make_point("A", 0, 10.0), make_point("B", 0))) == []
    assert values(
        run_monitor(make_point("a", 0, 12.0, at=7, feed="json")), "difference"
    ) == [2]
    assert values(
        run_monitor(make_point("A", 0, 13.0, at=8, feed="json"), make_point("A", 9)),
        "difference",
    ) == [2]
    assert read_state_record_times(spark, inbox, 2) == [clock(9)]


def test_warning_stage_survives_restarts_and_ignores_late_readings(spark, inbox):
    run_monitor = make_monitor_runner(
        spark, inbox, monitors.start_warning_changes, monitors.WARNING_CHANGE_SCHEMA
    )

    def make_warning_point(hour, measurement, at=None):
        return make_point("A", hour, measurement, at, level1=100.0, level3=300.0)

    run_monitor(make_warning_point(2, 100.0))
    run_monitor(
        make_warning_point(1, 500.0, at=3),
        make_warning_point(2, 0.0, at=3),
        make_warning_point(4, 200.0),
    )
    alerts_df = run_monitor(
        make_warning_point(30, 300.0),
        make_warning_point(5, 0.0, at=31),
        make_warning_point(32, 0.0),
    )
    assert values(alerts_df, "record_time", "previous_stage", "stage") == [
        (clock(2), 0, 1),
        (clock(30), 1, 3),
        (clock(32), 3, 0),
    ]


@pytest.mark.parametrize("cuts", [[], [2], [2, 4]])
def test_late_points_update_evicted_hourly_window(spark, inbox, cuts):
    run_monitor = make_monitor_runner(
        spark, inbox, monitors.start_hourly_levels, monitors.HOURLY_LEVEL_SCHEMA
    )
    late_points = [
        make_point("A", 0.2, 20.0),
        make_point("A", 0, 99.0, at=1),
        make_point("A", 0.4, 30.0),
    ]
    points = [make_point("A", 0, 10.0), make_point("A", 500), *late_points]
    for start, end in zip([0, *cuts], [*cuts, None]):
        result_df = run_monitor(*points[start:end])
    assert values(result_df, "n_points", "min_level", "mean_level") == [
        (1, 1, 1),
        (3, 10, 20),
    ]


def test_late_point_joins_evicted_match_exactly_once(spark, inbox):
    run_monitor = make_monitor_runner(
        spark, inbox, monitors.start_feed_pairs, monitors.FEED_PAIR_SCHEMA
    )
    run_monitor(make_point("A", 0, 10.0), make_point("B", 500))
    run_monitor(make_point("A", 0, 12.0, at=1, feed="json"))
    assert values(
        run_monitor(
            make_point("A", 0, 1.0, at=2), make_point("A", 0, 50.0, at=2, feed="json")
        ),
        "difference",
    ) == [2]


@pytest.mark.parametrize("slices", [1, 2])
def test_rejects_are_counted_in_four_sliding_windows_even_before_epoch(
    spark, tmp_path, slices
):
    pre_epoch_reading = {
        **make_reading_line("Au", 0),
        "ingest_ts": datetime(1969, 7, 20, 20, 17, tzinfo=UTC),
    }
    readings = [
        pre_epoch_reading,
        make_reading_line("Au", 0),
        make_reading_line("Au", -9, at=0.25),
        make_reading_line("Berg", 0, at=0.3),
    ]
    tables = write_tables(
        tmp_path, line_readings=readings, line_stations=[make_station_line("Au")]
    )
    windows = values(stream_reject_monitor(spark, tables, slices=slices))
    assert [row[1:] for row in windows] == [(1, 0, 0, 0, 0)] * 5 + [
        (3, 2, 1, 1, 2 / 3)
    ] * 3 + [(2, 2, 1, 1, 1)]
    assert (windows[0][0], windows[-1][0]) == (
        datetime(1969, 7, 20, 19, 30, tzinfo=UTC),
        utc_timestamp(0.25),
    )


def test_retried_micro_batch_does_not_double_count_rejects(spark, inbox, monkeypatch):
    stations_df = get_current_stations(
        delimited_versions(make_df(spark, MESSAGE_SCHEMA, []))
    )
    original_merge = monitors.merge_into

    def count_rejects():
        readings_df = delimited_readings(
            stream_table(spark, inbox.path, "line_readings")
        )
        monitors.start_reject_rates(
            readings_df, stations_df, inbox.output, inbox.progress
        ).awaitTermination()
        return values(
            read_or_empty(spark, inbox.output, monitors.REJECT_RATE_SCHEMA),
            "n_rejected",
        )

    def merge_and_fail(*args):
        original_merge(*args)
        raise OSError("the process died")

    inbox.deliver(line_readings=[make_reading_line("Au", 0)])
    assert count_rejects() == [1] * 4
    inbox.deliver(line_readings=[make_reading_line("Au", 0)] * 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "merge_into", merge_and_fail)
        count_rejects()
    assert count_rejects() == [3] * 4
