"""Tests for report jobs on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from stillwell.plans import audit, cleaning, stations
from tests.build import (
    FRAME_PREFIX,
    clock,
    utc_timestamp,
    make_json_station,
    make_message,
    make_point,
    make_reading_line,
    make_station_line,
    values,
    write_tables,
)

FIRST_DAY = date(2024, 3, 9)
SECOND_DAY = date(2024, 3, 10)
MIXED_READINGS = {
    "line_stations": [make_station_line("Au")],
    "line_readings": [
        make_reading_line("Au", 1),
        make_reading_line("Au", 1, at=2),
        make_reading_line("Au", 1, at=10),
        make_reading_line("Berg", 1),
        make_message(None, at=30),
    ],
}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, *columns, **tables):
        return values(job(spark, write_tables(tmp_path, **tables)), *columns)

    return run_report


def test_funnel_accounts_for_every_record(report):
    outcomes = ["duplicate", "published", "stale", "unknown_station"]
    assert report(audit.feed_funnel_daily, **MIXED_READINGS) == [
        *(("delimited", FIRST_DAY, outcome, 1, 0.25) for outcome in outcomes),
        ("delimited", SECOND_DAY, "bad_frame", 1, 1),
    ]


def test_scorecard_reports_main_fault_per_station(report):
    assert report(audit.station_quality_scorecard, **MIXED_READINGS) == [
        ("delimited", "AU", 3, 1, 1, 1, "stale", utc_timestamp(1)),
        ("delimited", "BERG", 1, 0, 0, 1, "unknown_station", None),
    ]


def test_readings_over_eight_hours_in_the_future_are_reported(report):
    readings = [
        make_reading_line("Au", time, at=at) for time, at in ((0, 0), (9, 0), (50, 2))
    ]
    actual = report(
        audit.future_dated_readings,
        line_readings=[*readings, make_reading_line("Berg", 8, at=0)],
    )
    assert actual == [("delimited", "AU", 3, 2, 9, 48, utc_timestamp(2))]


def test_only_changed_measurements_count_as_dropped_corrections(report):
    log = [
        make_point("Au", 0, level, at)
        for level, at in ((7.0, 2), (5.0, 1), (5.0, 3), (None, 4))
    ]
    assert report(audit.lost_corrections, point_log=log) == [
        ("delimited", 0, 0, "Au", clock(0), 7, 5, 3600)
    ]


def test_name_variants_and_late_duplicates_are_reported_as_published(report):
    log = [
        make_point(name, 0, at=at)
        for name, at in (("Au", 0), ("AU", 1), ("Au", 20), ("Au", 25), ("Berg", 0))
    ]
    actual = report(audit.duplicates_let_through, point_log=log)
    assert actual == [
        ("delimited", "AU", clock(0), 3, 2, 1, utc_timestamp(0), utc_timestamp(25))
    ]


def test_longer_freshness_limits_drop_fewer_readings(report):
    readings = [
        make_reading_line("Au", 0, at=2),
        make_reading_line("Au", 0, at=13),
        make_reading_line("Au", 1, at=10),
    ]
    actual = report(
        audit.freshness_limit_sweep,
        "limit_hours",
        "n_stale",
        "n_readings_lost",
        line_readings=readings,
    )
    assert actual == [
        (1, 3, 2),
        (2, 2, 1),
        (4, 2, 1),
        (8, 2, 1),
        (12, 1, 0),
        (24, 0, 0),
        (48, 0, 0),
    ]


def test_longer_dedup_horizons_publish_fewer_duplicates(report):
    log = [make_point("Au", 0, at=hour) for hour in (0, 1, 7, 20, 50)]
    actual = report(
        audit.dedup_horizon_sweep,
        "span_hours",
        "n_dropped",
        "n_let_through",
        point_log=log,
    )
    assert actual == [
        (2, 1, 3),
        (12, 1, 3),
        (24, 2, 2),
        (48, 3, 1),
        (96, 3, 1),
        (192, 4, 0),
    ]


def test_out_of_order_delay_is_measured_against_running_max_timestamp(report):
    assert report(
        audit.log_disorder_profile,
        line_readings=[make_message("", at) for at in (5, 4, 30, 2, 26)],
    ) == [
        ("line_readings", FIRST_DAY, 3, 2, 1, 1, 28 * 3600),
        ("line_readings", SECOND_DAY, 2, 1, 1, 0, 4 * 3600),
    ]


def test_snapshot_diff_counts_added_changed_and_dropped_readings(report):
    versions = [
        make_station_line("Au", 1, level1=100),
        make_station_line("Au", 3),
        make_station_line("Calm"),
    ]
    versions += [make_station_line("Berg"), make_station_line("Berg", 3, easting="")]
    readings = [
        make_reading_line(name, hour)
        for name in ("Au", "Berg", "Calm")
        for hour in (0, 2, 4)
    ]
    actual = report(
        audit.snapshot_vs_history_diff, line_stations=versions, line_readings=readings
    )
    assert actual == [("AU", 1, 1, 1, 0), ("BERG", 0, 0, 0, 2)]


def test_utc_conversion_keeps_both_occurrences_of_repeated_local_hour(report):
    local_times = ["02:30+02:00", "02:30+01:00", "01:30Z", "02:30+09:00"]
    elements = (
        f'{{"timestamp":"2024-03-09T{local_time}","value":{level}}}'
        for level, local_time in enumerate(local_times)
    )
    batch = make_message(f"[{','.join(elements)}]", 2, FRAME_PREFIX + "a")
    tables = {"json_stations": [make_json_station("a", "Au")], "json_batches": [batch]}
    actual = report(cleaning.json_points_utc, "record_ts", "measurement", **tables)
    assert actual == [(utc_timestamp(0.5), 0), (utc_timestamp(1.5), 1)]


def test_local_time_is_one_hour_ahead_of_utc_in_winter(report):
    readings = [make_reading_line("Au", time, at=10) for time in (2, 2.99, 3)]
    actual = report(
        cleaning.fresh_in_local_zone, "record_time", "local_now", line_readings=readings
    )
    assert actual == [(clock(3), clock(11))]


def test_version_history_merges_unchanged_versions_and_closes_on_delete(report):
    names = ["Au", "Au", "Aue", None, "Aue"]
    changes = [
        make_json_station("a", name, at, deleted=not name)
        for at, name in enumerate(names)
    ]
    assert report(
        stations.station_version_history,
        "valid_from",
        "valid_to",
        "name",
        json_stations=changes,
    ) == [
        (utc_timestamp(0), utc_timestamp(2), "Au"),
        (utc_timestamp(2), utc_timestamp(3), "Aue"),
        (utc_timestamp(4), None, "Aue"),
    ]


def test_name_collisions_count_exact_and_case_insensitive_matches(report):
    changes = [
        make_json_station(*pair)
        for pair in zip("abcdd", ["Au", "Au", "AU", "Au", "Berg"])
    ]
    actual = report(
        stations.station_name_collisions,
        "station_id",
        "n_same_key",
        "n_same_name",
        json_stations=changes,
    )
    assert actual == [
        ("a", 3, 2),
        ("b", 3, 2),
        ("c", 3, 1),
    ]


def test_implausible_stations_are_reported_with_their_issue(report):
    coordinates = {
        "none": (None, None),
        "zero": (0.0, 0.0),
        "off": (200.0, 50.0),
        "fine": (7.0, 50.0),
    }
    tables = {
        "json_stations": [
            make_json_station(name, name, lon=lon, lat=lat)
            for name, (lon, lat) in coordinates.items()
        ],
        "line_stations": [
            make_station_line("Au", level1=500),
            make_station_line("Berg"),
        ],
    }
    assert report(stations.implausible_stations, "station_ref", "issue", **tables) == [
        ("AU", "warning_levels_out_of_order"),
        ("none", "no_position"),
        ("off", "position_off_globe"),
        ("zero", "placeholder_position"),
    ]
