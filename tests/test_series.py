"""Edge cases for the time series operators, with hand-computed expected results. Hour 24 is midnight."""

import math
from datetime import timedelta

import pytest

from stillwell.operators import series
from stillwell.operators.hourly import (
    aggregate_hourly_levels,
    latest_river_location,
    build_river_pairs,
    estimate_travel_times,
    with_rmse,
)
from stillwell.schemas import POINT_SCHEMA
from tests.build import clock, make_df, make_point, values


def points(spark, levels_by_hour, **overrides):
    return make_df(
        spark,
        POINT_SCHEMA,
        [
            make_point("A", hour, float(level), **overrides)
            for hour, level in levels_by_hour.items()
        ],
    )


def make_level_series(spark, levels_by_hour):
    return series.build_level_series(points(spark, levels_by_hour))


def test_series_keeps_first_finite_measurement_across_name_variants(spark):
    rows = [
        make_point("Au", 0, math.nan),
        make_point("AU", 0, 2.0, at=1),
        make_point("Au", 0, 3.0, at=2),
        make_point(None, 1),
    ]
    assert values(series.build_level_series(make_df(spark, POINT_SCHEMA, rows))) == [
        ("delimited", "AU", clock(0), 2)
    ]


def test_gap_must_exceed_three_typical_intervals(spark):
    gaps = series.find_gaps(
        make_level_series(spark, dict.fromkeys([0, 1, 2, 4, 6, 9, 100], 1))
    )
    assert values(gaps, "gap_start", "gap_end", "usual_seconds") == [
        (clock(9), clock(100), 3600)
    ]


def test_constant_run_spans_gaps_and_day_boundaries(spark):
    runs = series.find_constant_runs(
        make_level_series(
            spark, {0: 1, 20: 0.0, 23: -0.0, 90: 0, 91: 0, 92: 5, 93: 5, 94: 5, 97.9: 5}
        )
    )
    assert values(runs, "run_start", "run_end", "n_points") == [
        (clock(20), clock(91), 4)
    ]


def test_spike_is_flagged_but_steep_rise_is_not(spark):
    spikes = series.find_spikes(
        make_level_series(
            spark,
            dict(enumerate([0, 900, 0, 0, 31, 0, 0, 30, 0, 0, 100, 200, 300, 400], 20)),
        )
    )
    assert values(spikes, "record_time", "deviation") == [(clock(24), 31)]


def test_resample_interpolates_only_gaps_up_to_eight_hours(spark):
    grid = series.resample(
        make_level_series(spark, {21: 0, 29: 80, 37.1: 0, 48: 7}),
        step=timedelta(hours=4),
    )
    assert values(grid, "grid_time", "water_level", "interpolated") == [
        (clock(24), 30, True),
        (clock(28), 70, True),
        (clock(48), 7, False),
    ]


def test_flood_episodes_end_below_warning_level_or_at_long_gaps(spark):
    points_df = points(
        spark,
        {20: 100, 28: 250, 29: 250, 37.1: 100, 38: 99, 39: 100},
        level1=100.0,
        level3=250.0,
    )
    assert values(
        series.find_flood_episodes(points_df),
        "start_time",
        "n_points",
        "peak_time",
        "max_stage",
    ) == [
        (clock(20), 3, clock(28), 3),
        (clock(37.1), 1, clock(37.1), 1),
        (clock(39), 1, clock(39), 1),
    ]


def test_rise_uses_exact_three_hour_lookback(spark):
    rise_df = series.with_rise(
        make_level_series(spark, {22: 0, 23: 10, 25: 50, 25.01: 55, 30: 1}),
        timedelta(hours=3),
    )
    assert [rise for _, rise in values(rise_df, "record_time", "rise")] == [
        0,
        10,
        50,
        45,
        0,
    ]


def test_recovers_known_travel_time_and_linear_fit(spark):
    def upstream_level(hour):
        return 100 * math.sin(hour / 9) + 30 * math.sin(hour * hour)

    gauges = {
        "Up": (1.0, upstream_level),
        "Down": (7.5, lambda hour: 2 * upstream_level(hour - 17) + 5),
        "Frozen": (9.0, lambda _: 0.1),
    }
    rows = [
        make_point(name, hour, level_fn(hour), river="Ems", river_km=km)
        for name, (km, level_fn) in gauges.items()
        for hour in range(250)
        if hour % 11
    ]
    series_df = series.build_level_series(
        make_df(spark, POINT_SCHEMA, rows), "river", "river_km"
    )
    pairs = build_river_pairs(
        aggregate_hourly_levels(series_df, latest_river_location())
    )
    [fit] = with_rmse(estimate_travel_times(pairs), pairs).collect()
    assert (fit.station_key, fit.downstream_key, fit.lag) == ("UP", "DOWN", 17)
    assert (fit.correlation, fit.slope, fit.intercept, fit.rmse) == pytest.approx(
        (1, 2, 5, 0), abs=1e-9
    )
