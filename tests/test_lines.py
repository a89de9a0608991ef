"""Tests for the delimited feed parsers. The malformed lines are synthetic."""

import math

import numpy as np
import pytest

from stillwell.operators.lines import (
    extract_keyed_readings,
    extract_keyed_stations,
    parse_readings,
    parse_stations,
)
from stillwell.operators.projection import with_lon_lat
from stillwell.schemas import MESSAGE_SCHEMA
from tests.build import FRAME_PREFIX, clock, make_df, values_in_order, make_message

TIME = "2024-03-10 02:30:00"


def make_framed_messages(spark, lines):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(None if line is None else FRAME_PREFIX + line) for line in lines],
    )


def test_reading_parse_errors_follow_precedence(spark):
    expected_faults = {
        f"Altdorf;{TIME};x;101.5": None,
        f"Altdorf;{TIME};x;-3;extra;{'y' * 5000}": None,
        f";{TIME};;1": None,
        None: "bad_frame",
        "": "bad_frame",
        "Altdorf": "missing_measurement",
        "Altdorf;never;x;": "missing_measurement",
        f"Altdorf;{TIME};x;;;;": "missing_measurement",
        f"Altdorf;{TIME};x;;;y": "bad_measurement",
        f"Altdorf;{TIME};x; ": "bad_measurement",
        "Altdorf;never;x;n/a": "bad_time",
    }
    assert values_in_order(
        parse_readings(make_framed_messages(spark, expected_faults)), "fault"
    ) == list(expected_faults.values())


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid_times = [
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "0000-01-01 00:00:00",
        "2024-03-10 10:00",
        "2024-03-10T10:00:00",
        "2024-03-10",
        f" {TIME}",
        f"{TIME}\n",
        "10.03.2024 10:00:00",
    ]
    parsed_df = parse_readings(
        make_framed_messages(
            spark, [f"A;{time};x;1" for time in [TIME, *invalid_times]]
        )
    )
    assert values_in_order(parsed_df, "record_time") == [clock(26.5)] + [None] * len(
        invalid_times
    )


def test_parses_numeric_measurements(spark):
    expected = {
        "1e2": 100,
        " -3.5\r": -3.5,
        "+.5": 0.5,
        "7.": 7,
        "-Infinity": -math.inf,
        "-999": -999,
    }
    expected |= dict.fromkeys(
        ["1,5", "1 5", "1d", "0x10", "1_0", "٣", "e5", ".", "1e", "\x001"]
    )
    lines = [f"A;{TIME};x;{text}" for text in [*expected, "NaN"]]
    parsed = values_in_order(
        parse_readings(make_framed_messages(spark, lines)), "measurement"
    )
    assert parsed[:-1] == list(expected.values())
    assert math.isnan(parsed[-1])


def test_keys_are_upper_cased_but_not_trimmed(spark):
    keyed_df = extract_keyed_readings(
        make_framed_messages(spark, ["Straße;1", " öl ", ";x", "", None])
    )
    assert values_in_order(keyed_df, "station_key", "line") == [
        ("STRASSE", "Straße;1"),
        (" ÖL ", " öl "),
        ("", ";x"),
    ]


def test_station_frame_prefix_allows_one_extra_character(spark):
    keyed_df = extract_keyed_stations(
        make_framed_messages(
            spark, ["Ölbach;x", "\x01Ölbach;x", "unterau;x", "~~Au;x", "~", None]
        )
    )
    assert values_in_order(keyed_df, "station_key") == [
        "ÖLBACH",
        "ÖLBACH",
        "NTERAU",
        "~AU",
    ]


def test_station_requires_coordinates_and_parseable_thresholds(spark):
    expected_validity = {
        "A;x;20;310;95.5;350;400;450;x;356000;5645000": True,
        "A;x;;;;;;;x;0;0;more": True,
        "A;x;NaN; 5 ;;;;;x;1;2": True,
        "A;x;n/a;;;;;;x;1;2": False,
        "A;x;;;;;; ;x;1;2": False,
        "A;x;;;;;;;x;1;": False,
        "A;x;;;;;;;x;1e39;2": False,
        "A;x;1;2": False,
    }
    assert values_in_order(
        parse_stations(make_framed_messages(spark, expected_validity)), "station_ok"
    ) == list(expected_validity.values())


def test_coordinates_are_rounded_to_single_precision(spark):
    assert values_in_order(
        parse_stations(make_framed_messages(spark, ["A;x;;;;;;;x;500000;5700000.3"])),
        "northing",
    ) == [5700000.5]


def project(spark, positions, **options):
    rows = [
        {"easting": easting, "northing": northing} for easting, northing in positions
    ]
    projected_df = with_lon_lat(
        make_df(spark, "seq BIGINT, easting DOUBLE, northing DOUBLE", rows), **options
    )
    return values_in_order(projected_df, "lon", "lat")


def test_projection_control_points(spark):
    actual = project(
        spark,
        [(500000, 0), (356000, 5645000), (280000, 5800000), (math.nan, 1), (1, None)],
    )
    assert np.allclose(
        actual[:3],
        [(9, 0), (6.95044230, 50.93862483), (5.77287299, 52.30619678)],
        rtol=0,
        atol=1e-8,
    )
    assert actual[3:] == [(None, None)] * 2


@pytest.mark.parametrize("zone", [32, 33])
def test_projection_inverts_independent_forward_formula(spark, zone):
    """Round-trip coordinates using the forward series from Snyder, "Map Projections: A Working Manual" (1987)."""
    lon_offsets, lats = np.meshgrid(np.linspace(-3, 3, 7), np.linspace(0, 80, 9))
    phi = np.radians(lats.ravel())
    a = 6378137
    e2 = 0.00669437999014
    t = np.tan(phi) ** 2
    c = e2 / (1 - e2) * np.cos(phi) ** 2
    arc = np.radians(lon_offsets.ravel()) * np.cos(phi)
    normal_radius = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    phi_steps = np.linspace(0, phi, 20001)
    meridian_arc = np.trapezoid(
        a * (1 - e2) / (1 - e2 * np.sin(phi_steps) ** 2) ** 1.5, phi_steps, axis=0
    )
    east = (
        arc
        + (1 - t + c) * arc**3 / 6
        + (5 - 18 * t + t**2 + 72 * c - 58 * e2 / (1 - e2)) * arc**5 / 120
    )
    north = (
        arc**2 / 2
        + (5 - t + 9 * c + 4 * c**2) * arc**4 / 24
        + (61 - 58 * t + t**2) * arc**6 / 720
    )
    utm_coords = zip(
        500000 + 0.9996 * normal_radius * east,
        0.9996 * (meridian_arc + normal_radius * np.tan(phi) * north),
    )
    expected = np.column_stack([lon_offsets.ravel() + 6 * zone - 183, lats.ravel()])
    assert np.allclose(
        project(spark, utm_coords, zone=zone), expected, rtol=0, atol=1e-7
    )
