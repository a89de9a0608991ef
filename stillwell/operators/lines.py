"""Parsing for the delimited feed: frame-prefixed lines of `;`-separated fields, without quoting or trimming."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.functions.levels import is_finite
from stillwell.functions.text import (
    DATE_PATTERN,
    FRAME_PREFIX_LENGTH,
    parse_timestamp_ntz,
    to_number,
    strip_frame_prefix,
)
from stillwell.operators.rows import with_columns_evaluated_once
from stillwell.schemas import THRESHOLDS

SEPARATOR = ";"
# Field positions in reading and station lines. Other fields are unused.
READING_FIELDS = {"name": 0, "record_time": 1, "measurement": 3}
STATION_FIELDS = {
    "name": 0,
    "mnw": 2,
    "mhw": 3,
    "average": 4,
    "level1": 5,
    "level2": 6,
    "level3": 7,
    "easting": 9,
    "northing": 10,
}
TIME_PATTERN = rf"{DATE_PATTERN} \d\d:\d\d:\d\d"


def extract_keyed_readings(
    messages: DataFrame, prefix_length: int = FRAME_PREFIX_LENGTH
) -> DataFrame:
    """Strip the frame prefix and key reading lines by upper-cased station name. Messages without a line are dropped."""
    return _extract_keyed_lines(
        messages, strip_frame_prefix("msg_value", prefix_length)
    )


def extract_keyed_stations(
    messages: DataFrame, prefix_length: int = FRAME_PREFIX_LENGTH
) -> DataFrame:
    """Extract and key station lines, like `extract_keyed_readings`.

    Their frame prefix can be one character longer. Station names start with an uppercase letter, so any
    other character in that position is treated as the end of the prefix.
    """
    line = strip_frame_prefix("msg_value", prefix_length)
    return _extract_keyed_lines(
        messages,
        F.when(line.rlike(r"\A\p{Lu}"), line).otherwise(
            strip_frame_prefix("msg_value", prefix_length + 1)
        ),
    )


def parse_readings(
    messages: DataFrame, prefix_length: int = FRAME_PREFIX_LENGTH
) -> DataFrame:
    """Parse each message into a typed row, with the raw `msg_value` and the first parse error, if any, in `fault`."""
    tokenized = messages.withColumn(
        "_fields",
        _split_fields(strip_frame_prefix("msg_value", prefix_length), READING_FIELDS),
    )
    fields = {name: F.get("_fields", index) for name, index in READING_FIELDS.items()}
    measurement_and_tail = F.concat_ws(
        SEPARATOR, F.slice("_fields", READING_FIELDS["measurement"] + 1, 2)
    )
    typed = with_columns_evaluated_once(
        tokenized,
        station_key=F.upper(fields["name"]),
        name=fields["name"],
        record_time=parse_timestamp_ntz(fields["record_time"], TIME_PATTERN),
        measurement=to_number(fields["measurement"]),
        _ends_early=F.btrim(measurement_and_tail, F.lit(SEPARATOR)) == "",
    )
    fault = (
        F.when(F.isnull("name"), "bad_frame")
        .when(F.col("_ends_early"), "missing_measurement")
        .when(F.isnull("record_time"), "bad_time")
        .when(F.isnull("measurement"), "bad_measurement")
    )
    return typed.select(
        "seq",
        "station_key",
        "name",
        "record_time",
        "measurement",
        "ingest_ts",
        fault.alias("fault"),
        "msg_value",
    )


def parse_stations(
    messages: DataFrame, prefix_length: int = FRAME_PREFIX_LENGTH
) -> DataFrame:
    """Parse each station line into a typed station version.

    `station_ok` requires finite coordinates, and thresholds that are numeric or empty. Malformed
    versions are retained because they supersede the previous valid version.
    """
    tokenized = extract_keyed_stations(messages, prefix_length).withColumn(
        "_fields", _split_fields(F.col("line"), STATION_FIELDS)
    )
    fields = {name: F.get("_fields", index) for name, index in STATION_FIELDS.items()}
    numeric_cols = {
        name: to_number(fields[name], "float")
        for name in (*THRESHOLDS, "easting", "northing")
    }
    threshold_checks = [
        F.isnotnull(name) | fields[name].eqNullSafe("") for name in THRESHOLDS
    ]
    station_ok = reduce(
        and_, threshold_checks, is_finite("easting") & is_finite("northing")
    )
    typed = with_columns_evaluated_once(tokenized, name=fields["name"], **numeric_cols)
    return typed.select(
        "seq",
        "station_key",
        "name",
        *numeric_cols,
        station_ok.alias("station_ok"),
        "ingest_ts",
    )


def _extract_keyed_lines(messages: DataFrame, line: Column) -> DataFrame:
    lines = with_columns_evaluated_once(messages, line=line).filter("line IS NOT NULL")
    station_key = F.upper(F.substring_index("line", SEPARATOR, 1))
    return lines.select("seq", station_key.alias("station_key"), "line", "ingest_ts")


def _split_fields(line: Column, field_positions: dict[str, int]) -> Column:
    """Split `line` up to the last field in `field_positions`, leaving the remainder as a single element."""
    return F.split(line, SEPARATOR, max(field_positions.values()) + 2)
