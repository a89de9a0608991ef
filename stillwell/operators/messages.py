"""Typed points as keyed JSON messages, and back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.functions.json_text import STRING_MARKER, mark_strings, parse_json_object
from stillwell.functions.text import DATE_PATTERN, parse_timestamp_ntz
from stillwell.operators.rows import with_columns_evaluated_once
from stillwell.schemas import THRESHOLDS

# The members of a serialized point and the type that each is read as.
JSON_FIELD_TYPES = {
    "feed": "string",
    "name": "string",
    "record_time": "timestamp_ntz",
    "measurement": "double",
    **dict.fromkeys(THRESHOLDS, "float"),
    "lon": "double",
    "lat": "double",
    "river": "string",
    "river_km": "double",
}
REQUIRED_FIELDS = ("name", "record_time", "measurement")
# JSON has no numbers for these, so they travel as strings.
NON_FINITE = ("NaN", "Infinity", "-Infinity")
TIME_PATTERN = rf"{DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"


def encode_points(points: DataFrame, *extra: str) -> DataFrame:
    """One message per point, keyed by station. Null columns are left out of the JSON object."""
    record_time = F.replace(F.col("record_time").cast("string"), F.lit(" "), F.lit("T"))
    value = F.to_json(F.struct(*JSON_FIELD_TYPES), {"ignoreNullFields": "true"})
    return points.withColumn("record_time", record_time).select(
        "feed",
        "seq",
        "pos",
        F.col("station_key").alias("msg_key"),
        value.alias("msg_value"),
        "ingest_ts",
        *extra,
    )


def decode_points(messages: DataFrame, allow_non_finite: bool = False) -> DataFrame:
    """Add `station_key`, one typed column per member and a `fault` to each message.

    A member of the wrong JSON type becomes null and doesn't harm the others. With `allow_non_finite`,
    the strings that `encode_points` writes for NaN and the infinities count as numbers.
    """
    value = F.col("msg_value")
    marked = parse_json_object(
        mark_strings(value), (STRING_MARKER + name for name in JSON_FIELD_TYPES)
    )
    parsed = with_columns_evaluated_once(
        messages, _plain=parse_json_object(value, JSON_FIELD_TYPES), _marked=marked
    )
    typed = with_columns_evaluated_once(
        parsed,
        **{
            name: _parse_json_field(name, kind, allow_non_finite)
            for name, kind in JSON_FIELD_TYPES.items()
        },
    )
    fault = (
        F.when(value.isNull(), "no_value")
        .when(F.isnull("_plain"), "bad_json")
        .when(F.greatest(*map(F.isnull, REQUIRED_FIELDS)), "incomplete")
    )
    return typed.withColumns({"station_key": F.col("msg_key"), "fault": fault}).drop(
        "_plain", "_marked"
    )


def _parse_json_field(name: str, kind: str, allow_non_finite: bool) -> Column:
    text = F.col("_plain")[name]
    is_string = F.col("_marked")[STRING_MARKER + name].startswith(STRING_MARKER)
    if kind == "string":
        return F.when(is_string, text)
    if kind == "timestamp_ntz":
        return parse_timestamp_ntz(text, TIME_PATTERN)
    is_number = ~is_string | text.isin(*NON_FINITE) if allow_non_finite else ~is_string
    # A number too large for a double comes back from the parser as a quoted infinity.
    return F.when(is_number, F.btrim(text, F.lit('"')).try_cast(kind))
