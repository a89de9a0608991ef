"""Parsing for the JSON feed, where each message holds an array of a station's recent readings."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.functions.binding import bind_once
from stillwell.functions.json_text import (
    STRICT_JSON_OPTIONS,
    STRING_MARKER,
    MAX_WRITE_DEPTH,
    parse_json_array,
    mark_strings,
    quote_json_string,
    split_json_array_verbatim,
)
from stillwell.functions.text import (
    DATE_PATTERN,
    FRAME_PREFIX_LENGTH,
    to_number,
    strip_frame_prefix,
)
from stillwell.operators.rows import with_columns_evaluated_once

# An ISO 8601 local date-time (group 1) followed by a UTC offset of at most 18 hours.
TIMESTAMP_PATTERN = rf"\A({DATE_PATTERN}T\d\d:\d\d(?::\d\d(?:\.\d{{1,9}})?)?)(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
# The format the portal uses for nearly all elements. Their fields can be extracted without a JSON parser.
_FAST_PATH_ELEMENT_PATTERN = (
    r'\A\{"timestamp":"[\d:T+-]{25}","value":-?(?:0|[1-9]\d{0,15}+)(?:\.\d{1,16}+)?\}\z'
)
_FLAT_OBJECT_PATTERN = r"\{[^{}]*+\}"
# Matches every array that contains a string element, but not typical arrays of readings.
_MAYBE_STRING_ELEMENT_PATTERN = r'[\[,]"[^"\\]*+(?:\\|"[,\]])'


def split_batches(
    messages: DataFrame, prefix_length: int = FRAME_PREFIX_LENGTH
) -> DataFrame:
    """Explode batches into one row per element: `seq`, `pos`, `station_id`, `element` and `ingest_ts`.

    Intact flat objects are recovered from malformed or truncated arrays. A batch with invalid framing yields
    one row with a null `station_id` and the full payload, so that it can still be audited.
    """
    station_id = F.when(
        F.isnotnull("msg_value"), strip_frame_prefix("msg_key", prefix_length)
    )
    stripped = with_columns_evaluated_once(
        messages,
        station_id=station_id,
        _text=F.regexp_replace("msg_value", r"\s++", ""),
    )
    bodies = with_columns_evaluated_once(
        stripped, _body=F.substr("_text", F.greatest(F.instr("_text", "["), F.lit(1)))
    )
    elements = F.when(F.isnull("station_id"), F.array("msg_value")).otherwise(
        _extract_elements("_body")
    )
    exploded = bodies.select(
        "seq", "station_id", "ingest_ts", F.posexplode(elements).alias("pos", "element")
    )
    return exploded.select("seq", "pos", "station_id", "element", "ingest_ts")


def parse_elements(elements: DataFrame) -> DataFrame:
    """Add `record_time`, `offset_minutes`, `measurement` and `fault` to the output of `split_batches`.

    `record_time` is the local time as written. The UTC offset is required but not applied.
    """
    parsed = with_columns_evaluated_once(
        elements,
        _members=F.when(F.isnotnull("station_id"), _extract_fields(F.col("element"))),
    )
    timestamp = F.col("_members.timestamp")
    typed = with_columns_evaluated_once(
        parsed,
        record_time=F.regexp_extract(timestamp, TIMESTAMP_PATTERN, 1).try_cast(
            "timestamp_ntz"
        ),
        measurement=F.when(
            timestamp.isNotNull(),
            _parse_measurement(F.col("element"), F.col("_members.value")),
        ),
    )
    fault = (
        F.when(F.isnull("station_id"), "bad_frame")
        .when(timestamp.isNull(), "bad_json")
        .when(F.isnull("record_time"), "bad_time")
        .when(F.isnull("measurement"), "bad_measurement")
    )
    offset_minutes = F.when(
        F.isnotnull("record_time"), _parse_offset_minutes(timestamp)
    )
    return typed.withColumns({"offset_minutes": offset_minutes, "fault": fault}).drop(
        "_members"
    )


@cache
def _extract_elements(column: str) -> Column:
    """Extract the array elements of a message body. Cached because the expression is expensive to build."""
    body = F.col(column)

    def repair_elements(elements: Column) -> Column:
        requoted = F.zip_with(
            elements,
            parse_json_array(mark_strings(body)),
            lambda element, marked: F.when(
                marked.startswith(STRING_MARKER), quote_json_string(element)
            ).otherwise(element),
        )
        has_overflow = F.exists(elements, lambda element: element.contains("Infinity"))
        may_exceed_depth = F.regexp_count(body, F.lit(r"[\[{]")) > MAX_WRITE_DEPTH
        return (
            F.when(
                has_overflow
                | (elements.isNull() & body.endswith("]") & may_exceed_depth),
                split_json_array_verbatim(body),
            )
            .when(body.rlike(_MAYBE_STRING_ELEMENT_PATTERN), requoted)
            .otherwise(elements)
        )

    return F.coalesce(
        bind_once(parse_json_array(body), repair_elements),
        F.regexp_extract_all(body, F.lit(_FLAT_OBJECT_PATTERN), 0),
    )


def _extract_fields(element: Column) -> Column:
    timestamp = F.substring(element, len('{"timestamp":"') + 1, 25)
    value = F.substring_index(F.substring_index(element, ":", -1), "}", 1)
    fast_path_fields = F.struct(timestamp.alias("timestamp"), value.alias("value"))
    parsed = F.from_json(element, "timestamp STRING, value STRING", STRICT_JSON_OPTIONS)
    return F.when(
        element.rlike(_FAST_PATH_ELEMENT_PATTERN), fast_path_fields
    ).otherwise(parsed)


def _parse_measurement(element: Column, value: Column) -> Column:
    # The JSON parser returns a quoted "Infinity" for numbers that overflow a double.
    has_overflow = value.endswith('Infinity"') & ~element.contains(r"Infinity\"")
    return to_number(F.when(has_overflow, F.btrim(value, F.lit('"'))).otherwise(value))


def _parse_offset_minutes(timestamp: Column) -> Column:
    minutes = F.substring(timestamp, -5, 2).try_cast("int") * 60 + F.substring(
        timestamp, -2, 2
    ).try_cast("int")
    return (
        F.when(timestamp.endswith("Z"), 0)
        .when(F.substring(timestamp, -6, 1) == "-", -minutes)
        .otherwise(minutes)
    )
