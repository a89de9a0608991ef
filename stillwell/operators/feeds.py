"""Normalize both portals' feeds to a common schema, so that all logic after parsing is shared.

A *reading* is one line or batch element: `feed`, `station_ref`, `name`, `record_time`, `measurement`,
`ingest_ts`, `seq`, `pos`, its parse error (`fault`) and the raw `payload`.

A *version* is one entry of a station changelog: `feed`, `station_ref`, `station_key`, `name`, the
thresholds, position and river, `station_ok`, `deleted`, `ingest_ts` and `seq`.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwell.operators.batches import parse_elements, split_batches
from stillwell.operators.lines import parse_readings, parse_stations
from stillwell.operators.projection import with_lon_lat
from stillwell.operators.rows import union_all
from stillwell.schemas import (
    ARRIVAL_ORDER,
    DELIMITED,
    JSON,
    STATION_ID_COLUMNS,
    STATION_ATTRIBUTES,
    VERSION_ORDER,
)

READING_COLUMNS = (
    *STATION_ID_COLUMNS,
    "name",
    "record_time",
    "measurement",
    *ARRIVAL_ORDER,
    "fault",
    "payload",
)
VERSION_COLUMNS = (
    *STATION_ID_COLUMNS,
    "station_key",
    "name",
    *STATION_ATTRIBUTES,
    "station_ok",
    "deleted",
    *VERSION_ORDER,
)


@dataclass(frozen=True)
class RawFeeds:
    """The raw inputs, as batch or streaming DataFrames. Omit any that a job doesn't need."""

    line_readings: DataFrame | None = None
    line_stations: DataFrame | None = None
    json_batches: DataFrame | None = None
    json_stations: DataFrame | None = None

    @cached_property
    def readings(self) -> DataFrame:
        inputs = (
            (delimited_readings, self.line_readings),
            (json_readings, self.json_batches),
        )
        return union_all(parse(raw) for parse, raw in inputs if raw is not None)

    @cached_property
    def versions(self) -> DataFrame:
        inputs = (
            (delimited_versions, self.line_stations),
            (json_versions, self.json_stations),
        )
        return union_all(parse(raw) for parse, raw in inputs if raw is not None)


def delimited_readings(messages: DataFrame) -> DataFrame:
    common_columns = {
        "feed": F.lit(DELIMITED),
        "station_ref": F.col("station_key"),
        "pos": F.lit(0),
        "payload": F.col("msg_value"),
    }
    return parse_readings(messages).withColumns(common_columns).select(*READING_COLUMNS)


def json_readings(messages: DataFrame) -> DataFrame:
    """Parse JSON batches into readings. `name` is null here and is filled in from the station later."""
    common_columns = {
        "feed": F.lit(JSON),
        "station_ref": F.col("station_id"),
        "name": F.lit(None).cast("string"),
        "payload": F.col("element"),
    }
    return (
        parse_elements(split_batches(messages))
        .withColumns(common_columns)
        .select(*READING_COLUMNS)
    )


def delimited_versions(messages: DataFrame) -> DataFrame:
    """Parse delimited station messages into versions. This feed has no deletes and no river attributes."""
    common_columns = {
        "feed": F.lit(DELIMITED),
        "station_ref": F.col("station_key"),
        "river": F.lit(None).cast("string"),
        "river_km": F.lit(None).cast("double"),
        "deleted": F.lit(False),
    }
    return (
        with_lon_lat(parse_stations(messages))
        .withColumns(common_columns)
        .select(*VERSION_COLUMNS)
    )


def json_versions(changelog: DataFrame) -> DataFrame:
    """Convert the JSON station changelog to versions, skipping entries without an id.

    Points are keyed by name, so a station is valid only if it has one.
    """
    common_columns = {
        "feed": F.lit(JSON),
        "station_ref": F.col("station_id"),
        "station_key": F.upper("name"),
        "station_ok": F.isnotnull("name"),
    }
    return (
        changelog.filter("station_id IS NOT NULL")
        .withColumns(common_columns)
        .select(*VERSION_COLUMNS)
    )
