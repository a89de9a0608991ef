"""Table schemas and column groups shared by the operators."""

DELIMITED = "delimited"
JSON = "json"
FEEDS = (DELIMITED, JSON)

# Mean low, mean high and mean water level, followed by the three warning levels.
THRESHOLDS = ("mnw", "mhw", "average", "level1", "level2", "level3")
WARNING_LEVELS = ("level1", "level2", "level3")
# Station columns that each point is enriched with.
STATION_ATTRIBUTES = (*THRESHOLDS, "lon", "lat", "river", "river_km")

# `ingest_ts` is the transport timestamp, `seq` the message's log offset and `pos` the reading's index
# within its message. Timestamps are not monotonic within a log, so arrival order and log order can differ.
ARRIVAL_ORDER = ("ingest_ts", "seq", "pos")
LOG_ORDER = ("seq", "pos")
VERSION_ORDER = ("ingest_ts", "seq")

# Join key from readings to stations. `station_ref` is the uppercased name (delimited) or the portal ID (JSON).
STATION_ID_COLUMNS = ("feed", "station_ref")
# Points that match on these columns are duplicates, regardless of their measurement.
DEDUP_KEY = ("feed", "name", "record_time")
SENDER_KEY = ("feed", "name")
SERIES_KEY = ("feed", "station_key")

POINT_COLUMNS = (
    "feed",
    "station_key",
    "name",
    "record_time",
    "measurement",
    *STATION_ATTRIBUTES,
    *ARRIVAL_ORDER,
)
# Columns that each feed can populate.
DELIMITED_COLUMNS = tuple(
    c for c in POINT_COLUMNS if c not in ("feed", "river", "river_km", "pos")
)
JSON_COLUMNS = tuple(c for c in POINT_COLUMNS if c not in ("feed", *THRESHOLDS))

MESSAGE_SCHEMA = "seq BIGINT, msg_key STRING, msg_value STRING, ingest_ts TIMESTAMP"

JSON_STATION_SCHEMA = """
    seq BIGINT, station_id STRING, name STRING, river STRING, river_km DOUBLE, lon DOUBLE, lat DOUBLE,
    mnw FLOAT, mhw FLOAT, average FLOAT, level1 FLOAT, level2 FLOAT, level3 FLOAT,
    deleted BOOLEAN, ingest_ts TIMESTAMP"""

POINT_SCHEMA = """
    feed STRING, station_key STRING, name STRING, record_time TIMESTAMP_NTZ, measurement DOUBLE,
    mnw FLOAT, mhw FLOAT, average FLOAT, level1 FLOAT, level2 FLOAT, level3 FLOAT,
    lon DOUBLE, lat DOUBLE, river STRING, river_km DOUBLE, ingest_ts TIMESTAMP, seq BIGINT, pos INT"""

EVENT_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"

TABLE_SCHEMAS = {
    "line_readings": MESSAGE_SCHEMA,
    "line_stations": MESSAGE_SCHEMA,
    "json_batches": MESSAGE_SCHEMA,
    "json_stations": JSON_STATION_SCHEMA,
    "point_log": POINT_SCHEMA,
    "point_messages": MESSAGE_SCHEMA,
    "events": EVENT_SCHEMA,
}
