"""DuckDB reference queries for the jobs in `cleaning`."""

from stillwell.plans.parsing_sql import (
    BATCH_ELEMENTS,
    JSON_READINGS,
    LINE_READINGS,
    THRESHOLDS,
)
from stillwell.plans.stations_sql import CURRENT_STATIONS, VERSION_PER_INSTANT
from stillwell.schemas import POINT_COLUMNS

ARRIVAL_TIME_UTC = "make_timestamp(epoch_us(ingest_ts))"
ARRIVAL_DATE = f"{ARRIVAL_TIME_UTC}::DATE"
IS_FRESH = f"record_time >= {ARRIVAL_TIME_UTC} - INTERVAL 8 HOUR"
POINT_SELECT_LIST = ", ".join(POINT_COLUMNS)
IS_FIRST_ARRIVAL = "row_number() OVER (PARTITION BY feed, name, record_time ORDER BY ingest_ts, seq, pos) = 1"

READINGS = f"""
SELECT 'delimited' AS feed, station_key AS station_ref, name, record_time, measurement, ingest_ts, seq, 0 AS pos, fault
FROM ({LINE_READINGS})
UNION ALL
SELECT 'json', station_id, NULL, record_time, measurement, ingest_ts, seq, pos, fault FROM ({JSON_READINGS})
UNION ALL
SELECT 'json', NULL, NULL, NULL, NULL, ingest_ts, seq, 0, 'bad_frame'
FROM json_batches WHERE msg_value IS NULL OR msg_key IS NULL OR length(msg_key) < 7
"""

_VALIDATED = f"""
SELECT r.* EXCLUDE (name), coalesce(r.name, s.name) AS name, station_key, {THRESHOLDS}, lon, lat, river, river_km,
       CASE WHEN fault = 'bad_frame' THEN fault
            WHEN deleted IS NOT FALSE THEN 'unknown_station'
            WHEN fault <> 'bad_measurement' THEN fault
            WHEN NOT fresh THEN 'stale'
            WHEN fault IS NOT NULL THEN fault
            WHEN NOT station_ok THEN 'bad_station' END AS reject_reason
FROM (SELECT *, {IS_FRESH} AS fresh FROM ({READINGS})) r
"""

VALIDATED_NOW = f"""
{_VALIDATED} LEFT JOIN (SELECT *, false AS deleted FROM ({CURRENT_STATIONS})) s
ON r.feed = s.feed AND r.station_ref = s.station_ref
"""

VALIDATED_ON_ARRIVAL = f"""
{_VALIDATED} ASOF LEFT JOIN ({VERSION_PER_INSTANT}) s
ON r.feed = s.feed AND r.station_ref = s.station_ref AND r.ingest_ts >= s.ingest_ts
"""

VALID_NOW = (
    f"SELECT {POINT_SELECT_LIST} FROM ({VALIDATED_NOW}) WHERE reject_reason IS NULL"
)
VALID_ON_ARRIVAL = f"SELECT {POINT_SELECT_LIST} FROM ({VALIDATED_ON_ARRIVAL}) WHERE reject_reason IS NULL"
CLEAN_POINTS = f"SELECT * FROM ({VALID_NOW}) QUALIFY {IS_FIRST_ARRIVAL}"


def select_delimited_feed(points_sql: str) -> str:
    return f"SELECT * EXCLUDE (feed, river, river_km, pos) FROM ({points_sql}) WHERE feed = 'delimited'"


def select_json_feed(points_sql: str) -> str:
    return (
        f"SELECT * EXCLUDE (feed, {THRESHOLDS}) FROM ({points_sql}) WHERE feed = 'json'"
    )


CLEAN_DELIMITED_POINTS = select_delimited_feed(CLEAN_POINTS)
CLEAN_JSON_POINTS = select_json_feed(CLEAN_POINTS)
VALID_DELIMITED_POINTS = select_delimited_feed(VALID_NOW)
VALID_JSON_POINTS = select_json_feed(VALID_NOW)

JSON_POINTS_BY_INSTANT = f"""
SELECT name, record_ts, record_time, offset_minutes, measurement, ingest_ts, seq, pos
FROM (SELECT *, timezone('UTC', record_time - to_minutes(offset_minutes)) AS record_ts FROM ({JSON_READINGS}))
JOIN (SELECT station_ref AS station_id, name FROM ({CURRENT_STATIONS}) WHERE feed = 'json' AND station_ok)
     USING (station_id)
WHERE fault IS NULL AND epoch_us(ingest_ts) - epoch_us(record_ts) <= 8 * 3600000000
QUALIFY row_number() OVER (PARTITION BY name, record_ts ORDER BY ingest_ts, seq, pos) = 1
"""

FRESH_BY_LOCAL_CLOCK = f"""
SELECT feed, seq, pos, station_ref, record_time, measurement, timezone('Europe/Berlin', ingest_ts) AS local_now
FROM ({READINGS}) WHERE fault IS NULL AND record_time >= local_now - INTERVAL 8 HOUR
"""

REJECTED_LINES = f"""
SELECT seq, station_ref AS station_key, reject_reason, msg_value, ingest_ts
FROM ({VALIDATED_NOW}) JOIN (SELECT seq, msg_value FROM line_readings) USING (seq)
WHERE feed = 'delimited' AND reject_reason IS NOT NULL
"""

REJECTED_ELEMENTS = f"""
SELECT seq, pos, station_ref AS station_id, reject_reason,
       CASE WHEN reject_reason = 'bad_frame' THEN msg_value ELSE element END AS payload, ingest_ts
FROM ({VALIDATED_NOW}) JOIN (SELECT seq, msg_value FROM json_batches) USING (seq)
LEFT JOIN (SELECT seq, pos, element FROM ({BATCH_ELEMENTS})) USING (seq, pos)
WHERE feed = 'json' AND reject_reason IS NOT NULL
"""
