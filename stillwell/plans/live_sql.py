"""DuckDB reference queries for the final output of the jobs in `live`."""

from stillwell.plans.cleaning_sql import (
    VALID_NOW,
    VALID_ON_ARRIVAL,
    select_delimited_feed,
    select_json_feed,
)
from stillwell.plans.dedup_sql import POINTS_WITHIN_HORIZON, dedup_within_horizon_sql
from stillwell.plans.parsing_sql import STATION_LINES, upper

KEYED_LINES = f"""
SELECT source, seq, {upper("split_part(line, ';', 1)")} AS station_key, line, ingest_ts
FROM (SELECT 'readings' AS source, seq, ingest_ts, substr(msg_value, 7) AS line FROM line_readings WHERE line <> ''
      UNION ALL SELECT 'stations', * FROM ({STATION_LINES}))
"""

FORMATTED_DELIMITED_POINTS = select_delimited_feed(VALID_ON_ARRIVAL)
FORMATTED_JSON_POINTS = select_json_feed(VALID_ON_ARRIVAL)
LIVE_POINTS = dedup_within_horizon_sql(VALID_ON_ARRIVAL, "ingest_ts, seq, pos")
SNAPSHOT_POINTS = dedup_within_horizon_sql(VALID_NOW, "ingest_ts, seq, pos")

POINTS_BY_RUN = f"""
SELECT *, CASE WHEN ingest_ts < TIMESTAMPTZ '2024-10-27 12:00:00+00' THEN 1 ELSE 2 END AS run_no FROM ({LIVE_POINTS})
"""

_STATION_WATERMARKS = """
SELECT feed, max(ingest_ts) FILTER (ingest_ts < TIMESTAMPTZ '2024-10-26 00:00:00+00') AS at_first,
       max(ingest_ts) AS at_last
FROM (SELECT 'delimited' AS feed, ingest_ts FROM line_stations UNION ALL SELECT 'json', ingest_ts FROM json_stations)
GROUP BY feed
"""

POINTS_BY_RELEASE = f"""
SELECT points.*, CASE WHEN ingest_ts < at_first THEN 1 WHEN ingest_ts < at_last THEN 2 ELSE 3 END AS run_no
FROM ({LIVE_POINTS}) points LEFT JOIN ({_STATION_WATERMARKS}) USING (feed)
"""

_POINTS_NOT_IN_HISTORY = f"""
SELECT * FROM ({VALID_ON_ARRIVAL}) p ANTI JOIN ({POINTS_WITHIN_HORIZON}) h
ON p.feed = h.feed AND p.name = h.name AND p.record_time = h.record_time
   AND abs(epoch_us(p.ingest_ts) - epoch_us(h.ingest_ts)) <= 24 * 3600000000
"""
POINTS_AFTER_HISTORY = dedup_within_horizon_sql(
    _POINTS_NOT_IN_HISTORY, "ingest_ts, seq, pos"
)

STATION_TABLE = """
SELECT station_id, name, river, river_km, lon, lat, ingest_ts, seq FROM json_stations WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seq DESC) = 1 AND NOT deleted
"""
