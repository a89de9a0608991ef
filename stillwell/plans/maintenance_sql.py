"""DuckDB reference queries for the tables written by the jobs in `maintenance`."""

from stillwell.plans.cleaning_sql import (
    ARRIVAL_DATE,
    CLEAN_POINTS,
    VALIDATED_ON_ARRIVAL,
    VALID_NOW,
)
from stillwell.plans.dedup_sql import FIRST_ARRIVALS
from stillwell.plans.live_sql import LIVE_POINTS
from stillwell.plans.parsing_sql import THRESHOLDS
from stillwell.plans.stations_sql import CURRENT_STATIONS

BACKFILLED_POINTS = f"SELECT *, {ARRIVAL_DATE} AS arrival_date FROM ({LIVE_POINTS})"

MERGED_POINTS = f"""
WITH history AS (SELECT * FROM ({FIRST_ARRIVALS}) WHERE name IS NOT NULL AND record_time IS NOT NULL)
SELECT *, 'stored' AS origin FROM history
UNION ALL
SELECT *, 'inserted' FROM ({CLEAN_POINTS}) ANTI JOIN history USING (feed, name, record_time)
"""

CORRECTED_POINTS = """
SELECT feed, name, record_time, station_key, measurement, ingest_ts, seq, pos FROM point_log
WHERE name IS NOT NULL AND record_time IS NOT NULL AND measurement IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, name, record_time ORDER BY ingest_ts DESC, seq DESC, pos DESC) = 1
"""

_REFRESHED_ATTRIBUTES = ", ".join(
    f"CASE WHEN s.station_ok THEN s.{column} ELSE p.{column} END AS {column}"
    for column in f"{THRESHOLDS}, lon, lat".split(", ")
)
_ANY_THRESHOLD_CHANGED = " OR ".join(
    f"s.{column} IS DISTINCT FROM p.{column}" for column in THRESHOLDS.split(", ")
)

REFRESHED_POINTS = f"""
SELECT p.station_key, p.name, record_time, measurement, {_REFRESHED_ATTRIBUTES}, p.ingest_ts, p.seq, pos,
       s.station_ok IS TRUE AS refreshed, refreshed AND ({_ANY_THRESHOLD_CHANGED}) AS thresholds_changed
FROM (SELECT DISTINCT * FROM point_log WHERE feed = 'delimited') p
LEFT JOIN ({CURRENT_STATIONS}) s ON s.feed = p.feed AND s.station_key = p.station_key
"""

RECOVERED_POINTS = f"""
SELECT points.*, first_reason FROM ({VALID_NOW}) points
JOIN (SELECT feed, seq, pos, reject_reason AS first_reason FROM ({VALIDATED_ON_ARRIVAL})) USING (feed, seq, pos)
WHERE first_reason IS NOT NULL
"""
