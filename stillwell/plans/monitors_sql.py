"""DuckDB reference queries for the final output of the jobs in `monitors`."""

from stillwell.plans.cleaning_sql import ARRIVAL_TIME_UTC, IS_FRESH, VALIDATED_NOW
from stillwell.plans.series_sql import IS_FIRST_OF_SERIES, IS_MEASURED, STAGE

_PLAUSIBLY_DATED = f"""
SELECT *, {STAGE} AS stage FROM point_log WHERE {IS_MEASURED} AND record_time <= {ARRIVAL_TIME_UTC} + INTERVAL 8 HOUR
"""
_FIRST_FRESH = f"SELECT * FROM point_log WHERE {IS_MEASURED} AND {IS_FRESH} QUALIFY {IS_FIRST_OF_SERIES}"

LATEST_LEVELS = f"""
SELECT feed, station_key, name, record_time, measurement, lon, lat, stage, ingest_ts FROM ({_PLAUSIBLY_DATED})
QUALIFY row_number() OVER (PARTITION BY feed, station_key ORDER BY record_time DESC, ingest_ts, seq, pos) = 1
"""

FRESH_HOURLY_LEVELS = f"""
SELECT feed, station_key, date_trunc('hour', record_time) AS hour_start, count(*) AS n_points,
       min(measurement) AS min_level, max(measurement) AS max_level, avg(measurement) AS mean_level
FROM ({_FIRST_FRESH}) GROUP BY ALL
"""

WARNING_CHANGES = f"""
SELECT feed, station_key, record_time, measurement,
       lag(stage, 1, 0) OVER (PARTITION BY feed, station_key ORDER BY record_time) AS previous_stage, stage, ingest_ts
FROM (
    SELECT * FROM ({_PLAUSIBLY_DATED})
    QUALIFY (record_time <= max(record_time) OVER (PARTITION BY feed, station_key ORDER BY ingest_ts, seq, pos
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE)
QUALIFY stage <> previous_stage
"""

SILENCES = """
SELECT feed, station_key, ingest_ts AS last_seen_ts,
       lead(ingest_ts) OVER (PARTITION BY feed, station_key ORDER BY ingest_ts) AS resumed_ts
FROM (SELECT DISTINCT feed, station_key, ingest_ts FROM point_log WHERE station_key IS NOT NULL)
QUALIFY epoch_us(coalesce(resumed_ts, (SELECT max(ingest_ts) FROM point_log))) - epoch_us(last_seen_ts) > 8 * 3600000000
"""

FEED_PAIRS = f"""
WITH firsts AS ({_FIRST_FRESH})
SELECT station_key, record_time, a.measurement AS delimited_level, b.measurement AS json_level,
       json_level - delimited_level AS difference, greatest(a.ingest_ts, b.ingest_ts) AS paired_ts
FROM firsts a JOIN firsts b USING (station_key, record_time)
WHERE a.feed = 'delimited' AND b.feed = 'json' AND abs(epoch_us(a.ingest_ts) - epoch_us(b.ingest_ts)) <= 8 * 3600000000
"""

REJECT_RATES = f"""
SELECT to_timestamp(quarter * 900) AS window_start, count(*) AS n_messages, count(reject_reason) AS n_rejected,
       count(*) FILTER (reject_reason = 'stale') AS n_stale,
       count(*) FILTER (reject_reason = 'unknown_station') AS n_unknown, n_rejected / n_messages AS reject_share
FROM (SELECT reject_reason, epoch_us(ingest_ts) // 900000000 - unnest([0, 1, 2, 3]) AS quarter
      FROM ({VALIDATED_NOW}) WHERE feed = 'delimited')
GROUP BY quarter
"""
