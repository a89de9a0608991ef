"""DuckDB reference queries for the jobs in `audit`."""

from stillwell.plans.cleaning_sql import (
    ARRIVAL_TIME_UTC,
    ARRIVAL_DATE,
    IS_FRESH,
    VALIDATED_NOW,
    READINGS,
)
from stillwell.plans.dedup_sql import POINTS_WITHIN_HORIZON, dedup_within_horizon_sql
from stillwell.plans.parsing_sql import LINE_READINGS, LINE_STATIONS, THRESHOLDS
from stillwell.plans.series_sql import SERIES

_POINTS_WITH_DEDUP_KEY = (
    "SELECT * FROM point_log WHERE name IS NOT NULL AND record_time IS NOT NULL"
)

_OUTCOMES = f"""
SELECT *, coalesce(reject_reason, if(row_number() OVER copies = 1, 'published', 'duplicate')) AS outcome
FROM ({VALIDATED_NOW})
WINDOW copies AS (PARTITION BY feed, name, record_time, reject_reason ORDER BY ingest_ts, seq, pos)
"""

DAILY_FUNNEL = f"""
SELECT *, n_records / sum(n_records) OVER (PARTITION BY feed, arrival_date) AS share
FROM (SELECT feed, {ARRIVAL_DATE} AS arrival_date, outcome, count(*) AS n_records FROM ({_OUTCOMES}) GROUP BY ALL)
"""

STATION_SCORECARD = f"""
SELECT feed, station_ref, count(*) AS n_records, count(*) FILTER (outcome = 'published') AS n_published,
       count(*) FILTER (outcome = 'duplicate') AS n_duplicate, count(reject_reason) AS n_rejected,
       first(reject_reason ORDER BY frequency DESC, reject_reason) AS top_reason,
       max(ingest_ts) FILTER (outcome = 'published') AS last_published_ts
FROM (SELECT *, count(reject_reason) OVER (PARTITION BY feed, station_ref, outcome) AS frequency FROM ({_OUTCOMES}))
WHERE outcome <> 'bad_frame' GROUP BY ALL
"""

FUTURE_DATED_READINGS = f"""
SELECT feed, station_ref, count(*) AS n_readings, count(*) FILTER (hours > 8) AS n_ahead,
       min(hours) FILTER (hours > 8) AS min_lead_hours, max(hours) AS max_lead_hours,
       max(ingest_ts) FILTER (hours > 8) AS last_ahead_ts
FROM (SELECT *, (epoch_us(record_time) - epoch_us(ingest_ts)) / 3.6e9 AS hours FROM ({READINGS}) WHERE fault IS NULL)
GROUP BY ALL HAVING n_ahead > 0
"""

LOST_CORRECTIONS = f"""
SELECT feed, seq, pos, name, record_time, measurement, first_value(measurement) OVER copies AS kept_measurement,
       (epoch_us(ingest_ts) - epoch_us(first_value(ingest_ts) OVER copies)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT * FROM ({_POINTS_WITH_DEDUP_KEY}))
WINDOW copies AS (PARTITION BY feed, name, record_time ORDER BY ingest_ts, seq, pos)
QUALIFY measurement IS NOT NULL AND measurement IS DISTINCT FROM kept_measurement
"""

REPUBLISHED_READINGS = f"""
SELECT feed, station_key, record_time, count(*) AS n_points, count(DISTINCT name) AS n_spellings,
       n_points - n_spellings AS n_beyond_horizon, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM ({POINTS_WITHIN_HORIZON}) WHERE station_key IS NOT NULL AND name IS NOT NULL AND record_time IS NOT NULL
GROUP BY feed, station_key, record_time HAVING n_points > 1
"""

FRESHNESS_SWEEP = f"""
SELECT feed, limit_hours, sum(n_fresh)::BIGINT AS n_fresh, sum(n_rows - n_fresh)::BIGINT AS n_stale,
       count(*) FILTER (n_fresh = 0) AS n_readings_lost
FROM (
    SELECT feed, limit_hours, count(*) AS n_rows,
           count(*) FILTER (record_time >= {ARRIVAL_TIME_UTC} - to_hours(limit_hours)) AS n_fresh
    FROM (SELECT *, unnest([1, 2, 4, 8, 12, 24, 48]) AS limit_hours FROM ({READINGS}) WHERE fault IS NULL)
    GROUP BY feed, limit_hours, station_ref, record_time)
GROUP BY feed, limit_hours
"""

_PER_SPAN = f"""
SELECT feed, name, record_time, ingest_ts, seq, pos, unnest([2, 12, 24, 48, 96, 192]) AS span_hours FROM ({_POINTS_WITH_DEDUP_KEY})
"""
_KEPT_PER_SPAN = dedup_within_horizon_sql(
    _PER_SPAN,
    "seq, pos",
    "feed, name, record_time, span_hours",
    reach_hours="span_hours / 2",
)

HORIZON_SWEEP = f"""
SELECT feed, span_hours, n_kept, n_rows - n_kept AS n_dropped, n_kept - n_identities AS n_let_through
FROM (SELECT feed, span_hours, count(*) AS n_kept FROM ({_KEPT_PER_SPAN}) GROUP BY ALL)
JOIN (SELECT feed, count(*) AS n_rows, count(DISTINCT (name, record_time)) AS n_identities
      FROM ({_POINTS_WITH_DEDUP_KEY}) GROUP BY ALL) USING (feed)
"""

LOG_DISORDER = f"""
SELECT source, {ARRIVAL_DATE} AS arrival_date, count(*) AS n_messages, count(*) FILTER (late > 0) AS n_late,
       count(*) FILTER (late > 3600) AS n_over_1h, count(*) FILTER (late > 86400) AS n_over_24h,
       max(late) AS max_late_seconds
FROM (
    SELECT *, (max(epoch_us(ingest_ts)) OVER (PARTITION BY source ORDER BY seq) - epoch_us(ingest_ts)) / 1e6 AS late
    FROM (SELECT 'line_readings' AS source, seq, ingest_ts FROM line_readings
          UNION ALL SELECT 'json_batches', seq, ingest_ts FROM json_batches))
GROUP BY ALL
"""

SNAPSHOT_DRIFT = f"""
WITH versions AS (
    SELECT station_key, ingest_ts, station_ok, [{THRESHOLDS}, easting, northing] AS facts FROM ({LINE_STATIONS})
    QUALIFY row_number() OVER (PARTITION BY station_key, ingest_ts ORDER BY seq DESC) = 1),
newest AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY ingest_ts DESC) = 1)
SELECT r.station_key,
       count(*) FILTER (n.station_ok AND h.station_ok AND n.facts IS NOT DISTINCT FROM h.facts) AS n_same,
       count(*) FILTER (n.station_ok AND h.station_ok AND n.facts IS DISTINCT FROM h.facts) AS n_changed,
       count(*) FILTER (n.station_ok AND h.station_ok IS NOT TRUE) AS n_gained,
       count(*) FILTER (NOT n.station_ok AND h.station_ok) AS n_lost
FROM (SELECT * FROM ({LINE_READINGS}) WHERE fault IS NULL AND {IS_FRESH}) r
ASOF LEFT JOIN versions h ON h.station_key = r.station_key AND r.ingest_ts >= h.ingest_ts
JOIN newest n ON n.station_key = r.station_key
GROUP BY ALL HAVING n_changed + n_gained + n_lost > 0
"""

FEED_AGREEMENT = f"""
SELECT station_key, count(b - a) AS n_pairs, count(a) - n_pairs AS n_only_delimited, count(b) - n_pairs AS n_only_json,
       median(b - a) AS median_difference, avg(abs(b - a)) AS mean_abs_difference, max(abs(b - a)) AS max_abs_difference
FROM (SELECT station_key, max(measurement) FILTER (feed = 'delimited') AS a,
             max(measurement) FILTER (feed = 'json') AS b
      FROM ({SERIES}) GROUP BY station_key, record_time)
GROUP BY station_key HAVING count(a) > 0 AND count(b) > 0
"""
