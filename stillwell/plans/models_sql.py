"""DuckDB reference queries for the non-prediction columns returned by the jobs in `models`."""

from stillwell.plans.models import HOLDOUT_START
from stillwell.plans.series_sql import HOURLY_LEVELS, SERIES

LEVELS_THREE_HOURS_APART = f"""
WITH hours AS ({HOURLY_LEVELS})
SELECT a.feed, a.station_key, a.hour_start, a.level AS current_level, b.level AS actual_level
FROM hours a LEFT JOIN hours b
ON a.feed = b.feed AND a.station_key = b.station_key AND b.hour_start = a.hour_start + INTERVAL 3 HOUR
WHERE a.hour_start >= '{HOLDOUT_START}'
"""

ONSET_CASES = f"""
WITH points AS (SELECT *, date_trunc('hour', record_time) AS hour_start FROM ({SERIES})),
cases AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY feed, station_key, hour_start ORDER BY record_time DESC) = 1)
SELECT feed, station_key, c.hour_start, c.measurement, c.level1, bool_or(p.measurement >= c.level1) AS reached
FROM cases c JOIN points p USING (feed, station_key)
WHERE isfinite(c.level1) AND c.measurement < c.level1 AND c.hour_start >= '{HOLDOUT_START}'
  AND date_diff('hour', c.hour_start, p.hour_start) BETWEEN 1 AND 6
GROUP BY ALL
"""

AUTOCORRELATIONS = f"""
WITH hours AS ({HOURLY_LEVELS}),
lags AS (
    SELECT feed, station_key, date_diff('hour', a.hour_start, b.hour_start) AS lag, corr(a.level, b.level) AS r
    FROM hours a JOIN hours b USING (feed, station_key) WHERE lag IN (6, 12, 24)
    GROUP BY ALL HAVING count(*) >= 48 AND isfinite(r))
SELECT feed, station_key, max(r) FILTER (lag = 6) AS r6, max(r) FILTER (lag = 12) AS r12,
       max(r) FILTER (lag = 24) AS r24
FROM lags GROUP BY ALL HAVING count(*) = 3
"""
