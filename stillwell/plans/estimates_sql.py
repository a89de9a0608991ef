"""DuckDB reference queries for the exact values that the jobs in `estimates` approximate."""

from stillwell.plans.cleaning_sql import ARRIVAL_DATE
from stillwell.plans.parsing_sql import LINE_READINGS
from stillwell.plans.series_sql import SERIES

LEVELS_PER_SERIES = f"SELECT feed, station_key, list(measurement) AS levels FROM ({SERIES}) GROUP BY ALL"

LAGS_PER_DAY = f"""
SELECT feed, {ARRIVAL_DATE} AS arrival_date,
       list((epoch_us(timezone('Europe/Berlin', ingest_ts)) - epoch_us(record_time)) / 1e6) AS lags
FROM point_log WHERE record_time IS NOT NULL GROUP BY ALL
"""

DISTINCT_READINGS = f"""
WITH arrivals AS (
    SELECT feed, {ARRIVAL_DATE} AS day, (name, record_time) AS reading FROM point_log
    WHERE name IS NOT NULL AND record_time IS NOT NULL)
SELECT feed, arrival_date, count(*) FILTER (day = arrival_date) AS n_rows,
       count(DISTINCT reading) FILTER (day = arrival_date) AS distinct_day,
       count(DISTINCT reading) FILTER (day >= arrival_date - 1) AS distinct_two_days,
       count(DISTINCT reading) AS distinct_to_date
FROM (SELECT DISTINCT feed, day AS arrival_date FROM arrivals) JOIN arrivals USING (feed)
WHERE day <= arrival_date GROUP BY ALL
"""

HEAVY_SENDERS = f"""
SELECT *, (sum(est_messages) OVER (PARTITION BY feed, arrival_date))::BIGINT AS n_feed_messages
FROM (
    SELECT feed, {ARRIVAL_DATE} AS arrival_date, station_ref, count(*) AS est_messages
    FROM (SELECT 'delimited' AS feed, ingest_ts, station_key AS station_ref FROM ({LINE_READINGS})
          UNION ALL SELECT 'json', ingest_ts, substr(msg_key, 7) FROM json_batches)
    WHERE station_ref <> '' GROUP BY ALL)
QUALIFY 100 * est_messages >= n_feed_messages
"""

READINGS_SEEN_BEFORE = f"""
SELECT name, record_time, count(*) AS n_messages, bool_or(known IS NOT NULL) AS seen
FROM ({LINE_READINGS})
LEFT JOIN (SELECT DISTINCT name, record_time, true AS known FROM point_log WHERE feed = 'delimited')
     USING (name, record_time)
WHERE fault IS NULL GROUP BY ALL
"""
