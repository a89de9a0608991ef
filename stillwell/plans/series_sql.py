"""DuckDB SQL reference queries for the jobs in `series`."""

IS_MEASURED = (
    "station_key IS NOT NULL AND record_time IS NOT NULL AND isfinite(measurement)"
)
IS_FIRST_OF_SERIES = "row_number() OVER (PARTITION BY feed, station_key, record_time ORDER BY ingest_ts, seq, pos) = 1"
STAGE = """CASE WHEN measurement >= level3 THEN 3 WHEN measurement >= level2 THEN 2
                WHEN measurement >= level1 THEN 1 ELSE 0 END"""
_SERIES_WINDOW = "WINDOW w AS (PARTITION BY feed, station_key ORDER BY record_time)"

SERIES = f"SELECT *, {STAGE} AS stage FROM point_log WHERE {IS_MEASURED} QUALIFY {IS_FIRST_OF_SERIES}"

HOURLY_LEVELS = f"""
SELECT feed, station_key, date_trunc('hour', record_time) AS hour_start, avg(measurement) AS level
FROM ({SERIES}) GROUP BY ALL
"""

DAILY_LEVELS = f"""
SELECT feed, station_key, record_time::DATE AS record_date, count(*) AS n_points, min(measurement) AS min_level,
       max(measurement) AS max_level, avg(measurement) AS mean_level,
       first(record_time ORDER BY measurement DESC, record_time) AS peak_time,
       count(*) FILTER (measurement < mnw AND NOT isnan(mnw)) AS n_below_mnw,
       count(*) FILTER (measurement > mhw) AS n_above_mhw
FROM ({SERIES}) GROUP BY ALL
"""

GAPS = f"""
WITH steps AS (
    SELECT feed, station_key, lag(record_time) OVER w AS gap_start, record_time AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM ({SERIES}) {_SERIES_WINDOW} QUALIFY step IS NOT NULL),
usual AS (
    SELECT feed, station_key, step AS usual FROM steps GROUP BY feed, station_key, step
    QUALIFY row_number() OVER (PARTITION BY feed, station_key ORDER BY count(*) DESC, step) = 1)
SELECT feed, station_key, gap_start, gap_end, step / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM steps JOIN usual USING (feed, station_key) WHERE step > 3600000000 AND step > 3 * usual
"""

STUCK_RUNS = f"""
SELECT feed, station_key, min(record_time) AS run_start, max(record_time) AS run_end, count(*) AS n_points, measurement
FROM (SELECT *, row_number() OVER w
                - row_number() OVER (PARTITION BY feed, station_key, measurement + 0 ORDER BY record_time) AS run
      FROM ({SERIES}) {_SERIES_WINDOW})
GROUP BY feed, station_key, measurement, run HAVING n_points >= 4 AND run_end >= run_start + INTERVAL 6 HOUR
"""

SPIKES = f"""
SELECT feed, station_key, record_time, measurement, median(measurement) OVER five AS local_median,
       measurement - local_median AS deviation
FROM ({SERIES})
WINDOW five AS (PARTITION BY feed, station_key ORDER BY record_time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER five = 5 AND abs(deviation) > 30
"""

QUARTER_HOURS = f"""
WITH segments AS (
    SELECT feed, station_key, epoch_us(record_time) AS t0, measurement AS y0,
           lead(epoch_us(record_time)) OVER w AS t1, lead(measurement) OVER w AS y1
    FROM ({SERIES}) {_SERIES_WINDOW})
SELECT feed, station_key, make_timestamp(t0) AS grid_time, y0 AS water_level, false AS interpolated
FROM segments WHERE t0 % 900000000 = 0
UNION ALL
SELECT feed, station_key, make_timestamp(t), y0 + (y1 - y0) * (t - t0) / (t1 - t0), true
FROM (SELECT *, unnest(range(t0 - t0 % 900000000, t1, 900000000)) AS t FROM segments WHERE t1 - t0 <= 8 * 3600000000)
WHERE t > t0
"""

FLOOD_EPISODES = f"""
WITH marked AS (
    SELECT *, (lag(stage) OVER w > 0 AND record_time <= lag(record_time) OVER w + INTERVAL 8 HOUR) IS NOT TRUE AS opens
    FROM ({SERIES}) {_SERIES_WINDOW})
SELECT feed, station_key, min(record_time) AS start_time, max(record_time) AS end_time, count(*) AS n_points,
       max(measurement) AS peak_level, first(record_time ORDER BY measurement DESC, record_time) AS peak_time,
       max(stage) AS max_stage
FROM (SELECT *, sum(opens::INT) OVER w AS episode FROM marked WHERE stage > 0 {_SERIES_WINDOW})
GROUP BY feed, station_key, episode
"""

FASTEST_RISES = f"""
WITH rises AS (
    SELECT *, record_time::DATE AS record_date, measurement - min(measurement) OVER (
        PARTITION BY feed, station_key ORDER BY record_time RANGE INTERVAL 3 HOUR PRECEDING) AS rise
    FROM ({SERIES})),
steepest AS (
    SELECT * FROM rises WHERE rise > 0
    QUALIFY row_number() OVER (PARTITION BY feed, station_key, record_date ORDER BY rise DESC, record_time) = 1)
SELECT feed, record_date,
       (row_number() OVER (PARTITION BY feed, record_date ORDER BY rise DESC, station_key))::INT AS rise_rank,
       station_key, record_time, measurement, rise
FROM steepest QUALIFY rise_rank <= 10
"""

# Parquet statistics exclude NaN, so DuckDB may optimize away the range checks. Filter out NaN explicitly.
FLOOD_MAP = f"""
SELECT floor(lon * 4)::INT AS cell_x, floor(lat * 4)::INT AS cell_y, date_trunc('hour', record_time) AS hour_start,
       count(DISTINCT (feed, station_key)) AS n_series,
       count(DISTINCT (feed, station_key)) FILTER (stage > 0) AS n_warning, max(stage) AS max_stage
FROM ({SERIES}) WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND NOT isnan(lon + lat) GROUP BY ALL
"""

_LAGGED_HOURS_CTES = f"""
hours AS MATERIALIZED (SELECT * FROM ({HOURLY_LEVELS}) WHERE feed = 'json'),
places AS (
    SELECT station_key, river, river_km FROM ({SERIES}) WHERE feed = 'json'
    QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY record_time DESC) = 1),
pairs AS (
    SELECT river, station_key AS upstream_key,
           lead(station_key) OVER (PARTITION BY river ORDER BY river_km, station_key) AS downstream_key
    FROM places WHERE river IS NOT NULL AND isfinite(river_km)),
lagged AS MATERIALIZED (
    SELECT pairs.*, date_diff('hour', up.hour_start, down.hour_start)::INT AS lag_hours, up.level AS x, down.level AS y
    FROM pairs JOIN hours up ON up.station_key = upstream_key JOIN hours down ON down.station_key = downstream_key
    WHERE lag_hours BETWEEN 0 AND 24),
best AS (
    SELECT river, upstream_key, downstream_key, lag_hours, corr(y, x) AS correlation, count(*) AS n_hours,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM lagged GROUP BY river, upstream_key, downstream_key, lag_hours
    HAVING n_hours >= 48 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9
    QUALIFY row_number() OVER (PARTITION BY upstream_key ORDER BY correlation DESC, lag_hours) = 1)
"""

TRAVEL_TIMES = (
    f"WITH {_LAGGED_HOURS_CTES} SELECT * EXCLUDE (slope, intercept) FROM best"
)

UPSTREAM_FITS = f"""
WITH {_LAGGED_HOURS_CTES}
SELECT upstream_key, downstream_key, lag_hours, n_hours, slope, intercept,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM best JOIN lagged USING (upstream_key, downstream_key, lag_hours) GROUP BY ALL
"""
