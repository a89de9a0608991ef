"""DuckDB SQL reference queries for the jobs in `stations`. Distances are computed with a brute-force cross join."""

from stillwell.plans.parsing_sql import (
    LINE_STATIONS,
    NULL_THRESHOLDS,
    STATION_POSITIONS,
    THRESHOLDS,
    upper,
)

TRACKED_COLUMNS = f"name, {THRESHOLDS}, lon, lat, river, river_km, station_ok"

VERSIONS = f"""
SELECT 'delimited' AS feed, station_key AS station_ref, station_key, name, {THRESHOLDS}, lon, lat,
       NULL::VARCHAR AS river, NULL::DOUBLE AS river_km, station_ok, ingest_ts, seq, false AS deleted
FROM ({LINE_STATIONS}) LEFT JOIN (SELECT seq, lon, lat FROM ({STATION_POSITIONS})) USING (seq)
UNION ALL
SELECT 'json', station_id, {upper("name")}, name, {NULL_THRESHOLDS}, lon, lat, river, river_km, name IS NOT NULL,
       ingest_ts, seq, deleted
FROM json_stations WHERE station_id IS NOT NULL
"""

VERSION_PER_INSTANT = f"""
SELECT * FROM ({VERSIONS}) QUALIFY row_number() OVER (PARTITION BY feed, station_ref, ingest_ts ORDER BY seq DESC) = 1
"""

CURRENT_STATIONS = f"""
SELECT * EXCLUDE (deleted) FROM ({VERSIONS})
QUALIFY row_number() OVER (PARTITION BY feed, station_ref ORDER BY ingest_ts DESC, seq DESC) = 1 AND NOT deleted
"""

_ANY_COLUMN_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER w"
    for name in [*TRACKED_COLUMNS.split(", "), "deleted"]
)

VALIDITY_PERIODS = f"""
SELECT feed, station_ref, ingest_ts AS valid_from,
       lead(ingest_ts) OVER (PARTITION BY feed, station_ref ORDER BY ingest_ts) AS valid_to, {TRACKED_COLUMNS}
FROM (SELECT * FROM ({VERSION_PER_INSTANT})
      WINDOW w AS (PARTITION BY feed, station_ref ORDER BY ingest_ts) QUALIFY {_ANY_COLUMN_CHANGED})
QUALIFY NOT deleted
"""

NAME_COLLISIONS = f"""
SELECT station_ref AS station_id, name, station_key, count(*) OVER (PARTITION BY station_key) AS n_same_key,
       count(*) OVER (PARTITION BY name) AS n_same_name
FROM ({CURRENT_STATIONS}) WHERE feed = 'json' AND name IS NOT NULL QUALIFY n_same_key > 1
"""

IMPLAUSIBLE_STATIONS = rf"""
SELECT * FROM (
    SELECT feed, station_ref, name, unnest([
        CASE WHEN lon IS NULL OR lat IS NULL THEN 'no_position' END,
        CASE WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'position_off_globe' END,
        CASE WHEN lat = 0 THEN 'placeholder_position' END,
        CASE WHEN mnw > least(average, mhw) OR average > mhw THEN 'water_marks_out_of_order' END,
        CASE WHEN average > least(level1, level2, level3) OR level1 > least(level2, level3) OR level2 > level3
             THEN 'warning_levels_out_of_order' END,
        CASE WHEN list_contains([isfinite(mark) FOR mark IN [{THRESHOLDS}]], false) THEN 'threshold_not_finite' END,
        CASE WHEN feed = 'delimited' AND regexp_matches(name, '^\p{{Ll}}') THEN 'initial_lost' END]) AS issue
    FROM ({CURRENT_STATIONS}) WHERE station_ok)
WHERE issue IS NOT NULL
"""

_DISTANCES = f"""
WITH located AS (
    SELECT * FROM ({CURRENT_STATIONS}) WHERE station_ok AND abs(lon) <= 180 AND abs(lat) <= 90 AND NOT isnan(lon + lat))
SELECT a.feed, a.station_ref, b.feed AS to_feed, b.station_ref AS to_ref, a.station_key = b.station_key AS same_name,
       2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM located a, located b
"""

CROSS_FEED_MATCHES = f"""
SELECT station_ref AS line_key, to_ref AS json_id, distance_m, same_name FROM ({_DISTANCES})
WHERE feed = 'delimited' AND to_feed = 'json' AND distance_m <= 250
QUALIFY row_number() OVER (PARTITION BY station_ref ORDER BY distance_m, to_ref) = 1
"""

NEAREST_STATIONS = f"""
SELECT feed, station_ref,
       (row_number() OVER (PARTITION BY feed, station_ref ORDER BY distance_m, to_ref))::INT AS neighbour_rank,
       to_ref AS neighbour_ref, distance_m
FROM ({_DISTANCES}) WHERE feed = to_feed AND station_ref <> to_ref QUALIFY neighbour_rank <= 3
"""

SITES = f"""
WITH RECURSIVE
links AS MATERIALIZED (SELECT feed, station_ref, to_feed, to_ref FROM ({_DISTANCES}) WHERE distance_m <= 250),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.feed, r.station_ref, l.to_feed, l.to_ref
    FROM reached r JOIN links l ON l.feed = r.to_feed AND l.station_ref = r.to_ref)
SELECT feed, station_ref, min(to_feed || ':' || to_ref) AS site_id, count(*) AS n_stations,
       count(DISTINCT to_feed)::INT AS n_feeds
FROM reached GROUP BY ALL
"""
