"""DuckDB SQL reference queries for the jobs in `parsing`."""

THRESHOLDS = "mnw, mhw, average, level1, level2, level3"
NULL_THRESHOLDS = ", ".join(f"NULL::FLOAT AS {name}" for name in THRESHOLDS.split(", "))
_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def upper(expr: str) -> str:
    """Return SQL that uppercases `expr`. DuckDB maps characters one-to-one, so sharp s is expanded to SS first."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def _parse_number_sql(expr: str, sql_type: str = "DOUBLE") -> str:
    pattern = rf"{_WHITESPACE_PATTERN}*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}*"
    stripped = f"regexp_replace({expr}, '{_WHITESPACE_PATTERN}', '', 'g')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({stripped} AS {sql_type}) END"


_DATE_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d%s([01]\d|2[0-3]):[0-5]\d"

LINE_READINGS = rf"""
SELECT seq, {upper("f[1]")} AS station_key, f[1] AS name,
       CASE WHEN regexp_full_match(f[2], '{_DATE_MINUTE_PATTERN % " "}:[0-5]\d') AND f[2] >= '0001'
            THEN TRY_CAST(f[2] AS TIMESTAMP) END AS record_time,
       {_parse_number_sql("f[4]")} AS measurement, ingest_ts,
       CASE WHEN line IS NULL THEN 'bad_frame'
            WHEN len(string_split(rtrim(line, ';'), ';')) < 4 THEN 'missing_measurement'
            WHEN record_time IS NULL THEN 'bad_time'
            WHEN measurement IS NULL THEN 'bad_measurement' END AS fault
FROM (SELECT *, nullif(substr(msg_value, 7), '') AS line, string_split(line, ';') AS f FROM line_readings)
"""

STATION_LINES = r"""
SELECT seq, ingest_ts,
       substr(msg_value, CASE WHEN regexp_matches(substr(msg_value, 7), '^\p{Lu}') THEN 7 ELSE 8 END) AS line
FROM line_stations WHERE line <> ''
"""

_THRESHOLD_FIELDS = {
    name: f"f[{index}]" for index, name in enumerate(THRESHOLDS.split(", "), start=3)
}
_PARSED_THRESHOLDS = ", ".join(
    f"{_parse_number_sql(field, 'FLOAT')} AS {name}"
    for name, field in _THRESHOLD_FIELDS.items()
)
_THRESHOLDS_OK = " AND ".join(
    f"({field} = '' OR {name} IS NOT NULL)" for name, field in _THRESHOLD_FIELDS.items()
)

LINE_STATIONS = f"""
SELECT seq, {upper("f[1]")} AS station_key, f[1] AS name, {_PARSED_THRESHOLDS},
       {_parse_number_sql("f[10]", "FLOAT")} AS easting, {_parse_number_sql("f[11]", "FLOAT")} AS northing,
       coalesce(isfinite(easting) AND isfinite(northing) AND {_THRESHOLDS_OK}, false) AS station_ok, ingest_ts
FROM (SELECT *, string_split(line, ';') AS f FROM ({STATION_LINES}))
"""

STATION_POSITIONS = f"""
SELECT seq, station_key, easting, northing, 9 + degrees(atan2(sinh(v), cos(u))) AS lon,
       degrees(chi + (2 * n - 2 * n^2 / 3 - 2 * n^3) * sin(2 * chi) + (7 * n^2 / 3 - 8 * n^3 / 5) * sin(4 * chi)
               + 56 * n^3 / 15 * sin(6 * chi)) AS lat
FROM (
    SELECT *, 1 / (2 * 298.257223563::DOUBLE - 1) AS n, 0.9996 * 6378137 / (1 + n) * (1 + n^2 / 4 + n^4 / 64) AS radius,
           n / 2 - 2 * n^2 / 3 + 37 * n^3 / 96 AS b1, n^2 / 48 + n^3 / 15 AS b2, 17 * n^3 / 480 AS b3,
           northing::DOUBLE / radius AS x, (easting::DOUBLE - 500000) / radius AS y,
           x - b1 * sin(2 * x) * cosh(2 * y) - b2 * sin(4 * x) * cosh(4 * y) - b3 * sin(6 * x) * cosh(6 * y) AS u,
           y - b1 * cos(2 * x) * sinh(2 * y) - b2 * cos(4 * x) * sinh(4 * y) - b3 * cos(6 * x) * sinh(6 * y) AS v,
           asin(sin(u) / cosh(v)) AS chi
    FROM ({LINE_STATIONS}) WHERE isfinite(easting) AND isfinite(northing))
"""

BATCH_ELEMENTS = rf"""
SELECT seq, (generate_subscripts(elements, 1) - 1)::INT AS pos, station_id,
       nullif(unnest(elements), 'null') AS element, ingest_ts
FROM (
    SELECT seq, ingest_ts, substr(msg_key, 7) AS station_id,
           regexp_replace(msg_value, '{_WHITESPACE_PATTERN}', '', 'g') AS squeezed,
           substr(squeezed, greatest(strpos(squeezed, '['), 1)) AS body,
           CASE WHEN starts_with(body, '[') AND json_valid(body) THEN json_extract(body, '$[*]')::VARCHAR[]
                ELSE regexp_extract_all(body, '\{{[^{{}}]*\}}') END AS elements
    FROM json_batches WHERE msg_value IS NOT NULL AND length(msg_key) >= 7)
"""

_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"

JSON_READINGS = rf"""
SELECT seq, pos, station_id,
       CASE WHEN regexp_full_match(stamp, '{_DATE_MINUTE_PATTERN % "T"}(:[0-5]\d(\.\d{{1,9}})?)?{_UTC_OFFSET_PATTERN}')
                 AND stamp >= '0001'
            THEN TRY_CAST(left(clock || CASE WHEN length(clock) = 16 THEN ':00' ELSE '' END, 26) AS TIMESTAMP)
       END AS record_time,
       CASE WHEN record_time IS NULL THEN NULL WHEN stamp LIKE '%Z' THEN 0
            ELSE TRY_CAST(stamp[-6] || '1' AS INT)
                 * (60 * TRY_CAST(stamp[-5:-4] AS INT) + TRY_CAST(stamp[-2:] AS INT)) END AS offset_minutes,
       CASE WHEN stamp IS NOT NULL THEN {_parse_number_sql("level")} END AS measurement, ingest_ts,
       CASE WHEN stamp IS NULL THEN 'bad_json' WHEN record_time IS NULL THEN 'bad_time'
            WHEN measurement IS NULL THEN 'bad_measurement' END AS fault
FROM (
    SELECT *, CASE WHEN json_valid(element) THEN element END AS valid,
           json_extract_string(valid, '$.timestamp') AS stamp, json_extract_string(valid, '$.value') AS level,
           regexp_replace(stamp, '{_UTC_OFFSET_PATTERN}$', '') AS clock
    FROM ({BATCH_ELEMENTS}))
"""


def _json_string_field_sql(name: str) -> str:
    return f"CASE WHEN json_type(object, '$.{name}') = 'VARCHAR' THEN json_extract_string(object, '$.{name}') END"


def _json_number_fields_sql(names: str, sql_type: str) -> str:
    return ", ".join(
        f"CASE WHEN json_type(object, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(object, '$.{name}') AS {sql_type}) END AS {name}"
        for name in names.split(", ")
    )


DECODED_MESSAGES = rf"""
SELECT seq, {_json_string_field_sql("feed")} AS feed, msg_key AS station_key, {_json_string_field_sql("name")} AS name,
       CASE WHEN regexp_full_match({_json_string_field_sql("record_time")}, '{_DATE_MINUTE_PATTERN % "T"}:[0-5]\d(\.\d{{1,6}})?')
            THEN TRY_CAST({_json_string_field_sql("record_time")} AS TIMESTAMP) END AS record_time,
       {_json_number_fields_sql("measurement", "DOUBLE")}, {_json_number_fields_sql(THRESHOLDS, "FLOAT")},
       {_json_number_fields_sql("lon, lat", "DOUBLE")}, {_json_string_field_sql("river")} AS river,
       {_json_number_fields_sql("river_km", "DOUBLE")}, ingest_ts,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN object IS NULL THEN 'bad_json'
            WHEN name IS NULL OR record_time IS NULL OR measurement IS NULL THEN 'incomplete' END AS fault
FROM (SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{{') THEN msg_value END AS object
      FROM point_messages)
"""
