"""DuckDB reference queries for the jobs in `dedup`."""

from stillwell.plans.cleaning_sql import IS_FIRST_ARRIVAL, POINT_SELECT_LIST


def dedup_within_horizon_sql(
    source_sql: str,
    order_by: str,
    key_cols: str = "feed, name, record_time",
    time_col: str = "ingest_ts",
    reach_hours: str = "24",
    memory_start: str = "stamp - reach",
) -> str:
    """Build a recursive horizon dedup query: each step retains the next row per key that duplicates no retained row."""
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in [*key_cols.split(", "), time_col]
    )
    return f"""
    WITH RECURSIVE
    source AS MATERIALIZED ({source_sql}),
    numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {key_cols}) AS copy_of, row_number() OVER (ORDER BY {order_by}) AS turn,
               epoch_us({time_col}) AS stamp, {reach_hours} * 3600000000 AS reach, {memory_start} AS since
        FROM source WHERE {not_null_condition}),
    kept AS (
        SELECT copy_of, min(turn) AS turn, [arg_min(stamp, turn)] AS stamps FROM numbered GROUP BY copy_of
        UNION ALL
        SELECT k.copy_of, min(n.turn), list_append(k.stamps, arg_min(n.stamp, n.turn))
        FROM kept k JOIN numbered n ON n.copy_of = k.copy_of AND n.turn > k.turn
        WHERE NOT list_bool_or([abs(earlier - n.stamp) <= n.reach AND earlier >= n.since FOR earlier IN k.stamps])
        GROUP BY k.copy_of, k.stamps)
    SELECT * EXCLUDE (copy_of, turn, stamp, reach, since) FROM numbered WHERE turn IN (SELECT turn FROM kept)
    UNION ALL
    SELECT * FROM source WHERE NOT ({not_null_condition})
    """


FIRST_ARRIVALS = f"SELECT {POINT_SELECT_LIST} FROM point_log QUALIFY name IS NULL OR record_time IS NULL OR {IS_FIRST_ARRIVAL}"

POINTS_WITHIN_HORIZON = dedup_within_horizon_sql(
    f"SELECT {POINT_SELECT_LIST} FROM point_log", "seq, pos"
)

POINTS_WITH_EXPIRING_MEMORY = dedup_within_horizon_sql(
    f"SELECT {POINT_SELECT_LIST} FROM point_log",
    "seq, pos",
    memory_start="max(epoch_us(ingest_ts)) OVER (PARTITION BY feed ORDER BY seq, pos) - 48 * 3600000000",
)

EVENTS_WITHIN_HORIZON = dedup_within_horizon_sql(
    "SELECT event_id, ts, user_id, event_type FROM events",
    "ts, event_id",
    "user_id, event_type",
    "ts",
)
