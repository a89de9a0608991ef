"""Deduplicate rows, either globally or within a time horizon.

The `identity` columns form the dedup key. Rows with a null in any key column pass through unchanged.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from stillwell.functions.clock import ntz_to_micros, to_micros
from stillwell.operators.joins import SizedTable, lookup_join
from stillwell.operators.lanes import SkewProfile
from stillwell.operators.rows import (
    by_key,
    with_columns_evaluated_once,
    first_per_key,
    union_all,
)
from stillwell.schemas import ARRIVAL_ORDER, DEDUP_KEY, LOG_ORDER
from stillwell.scratch import checkpoint, checkpoint_and_measure, successive_tables

# The horizon extends half of this span before and after a kept row.
DEDUP_HORIZON = timedelta(hours=48)
# Maximum rows per key to collect into one array. Larger groups use a distributed, iterative algorithm.
COLLECT_LIMIT = 4096
# Maximum rows per key to collect with a window function, which attaches the array to every row of the group.
WINDOW_LIMIT = 128
# Each iteration scans this many horizon-wide time slots in each direction, taking the first rows of each slot.
SLOTS = 64
ROWS_PER_SLOT = 512
# Default state cutoff, meaning that no kept rows have been evicted.
_MIN_TIME = -(2**63)
_BYTES_PER_COUNT = 32


def dedup_first(
    df: DataFrame,
    identity: Sequence[str] = DEDUP_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Keep the first row per key, regardless of how late its duplicates arrive."""
    has_key = _all_not_null(identity)
    deduped = first_per_key(df.filter(has_key), identity, order, together=identity[:-1])
    return deduped.unionByName(df.filter(~has_key))


def dedup_within_horizon(
    df: DataFrame,
    identity: Sequence[str] = DEDUP_KEY,
    time: str = "ingest_ts",
    order: Sequence[str] = LOG_ORDER,
    span: timedelta = DEDUP_HORIZON,
) -> DataFrame:
    """Drop a row if an earlier kept row with the same key is within half of `span`, before or after it.

    "Earlier" is defined by `order`, along which `time` need not be monotonic. Bounds are inclusive. Dropped rows
    don't suppress others, so with the default span, duplicates at 0, 20 and 25 hours reduce to 0 and 25.
    """
    has_key_and_time = _all_not_null([*identity, time])
    deduped = dedup_per_horizon(
        df.filter(has_key_and_time), identity, time, order, [span]
    )
    return deduped.drop("span_micros").unionByName(df.filter(~has_key_and_time))


def dedup_points(
    points: DataFrame,
    order: Sequence[str],
    span: timedelta = DEDUP_HORIZON,
    published: DataFrame | None = None,
    memory_start: str | None = None,
) -> DataFrame:
    """Incremental `dedup_within_horizon` for points with non-null keys, using `published` points as prior state."""
    prior_state = (
        None if published is None else published.select(*DEDUP_KEY, "ingest_ts")
    )
    deduped = dedup_per_horizon(
        points,
        DEDUP_KEY,
        "ingest_ts",
        order,
        [span],
        prior_state,
        memory_start=memory_start,
    )
    return deduped.drop("span_micros")


def dedup_per_horizon(
    df: DataFrame,
    identity: Sequence[str],
    time: str,
    order: Sequence[str],
    spans: Sequence[timedelta],
    prior_state: DataFrame | None = None,
    gather_limit: int = COLLECT_LIMIT,
    memory_start: str | None = None,
) -> DataFrame:
    """Apply horizon deduplication for several spans in one shuffle, tagging each result with `span_micros`.

    All rows must have a non-null key and time. `prior_state` holds the rows kept by an earlier run, which suppress
    their duplicates but aren't returned. The `memory_start` column, where not null, is a per-row state cutoff
    in microseconds: kept rows older than the cutoff count as evicted when that row is processed.

    Deduplication is sequential within a key. A row count per key, which reads only the key columns, selects
    one of two exact methods: folding over a collected array, or `_dedup_large_groups`.
    `df` is therefore read more than once, so checkpoint it first if it is expensive to compute.
    """
    key_hash = F.xxhash64(*identity)
    rows = df.withColumns({"_hash": key_hash, "_new": F.lit(True)})
    group_sizes = rows.groupBy("_hash").agg(F.count("*").alias("_size"))
    exceeds_window, exceeds_collect = (
        F.col("_size") > limit
        for limit in (min(WINDOW_LIMIT, gather_limit), gather_limit)
    )
    group_sizes, n_keys, n_over_window, n_over_collect = checkpoint_and_measure(
        group_sizes.filter(exceeds_window) if prior_state is None else group_sizes,
        F.count("*"),
        *map(F.count_if, (exceeds_window, exceeds_collect)),
    )
    if prior_state is not None:
        # Only shuffle prior rows whose key appears in the new data. They sort before the new rows.
        prior_rows = prior_state.withColumns({"_hash": key_hash, "_new": F.lit(False)})
        incoming_keys = SizedTable(group_sizes, n_keys * _BYTES_PER_COUNT)
        prior_rows = lookup_join(
            prior_rows, incoming_keys, ["_hash"], "left_semi", salts=1
        )
        # Each group size tier rescans the rows, so checkpoint to avoid recomputing this join.
        rows = union_all(
            [rows, checkpoint(prior_rows) if n_over_window else prior_rows]
        )

    time_micros = (
        ntz_to_micros(F.col(time))
        if isinstance(df.schema[time].dataType, TimestampNTZType)
        else F.unix_micros(time)
    )
    state_cutoff = F.coalesce(memory_start or F.lit(None), F.lit(_MIN_TIME))
    value_columns = [
        name
        for name in dict.fromkeys(["_new", *order, *df.columns])
        if name not in identity
    ]
    row_struct = F.struct(
        *value_columns, time_micros.alias("_at"), state_cutoff.alias("_since")
    )
    all_spans = F.lit([to_micros(span) for span in spans]).cast("array<bigint>")

    def filter_by_group_size(
        condition: Column, n_groups: int, how: str = "left_semi"
    ) -> DataFrame:
        return lookup_join(
            rows,
            SizedTable(group_sizes.filter(condition), n_groups * _BYTES_PER_COUNT),
            ["_hash"],
            how,
        )

    small_groups = (
        filter_by_group_size(exceeds_window, n_over_window, "left_anti")
        if n_over_window
        else rows
    )
    collected = _collect_small_groups(
        SkewProfile(df, identity[:-1] or identity).deal(small_groups, identity),
        identity,
        row_struct,
    )
    if n_over_window > n_over_collect:
        medium_groups = filter_by_group_size(
            exceeds_window & ~exceeds_collect, n_over_window - n_over_collect
        ).groupBy(*identity)
        collected = collected.unionByName(
            medium_groups.agg(F.sort_array(F.collect_list(row_struct)).alias("_copies"))
        )
    results = [_dedup_collected_groups(collected, identity, all_spans)]
    if n_over_collect:
        large_groups = filter_by_group_size(exceeds_collect, n_over_collect).select(
            *identity, row_struct.alias("_copy")
        )
        results.append(_dedup_large_groups(large_groups, identity, all_spans))
    exploded = union_all(results).select(*identity, "span_micros", F.inline("_kept"))
    return exploded.filter("_new").select(*df.columns, "span_micros")


def _collect_small_groups(
    rows: DataFrame, identity: Sequence[str], row_struct: Column
) -> DataFrame:
    # Most keys have a single row, so collecting with one sort is faster than a partial and a final aggregation.
    ordered_window = Window.partitionBy("_lane", "_hash", *identity).orderBy("_copy")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        rows.withColumn("_copy", row_struct)
        .withColumns(
            {
                "_copies": F.collect_list("_copy").over(full_window),
                "_place": F.row_number().over(ordered_window),
            }
        )
        .filter("_place = 1")
        .select(*identity, "_copies")
    )


def _dedup_collected_groups(
    collected: DataFrame, identity: Sequence[str], spans: Column
) -> DataFrame:
    deduped = F.when(
        F.size("_copies") > 1,
        F.transform(spans, lambda span: _dedup_sorted_array(F.col("_copies"), span)),
    )
    per_span = with_columns_evaluated_once(collected, _thinned=deduped).select(
        "*", F.posexplode(spans).alias("_nth", "span_micros")
    )
    kept_rows = F.coalesce(F.get("_thinned", F.col("_nth")), "_copies")
    return per_span.select(*identity, "span_micros", kept_rows.alias("_kept"))


def _dedup_large_groups(
    rows: DataFrame, identity: Sequence[str], spans: Column
) -> DataFrame:
    """Deduplicate groups of any size without collecting a whole group into one array."""
    group = [*identity, "span_micros"]
    exploded_span = F.explode(spans)
    # A row older than its own state cutoff is evicted immediately and suppresses nothing.
    # Among the other rows with the same key, time and cutoff, only the first can be kept.
    is_expired = F.expr("_copy._at < _copy._since")
    distinct_rows = first_per_key(
        rows, [*identity, "_copy._at", "_copy._since"], ["_copy"]
    )
    distinct_rows, n_expired = checkpoint_and_measure(
        distinct_rows, F.count_if(is_expired)
    )
    deduped = _dedup_iteratively(
        distinct_rows.filter(~is_expired).withColumn("span_micros", exploded_span),
        group,
    )
    if not n_expired:
        return deduped
    kept_row, row = F.col("_earlier"), F.col("_copy")
    is_duplicate = (kept_row < row) & _is_within_dedup_horizon(
        kept_row["_at"], row, F.col("span_micros")
    )
    expired_rows = rows.filter(is_expired).withColumn("span_micros", exploded_span)
    state = deduped.select(*group, F.explode("_kept").alias("_earlier"))
    unmatched = lookup_join(expired_rows, state, group, "left_anti", is_duplicate)
    return deduped.unionByName(
        unmatched.select(*group, F.array("_copy").alias("_kept"))
    )


def _dedup_iteratively(pending: DataFrame, group: Sequence[str]) -> DataFrame:
    """Repeatedly resolve a prefix of each group's pending rows and drop the duplicates of the rows kept.

    One iteration covers up to `SLOTS` horizons, or two months with the default span.
    """
    results = []
    with successive_tables(pending.sparkSession) as replace_table:
        while True:
            resolved, n_unfinished = checkpoint_and_measure(
                _resolve_leading_rows(pending, group), F.count_if("_open")
            )
            results.append(resolved.drop("_open"))
            if not n_unfinished:
                return union_all(results)
            kept_times = resolved.filter("_open").select(
                *group, F.col("_kept._at").alias("_kept_at")
            )
            is_duplicate = F.exists(
                "_kept_at",
                lambda kept_at: _is_within_dedup_horizon(
                    kept_at, F.col("_copy"), F.col("span_micros")
                ),
            )
            pending = replace_table(
                lookup_join(pending, kept_times, group, "inner")
                .filter(~is_duplicate)
                .drop("_kept_at")
            )


def _resolve_leading_rows(pending: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each group's confirmed kept rows (`_kept`) and whether unresolved rows may remain (`_open`).

    The first pending row is always kept. Time is bucketed into horizon-wide slots relative to that row, so
    the next kept rows tend to be among the first in each slot, and only those candidates are deduplicated.
    A slot can hold at most one kept row. If a slot without one was truncated at `ROWS_PER_SLOT`, all rows
    after its last candidate are unresolved and deferred to the next iteration.
    """
    anchors = pending.groupBy(*group).agg(F.min("_copy")["_at"].alias("_anchor"))
    slot = F.floor(
        (F.col("_copy._at") - F.col("_anchor"))
        / F.greatest(F.col("span_micros") / 2, F.lit(1))
    )
    # After state eviction, a kept row may not suppress its whole slot. Put affected rows in a slot that never closes.
    slot = F.when(
        F.expr("_copy._since > _copy._at - span_micros DIV 2"), SLOTS
    ).otherwise(slot)
    slot_rank = F.row_number().over(by_key(*group, "_slot").orderBy("_copy"))
    candidate = (
        F.col("_copy")
        .withField("_slot", F.col("_slot"))
        .withField("_place", F.col("_place"))
    )
    candidates = (
        lookup_join(pending, anchors, group, "inner")
        .withColumn("_slot", F.greatest(F.least(slot, F.lit(SLOTS)), F.lit(-SLOTS)))
        .withColumn("_place", slot_rank)
        .filter(F.col("_place") <= ROWS_PER_SLOT)
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list(candidate)).alias("_seen"))
    )

    def is_unresolved_boundary(row: Column) -> Column:
        # The two outermost slots are overflow buckets for all more distant times, so one kept row doesn't close them.
        is_closed = F.array_contains(F.col("_likely._slot"), row["_slot"]) & (
            F.abs(row["_slot"]) < SLOTS
        )
        return (row["_place"] == ROWS_PER_SLOT) & ~is_closed

    provisional = with_columns_evaluated_once(
        candidates, _likely=_dedup_sorted_array(F.col("_seen"), F.col("span_micros"))
    )
    with_boundary = with_columns_evaluated_once(
        provisional, _doubt=F.get(F.filter("_seen", is_unresolved_boundary), 0)
    )
    confirmed = F.filter(
        "_likely", lambda row: F.isnull("_doubt") | (row <= F.col("_doubt"))
    )
    kept_rows = F.transform(confirmed, lambda row: row.dropFields("_slot", "_place"))
    return with_boundary.select(
        *group, kept_rows.alias("_kept"), F.isnotnull("_doubt").alias("_open")
    )


def _dedup_sorted_array(sorted_rows: Column, span: Column) -> Column:
    """Deduplicate one key's sorted rows. Kept rows are prepended, since the latest is the most likely to match."""

    def keep_unless_duplicate(acc: Column, row: Column) -> Column:
        is_duplicate = F.exists(
            acc, lambda kept_row: _is_within_dedup_horizon(kept_row["_at"], row, span)
        )
        return F.when(row["_new"] & is_duplicate, acc).otherwise(
            F.concat(F.array(row), acc)
        )

    return F.aggregate(sorted_rows, F.slice(sorted_rows, 1, 0), keep_unless_duplicate)


def _is_within_dedup_horizon(kept_at: Column, row: Column, span: Column) -> Column:
    return (F.abs(kept_at - row["_at"]) * 2 <= span) & (kept_at >= row["_since"])


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
