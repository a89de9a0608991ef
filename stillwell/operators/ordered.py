"""Skew-resistant window operations that avoid processing an entire key in one task.

A plain `Window.partitionBy(key)` sorts all rows of a key in one task. These operators split each key
into blocks along its sort order (e.g. by day), process the blocks in parallel, and then combine the results
using a few rows per block. `block` must be non-decreasing in `order`; the choice does not affect the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stillwell.operators.rows import by_key
from stillwell.scratch import checkpoint_and_measure, temporary_tables
from stillwell.sizing import get_task_rows

# Maps each supported aggregate to a function that merges two partial results, either of which may be null.
_BINARY_COMBINERS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}

BLOCK_ROWS_CONF = "spark.stillwell.blockRows"
DEFAULT_BLOCK_ROWS = 250_000
# One day, one minute and 50 ms. The last cannot be skewed, since timestamps have microsecond precision.
TIME_BLOCK_WIDTHS = (86_400_000_000, 60_000_000, 50_000)


def offset_blocks(offset: str) -> list[Column]:
    """Return log-offset blocks for `with_running_aggregate`.

    If offsets are unique, no block at any level exceeds 2**22 rows.
    """
    return [F.shiftright(offset, 42), F.shiftright(offset, 20)]


def find_skewed_blocks(df: DataFrame, key: Sequence[str], block: Column) -> list[int]:
    """Return the values of `block` in which any key has more than `spark.stillwell.blockRows` rows."""
    max_rows = int(df.sparkSession.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))
    block_counts = df.groupBy(*key, block.alias("_block")).count()
    return (
        block_counts.filter(F.col("count") > max_rows)
        .agg(F.collect_set("_block"))
        .first()[0]
    )


def balanced_block(
    df: DataFrame,
    key: Sequence[str],
    at: Column,
    widths: Sequence[int] = TIME_BLOCK_WIDTHS,
) -> Column:
    """Return the start of each row's block along the integer column `at`, sizing blocks by row count.

    Blocks start at the first of `widths`. Those reported by `find_skewed_blocks` are split recursively
    using the next width. Each width that is needed costs one pass over `df`.
    """
    block = at - F.pmod(at, F.lit(widths[0]))
    if len(widths) == 1 or not (skewed_blocks := find_skewed_blocks(df, key, block)):
        return block
    is_skewed = block.isin(skewed_blocks)
    return F.when(
        is_skewed, balanced_block(df.filter(is_skewed), key, at, widths[1:])
    ).otherwise(block)


def with_bounded_window(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add the new columns from `build_columns(window)`, which may look up to `reach` rows back or ahead in a key.

    Rows within `reach` of a block boundary are recomputed using the rows within `2 * reach` of a boundary.
    """
    block_window = by_key(*key, "_block").orderBy(*order)
    key_window = by_key(*key).orderBy(*order)

    def is_near_boundary(n_rows: int) -> Column:
        return (
            F.lag(F.lit(1), n_rows).over(block_window).isNull()
            | F.lead(F.lit(1), n_rows).over(block_window).isNull()
        )

    windowed = df.withColumn("_block", block).withColumns(
        {
            **build_columns(block_window),
            "_edge": is_near_boundary(reach),
            "_margin": is_near_boundary(2 * reach),
        }
    )
    boundary_rows = (
        windowed.filter("_margin")
        .withColumns(build_columns(key_window))
        .filter("_edge")
    )
    return (
        windowed.filter("NOT _edge")
        .unionByName(boundary_rows)
        .drop("_block", "_edge", "_margin")
    )


def with_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    blocks: Sequence[Column],
    agg_func: Callable[[str], Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with `agg_func` (`F.sum`, `F.min` or `F.max`) of `value` over the key's preceding rows.

    The result is null for a key's first row. `order` must be unique within a key, and neither may be null.
    `blocks` go from coarse to fine; with multiple levels, the block totals are also aggregated in blocks.
    """
    block_cols = [f"_block{depth}" for depth in range(len(blocks))]
    blocked = df.withColumns(dict(zip(block_cols, blocks)))
    return _compute_running_aggregate(
        blocked, key, [*block_cols, order], agg_func, value, name
    ).drop(*block_cols)


def _compute_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    path: Sequence[str],
    agg_func: Callable[[str], Column],
    value: str,
    name: str,
) -> DataFrame:
    *block_cols, order = path
    preceding_window = (
        Window.partitionBy(*key, *block_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block_agg = agg_func(value).over(preceding_window)
    if not block_cols:
        return df.withColumn(name, within_block_agg)
    totals = df.groupBy(*key, *block_cols).agg(agg_func(value).alias(value))
    prefix_totals = _compute_running_aggregate(
        totals, key, block_cols, agg_func, value, name
    ).select(*key, *block_cols, F.col(name).alias("_carried"))
    joined = df.join(prefix_totals, [*key, *block_cols])
    return joined.withColumn(
        name, _BINARY_COMBINERS[agg_func](within_block_agg, F.col("_carried"))
    ).drop("_carried")


def aggregate_runs(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    block: Column,
    continues: Callable[[WindowSpec], Column],
    totals: dict[str, Column],
    keep: Column,
) -> DataFrame:
    """Aggregate maximal runs of consecutive rows (gaps and islands) and return those that satisfy `keep`.

    Each output row holds the key, `run_start`, `run_end` and `totals`. Runs are first found per block, and
    those at a block boundary are then merged using the same logic. Therefore `continues(window)` (whether
    a row extends the previous one), the aggregates in `totals` and `keep` may only reference `run_start`,
    `run_end` and the columns named in `totals`.

    Both merges derive their partition count from a row count. The session's shuffle settings are unsuitable
    because they are based on compressed bytes and the second merge only runs when the result is read.
    """
    spark = df.sparkSession
    # Unlike `by_key`, these lead with a stored hash column, so all steps of a merge share one shuffle and one sort.
    block_window = Window.partitionBy("_hash", *key, "_block").orderBy("run_start")
    key_window = Window.partitionBy("_hash", *key).orderBy("run_start")
    bounds = {
        "run_start": F.min("run_start"),
        "run_end": F.max("run_end"),
        "_opens_block": F.max("_opens_block"),
        "_closes_block": F.max("_closes_block"),
    }
    aggregates = [
        agg_expr.alias(name) for name, agg_expr in {**bounds, **totals}.items()
    ]

    def repartition_by_hash(
        partial_runs: DataFrame, partition_cols: Sequence[str], n_rows: int
    ) -> DataFrame:
        # Each task both sorts and aggregates, so it gets half the usual number of rows.
        n_partitions = max(
            math.ceil(2 * n_rows / get_task_rows(spark)),
            spark.sparkContext.defaultParallelism,
        )
        return partial_runs.withColumn(
            "_hash", F.xxhash64(*partition_cols)
        ).repartition(n_partitions, "_hash")

    def merge_runs(
        partial_runs: DataFrame,
        partition_cols: Sequence[str],
        window: WindowSpec,
        continues_run: Column,
    ) -> DataFrame:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partial_runs.withColumn("_opens_run", F.when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens_run").over(cumulative_window))
            .groupBy("_hash", *partition_cols, "_run")
            .agg(*aggregates)
            .drop("_hash", "_block", "_run")
        )

    initial_bounds = {"run_start": F.col(order), "run_end": F.col(order)}
    boundary_flags = {
        "_opens_block": F.lag("run_start").over(block_window).isNull(),
        "_closes_block": F.lead("run_start").over(block_window).isNull(),
    }
    at_boundary = F.col("_opens_block") | F.col("_closes_block")
    with temporary_tables(spark) as store:
        rows, n_rows = checkpoint_and_measure(
            df.withColumn("_block", block), F.count("*"), store=store
        )
        rows = (
            repartition_by_hash(rows, [*key, "_block"], n_rows)
            .withColumns(initial_bounds)
            .withColumns(boundary_flags)
        )
        partial_runs = merge_runs(
            rows, [*key, "_block"], block_window, continues(block_window)
        ).filter(at_boundary | keep)
        partial_runs, n_boundary_runs = checkpoint_and_measure(
            partial_runs, F.count_if(at_boundary)
        )
    boundary_runs = repartition_by_hash(
        partial_runs.filter(at_boundary), key, n_boundary_runs
    )
    merged_runs = merge_runs(
        boundary_runs, key, key_window, F.col("_opens_block") & continues(key_window)
    )
    return (
        partial_runs.filter(~at_boundary)
        .unionByName(merged_runs.filter(keep))
        .drop("_opens_block", "_closes_block")
    )
