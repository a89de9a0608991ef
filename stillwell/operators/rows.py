"""Common DataFrame helpers shared by most other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stillwell.operators.lanes import SkewProfile


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    repeat an entire parse for every reference to its result. Generator output is not inlined.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    drop: Sequence[str] = (),
    together: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the lowest `order`, and remove the columns in `drop`.

    Spark also applies a `row_number` filter before the shuffle (`WindowGroupLimit` in the plan), so
    even a hot key shuffles only one row per input partition.

    `together` is a subset of the key, such as a station, whose rows are co-located unless it is skewed;
    see `SkewProfile`. When it is set, `df` is read more than once, so materialize it first if it is expensive.
    """
    return _deduplicate_by_key(
        df, key, [F.asc(column) for column in order], together
    ).drop(*drop)


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    drop: Sequence[str] = (),
    together: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order`; see `first_per_key`."""
    return _deduplicate_by_key(
        df, key, [F.desc(column) for column in order], together
    ).drop(*drop)


def by_key(*key: str) -> WindowSpec:
    """Return a window partitioned by `key`, prefixed with a hash so the sort compares one long instead of full keys."""
    return Window.partitionBy(F.xxhash64(*key), *key)


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], together: Sequence[str]
) -> DataFrame:
    def keep_first_row(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return (
            input_df.withColumn("_place", F.row_number().over(window.orderBy(*order)))
            .filter("_place = 1")
            .drop("_place")
        )

    if not together:
        return keep_first_row(df, by_key(*key))
    skew = SkewProfile(df, together)
    unskewed_df = keep_first_row(
        skew.deal(df.filter(~skew.is_crowded), key), skew.by_key(key)
    ).drop("_lane")
    return (
        unskewed_df.unionByName(
            keep_first_row(df.filter(skew.is_crowded), by_key(*key))
        )
        if skew.any_crowded
        else unskewed_df
    )
