"""Skew-resistant lookup and as-of joins between fact and dimension tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from stillwell.operators.ordered import (
    balanced_block,
    with_bounded_window,
    with_running_aggregate,
)
from stillwell.operators.rows import last_per_key
from stillwell.scratch import checkpoint, checkpoint_and_measure

BROADCAST_BYTES_CONF = "spark.stillwell.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
NUM_SALTS = 16
# Fraction of the fact rows at which a key is considered hot.
HOT_SHARE = 1 / 1024
# Maximum number of versions, or version ranges, that an as-of join compares a row against at a time.
FAN_OUT = 32


@dataclass(frozen=True)
class SizedTable:
    """A materialized table and its measured `size` in bytes, which is 0 only if the table is empty."""

    rows: DataFrame
    size: int


def materialize_with_size(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizedTable:
    return SizedTable(*checkpoint_and_measure(df, _total_bytes(df), store=store))


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame | SizedTable,
    key: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join batch or streaming `facts` to a `lookup_table` that has few rows per `key`.

    The lookup table is materialized once and measured. Up to `spark.stillwell.broadcastBytes`, it is
    broadcast to avoid shuffling the facts. Larger tables use a shuffle join with each hot key salted
    across `salts` partitions, which adaptive query execution splits further if they are still skewed.
    Only the lookup rows of hot keys are replicated; detecting those keys costs an extra pass over the facts.
    The two sides must not share any column names other than the join key.
    """
    sized_table = (
        lookup_table
        if isinstance(lookup_table, SizedTable)
        else materialize_with_size(lookup_table)
    )
    lookup_df = sized_table.rows
    can_broadcast = sized_table.size <= int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if not can_broadcast and salts > 1:
        salt_count = F.when(_is_hot_key(facts, key), salts).otherwise(1)
        facts = facts.withColumn(
            "_salt", F.pmod(F.hash(*_get_salt_columns(facts)), salt_count)
        )
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        key = [*key, "_salt"]
    key_aliases = {name: f"_their_{name}" for name in key}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    join_condition = reduce(
        and_, (F.col(left) == F.col(right) for left, right in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    joined = facts.join(
        F.broadcast(lookup_df) if can_broadcast else hint_shuffle_join(lookup_df),
        join_condition,
        how,
    )
    return joined.drop("_salt", *key_aliases.values())


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast based on a size estimate that ignores exploded rows."""
    return df.hint("shuffle_merge")


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time: str = "ingest_ts",
    tiebreak: str = "seq",
    content: Column | None = None,
) -> DataFrame:
    """Enrich each fact with the remaining columns of its key's latest version at or before the fact's `time`.

    `time` is a timestamp column on both sides. Among versions with equal timestamps, the one with the
    greatest `tiebreak` is used. Facts that precede their key's first version get nulls.

    Versions are converted to validity periods and joined with `lookup_join`, so the facts are never sorted.
    If any key has more than `FAN_OUT` versions, the periods are grouped into an interval tree with that
    fan-out. Each fact traverses it with one small join per level instead of being compared to every version.

    `content` must represent all values that a version adds to a fact. When it is given, consecutive versions with
    equal content can share a period, so a changelog of mostly unchanged entries stays small enough to broadcast.
    """
    versions = versions.withColumnRenamed(time, "_from")
    is_current = (F.col(time) >= F.col("_from")) & (
        F.isnull("_until") | (F.col(time) < F.col("_until"))
    )
    # Taking FAN_OUT + 1 versions per key detects whether any key exceeds the limit without shuffling all versions.
    version_window = Window.partitionBy(*key).orderBy("_from", tiebreak)
    is_unchanged = (
        F.lit(False)
        if content is None
        else content.eqNullSafe(F.lag(content).over(version_window))
    )
    periods = (
        versions.withColumn("_number", F.row_number().over(version_window))
        .filter(F.col("_number") <= FAN_OUT + 1)
        .withColumn("_repeats", is_unchanged & F.col("_number").between(2, FAN_OUT))
        .filter("NOT _repeats")
        .withColumn("_until", F.lead("_from").over(version_window))
        .drop(tiebreak, "_repeats")
    )
    periods, size_bytes, max_versions = checkpoint_and_measure(
        periods, _total_bytes(periods), F.max("_number")
    )
    if max_versions <= FAN_OUT:
        return lookup_join(
            facts, SizedTable(periods, size_bytes), key, condition=is_current
        ).drop("_number", "_from", "_until")
    return _join_via_interval_tree(
        facts,
        last_per_key(versions, [*key, "_from"], [tiebreak], [tiebreak]),
        key,
        is_current,
    )


def _join_via_interval_tree(
    facts: DataFrame, versions: DataFrame, key: Sequence[str], is_current: Column
) -> DataFrame:
    periods, max_versions = checkpoint_and_measure(
        _number_validity_periods(checkpoint(versions), key), F.max("_number") + 1
    )
    branch_size = FAN_OUT
    while branch_size * FAN_OUT < max_versions:
        branch_size *= FAN_OUT
    facts = facts.withColumn("_node", F.lit(0).cast("long"))
    while branch_size > 1:
        # Unmatched facts default to branch 0, so it needs no row and keys with few versions stay out of these joins.
        branches = (
            periods.filter(F.col("_number") >= branch_size)
            .groupBy(*key, F.expr(f"_number DIV {branch_size}").alias("_branch"))
            .agg(
                F.min("_from").alias("_from"),
                F.max_by("_until", "_from").alias("_until"),
            )
            .withColumn("_node", F.expr(f"_branch DIV {FAN_OUT}"))
        )
        facts = lookup_join(facts, branches, [*key, "_node"], condition=is_current)
        facts = facts.withColumn("_node", F.coalesce("_branch", F.lit(0))).drop(
            "_branch", "_from", "_until"
        )
        branch_size //= FAN_OUT
    leaves = periods.withColumn("_node", F.expr(f"_number DIV {FAN_OUT}")).drop(
        "_number"
    )
    return lookup_join(facts, leaves, [*key, "_node"], condition=is_current).drop(
        "_node", "_from", "_until"
    )


def _number_validity_periods(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    block = balanced_block(versions, key, F.unix_micros("_from"))
    periods = with_bounded_window(
        versions, key, ["_from"], block, lambda w: {"_until": F.lead("_from").over(w)}
    )
    numbered = with_running_aggregate(
        periods.withColumn("_one", F.lit(1)),
        key,
        "_from",
        [block],
        F.sum,
        "_one",
        "_number",
    )
    return numbered.fillna({"_number": 0}).drop("_one")


def _is_hot_key(facts: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate that matches every hot key, and at most `1 / HOT_SHARE` keys in total.

    For streaming input it matches all keys, since any of them may become hot.
    """
    if facts.isStreaming:
        return F.lit(True)
    key_hash = F.xxhash64(
        *(F.col(name).cast(facts.schema[name].dataType) for name in key)
    )
    hot_key_hashes = (
        facts.select(key_hash.alias("key")).freqItems(["key"], HOT_SHARE).first()[0]
    )
    return key_hash.isin(hot_key_hashes)


def _get_salt_columns(facts: DataFrame) -> list[str]:
    """Return columns that distinguish rows. A salt hashed from them is deterministic across task retries."""
    offset_cols = [name for name in ("seq", "pos") if name in facts.columns]
    return offset_cols or [
        field.name
        for field in facts.schema
        if "map<" not in field.dataType.simpleString()
    ]


def _total_bytes(df: DataFrame) -> Column:
    return F.sum(_row_bytes(df.schema, F.col))


def _row_bytes(schema: StructType, get_field: Callable[[str], Column]) -> Column:
    """Estimate a row's size in Spark's memory: a header, one word per field, and all variable-length data."""
    var_length_fields = [
        f
        for f in schema
        if isinstance(
            f.dataType, StringType | BinaryType | StructType | ArrayType | MapType
        )
    ]
    return sum(
        (_value_bytes(get_field(f.name), f.dataType) for f in var_length_fields),
        F.expr(f"{16 + 8 * len(schema)}L"),
    )


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return _row_bytes(kind, value.getField)
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _value_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.expr("16L"),
            lambda acc, item: acc + 8 + _value_bytes(item, kind.elementType),
        )
        return F.zeroifnull(array_bytes)
    return F.lit(0)
