"""Data sketches: a Bloom filter stored as a table, running distinct counts, and approximate quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each key sets this many bits in one 64-bit word. At three keys per word, the false positive rate is about 0.2%.
BITS_PER_KEY = 6
KEYS_PER_WORD = 3
# 2**14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter of the keys in `df`, as rows of `word`, `bits` and the constant `n_words`.

    The filter is sized from the data and stays distributed, so it does not have to fit on one machine.
    """
    n_keys = df.agg(F.approx_count_distinct(F.xxhash64(*key))).first()[0]
    n_words = n_keys // KEYS_PER_WORD + 1024
    words = df.groupBy(_bloom_word_index(key, n_words).alias("word")).agg(
        F.bit_or(_bloom_bit_mask(key)).alias("bits")
    )
    return words.withColumn("n_words", F.lit(n_words).cast("long"))


def with_maybe_seen(
    df: DataFrame, key: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add `maybe_seen` to rows with distinct keys: true for every key in the filter and for rare false positives."""
    size_row = bloom_filter.select("n_words").first()
    probes = df.withColumn(
        "word", _bloom_word_index(key, size_row.n_words if size_row else 1)
    )
    mask = _bloom_bit_mask(key)
    maybe_seen = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probes.join(bloom_filter.select("word", "bits"), "word", "left").select(
        *df.columns, maybe_seen.alias("maybe_seen")
    )


def estimate_running_distinct(
    df: DataFrame, group_col: str, date_col: str, key: Sequence[str]
) -> DataFrame:
    """Compute `n_rows` and approximate daily, two-day and cumulative distinct key counts per group and day.

    The input is scanned once to build one HyperLogLog sketch per day; longer periods merge the daily sketches.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*key), HLL_REGISTER_BITS)
    daily_sketches = df.groupBy(group_col, date_col).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )
    date_window = Window.partitionBy(group_col).orderBy(F.unix_date(date_col))

    def estimate_distinct_since(day_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(day_offset, 0))
        )

    estimates = {
        "distinct_day": F.hll_sketch_estimate("sketch"),
        "distinct_two_days": estimate_distinct_since(-1),
        "distinct_to_date": estimate_distinct_since(Window.unboundedPreceding),
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def estimate_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float,
    count: str,
) -> DataFrame:
    """Compute the exact row `count` per key and, for each named quantile, an observed value within `rank_error` of it."""
    estimate = F.percentile_approx(
        value, list(quantiles.values()), round(4 / rank_error)
    )
    summary = df.groupBy(*key).agg(F.count("*").alias(count), estimate.alias("_values"))
    return summary.select(
        *key,
        count,
        *(F.col("_values")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def _bloom_word_index(key: Sequence[str], n_words: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(n_words))


def _bloom_bit_mask(key: Sequence[str]) -> Column:
    """Build a 64-bit mask, using six-bit slices of a second hash as the bit positions to set."""
    second_hash = f"xxhash64('bits', {', '.join(key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({second_hash}, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return F.expr(" | ".join(bit_exprs))
