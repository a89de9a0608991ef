"""Exact robust statistics for groups of any size."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.functions.binding import bind_once
from stillwell.functions.levels import is_finite
from stillwell.operators.joins import lookup_join, materialize_with_size
from stillwell.operators.rows import with_columns_evaluated_once, union_all
from stillwell.scratch import checkpoint, checkpoint_and_measure, write_out

# Maximum number of distinct values per group to collect into a single row.
MAX_COLLECT_SIZE = 20_000
_APPROX_PERCENTILE_ACCURACY = 10_000
# Values exactly on the clipping threshold are kept. This tolerance stops rounding error from excluding them.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def compute_exact_medians(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in median holds an entire group in one task's memory. Instead, a quantile sketch with a
    guaranteed rank error first bounds the median. Values below the bounds collapse into one count, values
    above them are dropped, and only the distinct values within the bounds are sorted.
    """
    values = df.filter(F.isnotnull(value_col)).select(
        *key, F.col(value_col).alias("_value")
    )
    margin = 2 / _APPROX_PERCENTILE_ACCURACY
    # Computing the upper bound from negated values makes it round up, so it covers the second middle value.
    median_bounds = values.groupBy(*key).agg(
        F.count("*").alias("_size"),
        F.percentile_approx("_value", 0.5 - margin, _APPROX_PERCENTILE_ACCURACY).alias(
            "_low"
        ),
        (
            -F.percentile_approx(
                -F.col("_value"), 0.5 - margin, _APPROX_PERCENTILE_ACCURACY
            )
        ).alias("_high"),
    )
    candidate_value = F.when(F.col("_value") >= F.col("_low"), F.col("_value")).alias(
        "_value"
    )
    counts = (
        lookup_join(values, median_bounds, key, "inner")
        .filter("_value <= _high")
        .groupBy(*key, "_size", candidate_value)
        .count()
    )
    ranked = counts.withColumn(
        "_rank", F.sum("count").over(Window.partitionBy(*key).orderBy("_value"))
    )
    lower_median = F.min(F.when(2 * F.col("_rank") >= F.col("_size"), F.col("_value")))
    upper_median = F.min(F.when(2 * F.col("_rank") > F.col("_size"), F.col("_value")))
    return ranked.groupBy(*key).agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )


def sigma_clip(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    gather_limit: int = MAX_COLLECT_SIZE,
) -> DataFrame:
    """Iteratively remove values more than `sigmas` standard deviations from their group's mean until convergence.

    Returns `n_rounds`, `n_kept`, `n_removed`, `mean` and `std` per group. The input is first reduced to value
    counts. Groups with at most `gather_limit` distinct values are collected and clipped within a single row;
    larger groups need one distributed aggregation per iteration.
    """
    counts = checkpoint(
        df.groupBy(*key, F.col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        )
    )
    large_groups = materialize_with_size(
        counts.groupBy(*key).count().filter(F.col("count") > gather_limit).select(*key)
    )
    results = []
    if large_groups.size:
        results.append(
            _clip_iteratively(
                checkpoint(lookup_join(counts, large_groups, key, "left_semi")),
                key,
                sigmas,
            )
        )
        counts = lookup_join(counts, large_groups, key, "left_anti")
    results.append(_clip_collected(counts, key, sigmas))
    return union_all(
        result.select(*key, "n_rounds", "n_kept", "n_removed", "mean", "std")
        for result in results
    )


def _clip_collected(counts: DataFrame, key: Sequence[str], sigmas: float) -> DataFrame:
    def weighted_sum(bins: Column, term_func) -> Column:
        return F.aggregate(
            bins,
            F.lit(0.0),
            lambda acc, item: acc + item.weight * term_func(item.value),
        )

    def build_state(bins: Column, n_rounds: Column) -> Column:
        """Return a struct of the bins and their moments. Shifting by the first value keeps a constant group exact."""
        total_weight = weighted_sum(bins, lambda _: 1)
        origin = bins[0].value

        def build_struct(mean: Column) -> Column:
            std = F.sqrt(
                weighted_sum(bins, lambda value: (value - mean) * (value - mean))
                / total_weight
            )
            fields = {
                "bins": bins,
                "n_rounds": n_rounds,
                "n_kept": total_weight.cast("long"),
                "mean": mean,
                "std": std,
            }
            return F.struct(*(column.alias(name) for name, column in fields.items()))

        return bind_once(
            origin + weighted_sum(bins, lambda value: value - origin) / total_weight,
            build_struct,
        )

    def clip_once(state: Column, _: Column) -> Column:
        def is_inlier(item: Column) -> Column:
            return ~_is_outlier(item.value, state["mean"], state["std"], sigmas)

        converged = is_inlier(state.bins[0]) & is_inlier(F.element_at(state.bins, -1))
        clipped = bind_once(
            F.filter(state.bins, is_inlier),
            lambda bins: build_state(bins, state.n_rounds + 1),
        )
        return F.when(converged, state).otherwise(clipped)

    histograms = counts.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("_bins"),
        F.sum("weight").alias("_size"),
    )
    # Every iteration except the last removes a bin, so the number of bins bounds the number of iterations.
    final = with_columns_evaluated_once(
        histograms,
        _final=F.aggregate("_bins", build_state(F.col("_bins"), F.lit(0)), clip_once),
    )
    return final.select(
        *key, "_final.*", (F.col("_size") - F.col("_final.n_kept")).alias("n_removed")
    )


def _clip_iteratively(
    counts: DataFrame, key: Sequence[str], sigmas: float
) -> DataFrame:
    """Sigma-clip large groups with one distributed aggregation per iteration.

    A group's retained values lie between `low` and `high`, so only these bounds are stored between iterations.
    Moments are computed around the approximate median, which is close enough to the mean for one pass to be accurate.
    """
    weight = F.col("weight")
    offset = F.col("value") - F.col("origin")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = F.greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        F.lit(0.0),
    )
    is_constant = F.min("value") == F.max("value")
    has_outliers = F.greatest(
        *(
            _is_outlier(F.col(bound), F.col("mean"), F.col("std"), sigmas)
            for bound in ("low", "high")
        )
    )
    max_deviation = F.col("std") * (sigmas * _ROUNDING_TOLERANCE_FACTOR)
    next_bounds = {
        "low": F.greatest("low", F.col("mean") - max_deviation),
        "high": F.least("high", F.col("mean") + max_deviation),
    }
    bounds = [F.min("value").alias("low"), F.max("value").alias("high")]

    active_groups = counts.groupBy(*key).agg(
        F.sum(weight).alias("size"),
        F.percentile_approx("value", 0.5, 100).alias("origin"),
        *bounds,
    )
    converged_dfs = []
    for n_rounds in count():
        moments = (
            lookup_join(
                counts,
                active_groups,
                key,
                "inner",
                F.expr("value BETWEEN low AND high"),
            )
            .groupBy(*key, "size", "origin")
            .agg(
                F.sum(weight).alias("n_kept"),
                F.when(is_constant, F.min("value"))
                .otherwise(F.col("origin") + mean_offset)
                .alias("mean"),
                F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("std"),
                *bounds,
            )
            .withColumns(
                {
                    "clips": has_outliers,
                    "n_rounds": F.lit(n_rounds),
                    "n_removed": F.col("size") - F.col("n_kept"),
                }
            )
        )
        moments, n_active = checkpoint_and_measure(
            moments, F.count_if("clips"), store=write_out
        )
        converged_dfs.append(moments.filter("NOT clips"))
        if not n_active:
            return union_all(converged_dfs)
        active_groups = (
            moments.filter("clips")
            .withColumns(next_bounds)
            .select(*active_groups.columns)
        )


def _is_outlier(value: Column, mean: Column, std: Column, sigmas: float) -> Column:
    max_deviation = std * (sigmas * _ROUNDING_TOLERANCE_FACTOR)
    return (
        (std > 0)
        & is_finite(std)
        & ~value.between(mean - max_deviation, mean + max_deviation)
    )
