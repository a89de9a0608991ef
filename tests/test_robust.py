import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwell.operators.robust import compute_exact_medians, sigma_clip
from stillwell.plans.series import clipped_level_baselines
from stillwell.plans.series_sql import SERIES
from tests.build import make_df, values
from tests.compare import run_sql


def make_sample_groups():
    rng = np.random.default_rng(3)
    return {
        "one": [4.0],
        "two": [1.0, 2.0],
        "constant": [0.1] * 7,
        "exactly on the limit": [0.3] * 9 + [1.7],
        "heavy tails": list(rng.standard_cauchy(400).round(1)),
        "far from zero": [*(1e9 + rng.normal(size=51)), 1e9 + 40],
        "staircase": [0.0] * 30 + [3.0**power for power in range(6)],
    }


def make_grouped_df(spark, levels_by_key):
    rows = [
        {"key": key, "level": level}
        for key, levels in levels_by_key.items()
        for level in levels
    ]
    return make_df(spark, "key STRING, level DOUBLE", rows)


def reference_sigma_clip(levels):
    """Compute the expected sigma clipping result using exact rational arithmetic."""
    remaining, n_rounds = [Fraction(level) for level in levels], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [level for level in remaining if (level - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                n_rounds,
                len(remaining),
                len(levels) - len(remaining),
                float(mean),
                float(variance) ** 0.5,
            )
        remaining, n_rounds = inliers, n_rounds + 1


@pytest.mark.parametrize("gather_limit", [1000, 5, 0])
def test_sigma_clip_matches_reference_on_both_code_paths(spark, gather_limit):
    result = values(
        sigma_clip(
            make_grouped_df(spark, make_sample_groups()),
            ["key"],
            "level",
            gather_limit=gather_limit,
        )
    )
    assert [row[0] for row in result] == sorted(make_sample_groups())
    for key, *actual in result:
        assert actual == pytest.approx(
            reference_sigma_clip(make_sample_groups()[key]), rel=1e-9, abs=1e-12
        ), key


def test_clipped_baselines_match_reference_on_sample_series(spark, small_tables):
    series = defaultdict(list)
    for row in run_sql(SERIES, small_tables).to_pylist():
        series[row["feed"], row["station_key"]].append(row["measurement"])
    result = values(clipped_level_baselines(spark, small_tables))
    assert len(result) == len(series)
    for feed, key, *actual in result:
        assert actual == pytest.approx(
            reference_sigma_clip(series[feed, key]), rel=1e-9
        )


def test_medians_are_exact_for_small_groups(spark):
    medians = dict(
        values(
            compute_exact_medians(
                make_grouped_df(spark, {**make_sample_groups(), "nulls": [None]}),
                ["key"],
                "level",
            )
        )
    )
    assert medians == pytest.approx(
        {
            key: statistics.median(levels)
            for key, levels in make_sample_groups().items()
        },
        rel=1e-15,
    )


def test_medians_are_exact_for_groups_larger_than_quantile_sketch(spark):
    df = spark.range(1, 400_000, numPartitions=7).selectExpr(
        "int(3 * ln(id)) AS key", "double(hash(id)) AS level"
    )
    assert values(compute_exact_medians(df, ["key"], "level")) == values(
        df.groupBy("key").agg(F.median("level"))
    )
