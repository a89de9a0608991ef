"""Block-wise window operations must match plain per-key windows for any block size."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stillwell.operators import ordered
from stillwell.operators.ordered import (
    BLOCK_ROWS_CONF,
    balanced_block,
    aggregate_runs,
    with_bounded_window,
    with_running_aggregate,
)
from stillwell.sizing import TASK_BYTES_CONF
from tests.build import values
from tests.sizes import shuffle_partition_counts

parametrize_block_sizes = pytest.mark.parametrize("size", [1, 7, 40, 10_000])


def full_key_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(scope="module")
def rows(spark):
    sparse_ids = spark.range(-300, 600).filter("pmod(hash(id), 3) > 0")
    return sparse_ids.selectExpr(
        "least(pmod(hash(id, 1), 9), 2) AS key",
        "id AS at",
        "pmod(hash(id DIV 9), 3) AS value",
    )


@parametrize_block_sizes
def test_bounded_window_matches_plain_window(rows, size):
    def build_columns(window):
        return {
            "back": F.lag("at", 2).over(window),
            "ahead": F.lead("value").over(window),
        }

    actual = with_bounded_window(
        rows, ["key"], ["at"], F.floor(F.col("at") / size), build_columns, reach=2
    )
    assert values(actual) == values(rows.withColumns(build_columns(full_key_window())))


@parametrize_block_sizes
@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregate_matches_plain_window(rows, size, combine):
    rows = rows.withColumn("value", F.hash("at").cast("long"))
    blocks = [F.floor(F.col("at") / (5 * size)), F.floor(F.col("at") / size)]
    expected_col = combine("value").over(
        full_key_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = with_running_aggregate(
        rows, ["key"], "at", blocks, combine, "value", "before"
    )
    assert values(actual) == values(rows.withColumn("before", expected_col))


@parametrize_block_sizes
def test_aggregate_runs_matches_gaps_and_islands(rows, size):
    actual = aggregate_runs(
        rows.withColumn("n", F.lit(1)),
        ["key"],
        "at",
        F.floor(F.col("at") / size),
        lambda window: F.col("value") == F.lag("value").over(window),
        {"value": F.max("value"), "n": F.sum("n")},
        keep=F.col("n") != 5,
    )
    island = F.row_number().over(full_key_window()) - F.row_number().over(
        Window.partitionBy("key", "value").orderBy("at")
    )
    expected = rows.withColumn("island", island).groupBy("key", "value", "island")
    expected = expected.agg(
        F.min("at").alias("run_start"),
        F.max("at").alias("run_end"),
        F.count("*").alias("n"),
    )
    assert values(actual) == values(expected.filter("n != 5"), *actual.columns)


def make_single_run_per_key_df(spark, n_keys):
    """Return one aggregated run per key, each built from 40 rows in 20 blocks."""
    rows = spark.range(40 * n_keys).selectExpr(
        "id DIV 40 AS key", "id % 40 AS at", "1 AS n"
    )
    return aggregate_runs(
        rows,
        ["key"],
        "at",
        F.expr("at DIV 2"),
        lambda _: F.lit(True),
        {"n": F.sum("n")},
        F.lit(True),
    )


@pytest.mark.parametrize("n_keys", [10, 30])
def test_per_block_runs_use_one_shuffle_that_scales_with_row_count(
    spark, settings, monkeypatch, n_keys
):
    settings({TASK_BYTES_CONF: "640"})
    partition_counts = []
    original_checkpoint = ordered.checkpoint_and_measure

    def checkpoint_spy(df, *aggregates, **options):
        partition_counts.extend(shuffle_partition_counts(df))
        return original_checkpoint(df, *aggregates, **options)

    monkeypatch.setattr(ordered, "checkpoint_and_measure", checkpoint_spy)
    assert values(make_single_run_per_key_df(spark, n_keys)) == [
        (key, 0, 39, 40) for key in range(n_keys)
    ]
    assert partition_counts == [2 * n_keys]


def test_run_merge_keeps_small_partitions_when_evaluated_later(spark, settings):
    settings({TASK_BYTES_CONF: "640"})
    runs = make_single_run_per_key_df(spark, 30)
    settings({TASK_BYTES_CONF: "8m"})
    keys_per_task = Counter(
        row[0] for row in runs.select(F.spark_partition_id()).collect()
    )
    assert keys_per_task.total() == 30 and max(keys_per_task.values()) <= 5
    assert shuffle_partition_counts(runs) == [30]


def test_balanced_block_splits_only_oversized_blocks(spark, settings):
    settings({BLOCK_ROWS_CONF: "500"})
    time_expr = "CASE id % 3 WHEN 0 THEN id * 200000000 WHEN 1 THEN id * 1000000 ELSE id * 100 END AS at"
    times = spark.range(30_000).selectExpr("'hot' AS key", time_expr)
    blocks = times.withColumn(
        "block", balanced_block(times, ["key"], F.col("at"))
    ).orderBy("at")
    block_ids = [row.block for row in blocks.collect()]
    block_sizes = Counter(block_ids).values()
    assert block_ids == sorted(block_ids) and max(block_sizes) <= 500
    # Only the first day is split into minutes, and only its first minute into 50 ms blocks.
    assert len(block_sizes) == 69 + 593 + 79
