from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stillwell.scratch import (
    checkpoint_and_measure,
    new_scratch_path,
    shared_folder,
    successive_tables,
    write_out,
)


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "points").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in write_out(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_successive_tables_keeps_only_latest_table_and_cleans_up_on_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stillwell.scratch.shared_folder", lambda _: str(tmp_path))
    with successive_tables(spark) as replace_table:
        df = spark.range(8)
        for _ in range(3):
            df = replace_table(df.selectExpr("id DIV 2 AS id").distinct())
            assert len(list(tmp_path.iterdir())) == 1
        assert df.count() == 1
    assert not list(tmp_path.iterdir())


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_checkpoint_and_measure_returns_aggregates(spark):
    assert checkpoint_and_measure(spark.range(5), F.count("*"), F.max("id"))[1:] == (
        5,
        4,
    )
    empty_df = spark.range(5).groupBy("id").count().filter("count > 1")
    assert checkpoint_and_measure(empty_df, F.count("*"), F.max("id"), store=write_out)[
        1:
    ] == (0, 0)
