"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stillwell.sources.folders import ScratchDirectories


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stillwell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def write_out(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. Use this instead of `checkpoint` in iterative algorithms.

    A checkpoint inherits the size estimate of its plan. In a loop with joins that estimate is squared
    on every iteration, until planning takes longer than execution. A table resets it to the actual size.
    """
    path = path or new_scratch_path(df.sparkSession, "loop")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `write_out` whose tables are released on exit. Unlike checkpoints, they are compressed and columnar."""
    scratch_dirs = ScratchDirectories()
    try:
        yield lambda df: write_out(
            df, scratch_dirs.make(f"{shared_folder(spark)}/step")
        )
    finally:
        scratch_dirs.keep_newest(spark, 0)


@contextmanager
def successive_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `write_out` for loops that retains only the latest table. The final table is released on exit."""
    scratch_dirs = ScratchDirectories()

    def write_and_release_previous(df: DataFrame) -> DataFrame:
        materialized_df = write_out(
            df, scratch_dirs.make(f"{shared_folder(spark)}/loop")
        )
        scratch_dirs.keep_newest(spark, 1)
        return materialized_df

    try:
        yield write_and_release_previous
    finally:
        scratch_dirs.keep_newest(spark, 0)


def checkpoint_and_measure(
    df: DataFrame,
    *aggregates: Column,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple:
    """Materialize `df` and return it, followed by `aggregates` observed in the same pass (0 if `df` is empty)."""
    observation = Observation()
    names = [f"measure{i}" for i in range(len(aggregates))]
    materialized_df = store(
        df.observe(
            observation,
            *(column.alias(name) for column, name in zip(aggregates, names)),
        )
    )
    metrics = observation.get
    return materialized_df, *(metrics.get(name) or 0 for name in names)
