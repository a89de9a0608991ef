"""Cluster utilities for the operators: shipping code to executors, materializing tables and balancing partitions."""

import io
import math
import weakref
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

import stillwell
from stillwell.scratch import checkpoint_and_measure, new_scratch_path, shared_folder
from stillwell.sources import folders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GROUPS_PER_TASK = 4
_shipped_contexts = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package_dir = Path(stillwell.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(
        folders.write_bytes(
            spark, f"{new_scratch_path(spark, 'library')}.zip", zip_buffer.getvalue()
        )
    )
    _shipped_contexts.add(spark.sparkContext)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in shared storage so it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Workspace:
    """Context manager for temporary materialized tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders = folders.ScratchDirectories()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folders.keep_newest(self._spark, 0)

    def store(self, df: DataFrame) -> DataFrame:
        return store(df, self._folders.make(f"{shared_folder(self._spark)}/step"))

    def store_and_measure(self, df: DataFrame, *aggregates: Column) -> tuple:
        """Materialize `df` and return it, followed by the values of `aggregates` computed over it."""
        return checkpoint_and_measure(df, *aggregates, store=self.store)


def group_evenly(
    df: DataFrame, group_col: str, n_groups: int, *extra_keys: str
) -> GroupedData:
    """Group by `group_col`, assigning its `n_groups` consecutive, equally sized groups to tasks round-robin.

    Hash partitioning so few keys would cause skew, giving some tasks three times the average load.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min(shuffle_partitions, n_groups), math.ceil(n_groups / _GROUPS_PER_TASK)
    )
    keyed_df = df.withColumn(group_col, F.col(group_col).cast("int"))
    return keyed_df.repartitionById(n_tasks, group_col).groupBy(group_col, *extra_keys)


def aggregate_for_skew_join(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(key_cols).agg(...)` for a result that will be joined back to rows with hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. Returning the key columns as
    aggregates forces it to reshuffle the result instead of running the aggregation in the join's stage.
    """
    grouped = df.groupBy(*(F.col(name).alias(f"_by_{name}") for name in key_cols))
    aggregated_df = grouped.agg(
        *(F.first(name).alias(name) for name in key_cols), *aggregates
    )
    return aggregated_df.drop(*(f"_by_{name}" for name in key_cols))
