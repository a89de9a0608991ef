"""Parquet table sinks: table creation, partition overwrites and merges.

Spark stages every write and commits it once all tasks finish, so a lost executor never leaves partial
output. The commit is a series of renames and is not atomic, so each table must have a single writer.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillwell.operators.lanes import SkewProfile
from stillwell.operators.rows import last_per_key, union_all
from stillwell.scratch import checkpoint_and_measure, temporary_tables
from stillwell.sources import folders
from stillwell.sources.claims import STAGING_DIR, wait_until_unlocked

KEY_BUCKETS_CONF = "spark.stillwell.keyBuckets"
DEFAULT_BUCKETS = 4
APPENDED_FILES_GLOB = "batch-*"


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at `path` with columns in `schema` order, or return an empty DataFrame if it doesn't exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if folders.exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if `path` already exists."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).partitionBy(*partition_by).parquet(path)
    return read_or_empty(df.sparkSession, path, df.schema)


def list_committed_tables(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the tables under `folder` that match a glob pattern and have a `_SUCCESS` marker from `write_table`."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in folders.find(spark, folder, f"{pattern}/_SUCCESS")
    ]


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in `df`, leaving all others untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def truncate_partitions(
    template_df: DataFrame, path: str, partitions: DataFrame
) -> None:
    """Overwrite the given partitions of a table with empty ones."""
    for partition_path in get_partition_paths(partitions):
        template_df.drop(*partitions.columns).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_path}"
        )


def get_partition_paths(partitions: DataFrame) -> set[str]:
    """Return the path of each given partition, relative to the table root."""
    spark = partitions.sparkSession
    columns = partitions.columns
    rows = partitions.select(
        *(F.col(name).cast("string") for name in columns)
    ).collect()
    return {
        "/".join(
            f"{name}={folders.escape_partition_value(spark, row[name])}"
            for name in columns
        )
        for row in rows
    }


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to write a few well-sized files per partition. Spark splits large partitions."""
    return df.hint("rebalance", *partition_by)


def rewrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Like `replace_partitions`, for rows that are derived from the target table and so can't be recomputed.

    Spark overwrites a partition with a delete followed by a rename. The rows are first staged under
    `_pending` so that `recover_partition_rewrites` can restore them after a crash between the two steps.
    """
    staging_dirs = folders.ScratchDirectories()
    replace_partitions(
        arrange(write_table(rows, staging_dirs.make(f"{path}/_pending/rows"))),
        path,
        partition_by,
    )
    staging_dirs.keep_newest(rows.sparkSession, 0)


def recover_partition_rewrites(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    restore: Callable[[DataFrame, str, Sequence[str]], None] = replace_partitions,
) -> None:
    """Complete any interrupted `rewrite_partitions`. Call this before reading a table in order to modify it."""
    for staged_path in list_committed_tables(spark, path, "_pending/*"):
        if not folders.exists(spark, f"{staged_path}/_MERGED"):
            restore(spark.read.parquet(staged_path), path, partition_by)
            folders.create(spark, f"{staged_path}/_MERGED")


def merge_into(
    changes: DataFrame,
    path: str,
    partition_by: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with `combine` applied to the union of their existing rows and `changes`."""
    spark = changes.sparkSession
    recover_partition_rewrites(spark, path, partition_by)
    with temporary_tables(spark) as store:
        changes, *partition_values = checkpoint_and_measure(
            changes, *map(_partition_value_as_string, partition_by), store=store
        )
        if any(partition_values):
            existing_df = _read_partitions(
                path, changes, dict(zip(partition_by, partition_values))
            )
            write_fn = (
                rewrite_partitions if existing_df.inputFiles() else replace_partitions
            )
            write_fn(
                rebalance_for_write(
                    combine(existing_df.unionByName(changes)), partition_by
                ),
                path,
                partition_by,
            )


def upsert(
    changes: DataFrame,
    path: str,
    key: Sequence[str],
    order: Sequence[str | Column],
    partition_by: Sequence[str],
    together: Sequence[str] = (),
) -> None:
    """Merge `changes` into a table, keeping the row with the greatest `order` for each key.

    The merge is idempotent and tolerates out-of-order changes. Only the affected partitions are read and
    rewritten, so the key must determine the partition columns. `together` is passed through to
    `last_per_key`.
    """
    merge_into(
        changes,
        path,
        partition_by,
        lambda rows: last_per_key(rows, key, order, together=together),
    )


def append_batch_idempotent(
    rows: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Append a micro-batch to a table, with its ID in the `batch` column. A retry adds only the missing files.

    Rows are staged under `_incoming` and then moved into the table as files whose names sort by batch ID.
    The emptied staging directory is kept so that a retry can skip the write. The move blocks while any
    target partition is being compacted.
    """
    spark = rows.sparkSession
    staging_dir = f"{path}/{STAGING_DIR}/{batch_id}"
    writer_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    if not list_committed_tables(spark, staging_dir, "*"):
        sorted_df = (
            rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
        )
        batch_df = sorted_df.withColumn("batch", F.lit(batch_id).cast("long"))
        write_table(
            batch_df, f"{staging_dir}/{writer_id}-{uuid.uuid4().hex}", partition_by
        )
    [staged_path] = list_committed_tables(spark, staging_dir, "*")
    if not staged_path.rpartition("/")[2].startswith(writer_id):
        raise ValueError(
            f"{path} was written under another progress folder; resume that or choose a new output"
        )
    files = folders.find(spark, staged_path, "*/" * len(partition_by) + "part-*")
    path_parts = [file.removeprefix(staged_path).rpartition("/") for file in files]
    wait_until_unlocked(
        spark, path, {partition.lstrip("/") for partition, _, _ in path_parts}
    )
    for file, (partition, _, file_name) in zip(files, path_parts):
        folders.move(
            spark, file, f"{path}{partition}/batch-{batch_id:012d}-{file_name}"
        )


def read_appended_batches(template_df: DataFrame, path: str, before: int) -> DataFrame:
    """Read rows written by `append_batch_idempotent` with a batch ID below `before`, using `template_df`'s schema."""
    existing_df = read_or_empty(
        template_df.sparkSession,
        path,
        StructType(list(template_df.schema)).add("batch", "long"),
    )
    return existing_df.filter(F.col("batch") < before).drop("batch")


def insert_missing(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str],
    together: Sequence[str] = (),
) -> None:
    """Append the `rows` whose key is not in the table yet. Existing files are never rewritten.

    `rows` must be unique by key. `together` is a subset of the key columns used to co-locate rows; see `SkewProfile`.
    """
    with temporary_tables(rows.sparkSession) as store:
        rows, *partition_values = checkpoint_and_measure(
            rows, *map(_partition_value_as_string, partition_by), store=store
        )
        if any(partition_values):
            existing_df = _read_partitions(
                path, rows, dict(zip(partition_by, partition_values))
            )
            new_df = (
                _exclude_existing_keys(rows, existing_df, key, together)
                if existing_df.inputFiles()
                else rows
            )
            rebalance_for_write(new_df, partition_by).write.mode("append").partitionBy(
                *partition_by
            ).parquet(path)


def key_bucket(
    spark: SparkSession, path: str, key: str, buckets: int | None = None
) -> Column:
    """Return the hash bucket for `key`, analogous to a topic partition. Multiple tasks can write to one bucket.

    The number of `buckets` is persisted with the table at `path` on first use and can't be changed afterwards.
    """
    stored_counts = [
        int(marker.rpartition("/")[2])
        for marker in folders.find(spark, path, "_buckets/*")
    ]
    if stored_counts and buckets and stored_counts != [buckets]:
        raise ValueError(
            f"{path} has {stored_counts[0]} buckets and can't be continued with {buckets}"
        )
    [buckets] = stored_counts or [
        buckets or int(spark.conf.get(KEY_BUCKETS_CONF, str(DEFAULT_BUCKETS)))
    ]
    folders.create(spark, f"{path}/_buckets/{buckets}")
    return F.pmod(F.hash(key), F.lit(buckets))


def _exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str], together: Sequence[str]
) -> DataFrame:
    if not together:
        return rows.join(existing_df, list(key), "left_anti")
    existing_keys = existing_df.select(*key, F.lit(True).alias("_taken")).filter(
        F.least(F.lit(True), *map(F.isnotnull, key))
    )
    combined_df = union_all([rows, existing_keys])
    skew = SkewProfile(combined_df, together)
    flagged_df = skew.deal(combined_df, key).withColumn(
        "_taken", F.max("_taken").over(skew.by_key(key))
    )
    return flagged_df.filter("_taken IS NULL").select(*rows.columns)


def _partition_value_as_string(column: str) -> Column:
    """Collect a column's distinct values as strings, since extreme dates may not round-trip through Python."""
    return F.collect_set(F.col(column).cast("string"))


def _read_partitions(
    path: str, template_df: DataFrame, partition_values: Mapping[str, list[str]]
) -> DataFrame:
    df = read_or_empty(template_df.sparkSession, path, template_df.schema)
    for name, values in partition_values.items():
        df = df.filter(F.col(name).cast("string").isin(values))
    return df
