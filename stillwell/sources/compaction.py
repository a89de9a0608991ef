"""Small-file compaction for streaming point tables partitioned by feed and arrival date."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillwell.operators.joins import lookup_join
from stillwell.operators.rows import union_all
from stillwell.schemas import LOG_ORDER, POINT_SCHEMA
from stillwell.scratch import checkpoint_and_measure
from stillwell.sizing import get_task_rows
from stillwell.sources.claims import claimed, release_stale_locks
from stillwell.sources.point_tables import ARRIVAL_PARTITION_COLUMNS
from stillwell.sources.sinks import (
    recover_partition_rewrites,
    get_partition_paths,
    read_or_empty,
    rewrite_partitions,
)

TARGET_FILE_BYTES = 128 << 20
# A day is outside the 48-hour deduplication window once its feed has points this many days later.
CLOSED_AFTER_DAYS = 3
# Each output file adds a branch to the query plan, so a large backlog is compacted in passes of whole days.
FILES_PER_TURN = 128
# Enough chunks to give a partition's output files roughly equal sizes.
_CHUNKS_PER_FILE = 8
_BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, feed STRING, arrival_date DATE"


def get_partition_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return `n_files`, total `size` and `day_closed` per `feed` and `arrival_date`. Reads only file footers."""
    files = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
    stats = files.groupBy(*ARRIVAL_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_files"), F.sum("length").alias("size")
    )
    points = read_or_empty(spark, path, f"{POINT_SCHEMA}, arrival_date DATE")
    latest_dates = points.groupBy("feed").agg(F.max("arrival_date").alias("newest"))
    is_closed = F.date_diff("newest", "arrival_date") >= CLOSED_AFTER_DAYS
    return (
        stats.join(latest_dates, "feed")
        .withColumn("day_closed", is_closed)
        .drop("newest")
    )


def compact_closed_days(
    spark: SparkSession, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each closed daily partition into files of about `file_bytes`, or one file if it is smaller.

    Rows are unchanged and other partitions are untouched, so the streaming application can keep appending.
    A micro-batch with late data for a partition being compacted blocks until that compaction finishes.
    The next run recovers an interrupted one, and running on an already compacted table writes nothing.
    """
    spark = _create_compaction_session(spark)
    release_stale_locks(spark, path)
    recover_partition_rewrites(
        spark, path, ARRIVAL_PARTITION_COLUMNS, _restore_partitions
    )
    # A pass may defer partitions to the next one, and a partition may need fewer files than estimated.
    while _compact_files(spark, path, file_bytes):
        pass


def _create_compaction_session(spark: SparkSession) -> SparkSession:
    """Clone the session and apply the compaction settings, which must not leak into concurrent jobs."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    # Avoid sorting by the partition columns on write, since each task writes only one partition.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    # Prevent a union of single-partition DataFrames from collapsing into one task.
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    return session


def _compact_files(spark: SparkSession, path: str, file_bytes: int) -> bool:
    target_files = _target_file_count(F.col("size"), file_bytes)
    is_fragmented = F.col("n_files") >= 2 * target_files
    days = get_partition_stats(spark, path).filter(F.col("day_closed") & is_fragmented)
    preceding_files = (
        F.sum(target_files).over(Window.orderBy("arrival_date", "feed")) - target_files
    )
    days = days.select(
        *ARRIVAL_PARTITION_COLUMNS,
        F.col("size").alias("_size"),
        target_files.alias("_wanted"),
        preceding_files.alias("_ahead"),
    )
    distinct_dates = F.collect_set(F.unix_date("arrival_date"))
    days, total_bytes, dates = checkpoint_and_measure(
        days.filter(F.col("_ahead") < FILES_PER_TURN), F.sum("_size"), distinct_dates
    )
    if not dates:
        return False

    with claimed(
        spark, path, get_partition_paths(days.select(*ARRIVAL_PARTITION_COLUMNS))
    ):
        pruned_df = _read_with_merged_schema(spark, path).filter(
            F.unix_date("arrival_date").isin(dates)
        )
        rows = lookup_join(pruned_df, days, ARRIVAL_PARTITION_COLUMNS, "left_semi")
        chunks = _sort_into_chunks(
            rows, at_least=math.ceil(_CHUNKS_PER_FILE * total_bytes / file_bytes)
        )
        rewrite_partitions(
            chunks,
            path,
            ARRIVAL_PARTITION_COLUMNS,
            lambda saved: _coalesce_to_target_files(saved, days, file_bytes),
        )
    return True


def _target_file_count(size: Column, file_bytes: int) -> Column:
    return F.floor(size / file_bytes) + 1


def _sort_into_chunks(df: DataFrame, at_least: int) -> DataFrame:
    """Sort by day, station and time in task-sized chunks, as a whole output file would not fit in task memory."""
    spark = df.sparkSession
    sort_columns = [
        *ARRIVAL_PARTITION_COLUMNS,
        "station_key",
        "record_time",
        *LOG_ORDER,
    ]
    num_chunks = max(
        math.ceil(df.count() / get_task_rows(spark)),
        at_least,
        spark.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(num_chunks, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def _coalesce_to_target_files(
    saved: DataFrame, days: DataFrame, file_bytes: int
) -> DataFrame:
    """Coalesce each day's adjacent staged chunks into one task per output file, without a shuffle or sort.

    Sorted points compress better, so each day's file count is recomputed from its chunks and capped at `_wanted`.
    The size of a chunk that spans several days is split between them in proportion to row count.
    """
    chunk_name = F.col("_metadata.file_name")
    epoch_day = F.unix_date("arrival_date")
    chunks = saved.select(*ARRIVAL_PARTITION_COLUMNS, chunk_name, "_metadata.file_size")
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("file_name"))
    chunks = (
        chunks.groupBy(*chunks.columns)
        .count()
        .withColumn("length", row_fraction * F.col("file_size"))
    )

    day_window = Window.partitionBy(*ARRIVAL_PARTITION_COLUMNS)
    day_bytes = F.sum("length").over(day_window)
    midpoint = (
        F.sum("length").over(day_window.orderBy("file_name")) - F.col("length") / 2
    )
    file_index = F.floor(
        midpoint
        / day_bytes
        * F.least("_wanted", _target_file_count(day_bytes, file_bytes))
    )
    assignments = lookup_join(
        chunks, days, ARRIVAL_PARTITION_COLUMNS, "inner"
    ).withColumns({"date": epoch_day, "file": file_index})
    output_files = assignments.groupBy("feed", "date", "file").agg(
        F.collect_list("file_name").alias("pieces")
    )
    return union_all(
        saved.filter(
            chunk_name.isin(row.pieces)
            & (F.col("feed") == row.feed)
            & (epoch_day == row.date)
        ).coalesce(1)
        for row in output_files.collect()
    )


def _restore_partitions(
    saved: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Restore the partitions of an interrupted run, staging them again since late points may have been appended."""
    with claimed(
        saved.sparkSession,
        path,
        get_partition_paths(saved.select(*partition_by).distinct()),
    ):
        rewrite_partitions(_with_later_points(saved, path), path, partition_by)


def _with_later_points(saved: DataFrame, path: str) -> DataFrame:
    """Add the late points that the streaming application appended to these partitions after they were staged."""
    table = _read_with_merged_schema(saved.sparkSession, path)
    if "batch" not in table.columns:
        return saved
    saved = union_all([table.limit(0), saved])
    max_batch_ids = saved.groupBy(*ARRIVAL_PARTITION_COLUMNS).agg(
        F.coalesce(F.max("batch"), F.lit(-1)).alias("_newest")
    )
    max_batch_ids, dates = checkpoint_and_measure(
        max_batch_ids, F.collect_set(F.unix_date("arrival_date"))
    )
    table = table.filter(F.unix_date("arrival_date").isin(dates or []))
    return saved.unionByName(
        lookup_join(
            table,
            max_batch_ids,
            ARRIVAL_PARTITION_COLUMNS,
            "left_semi",
            F.col("batch") > F.col("_newest"),
        )
    )


def _read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with the merged schema of all its files."""
    data_schema = (
        spark.read.parquet(path, mergeSchema=True)
        .drop(*ARRIVAL_PARTITION_COLUMNS)
        .schema.toDDL()
    )
    return read_or_empty(spark, path, f"{data_schema}, feed STRING, arrival_date DATE")
