"""Feeding stored logs to the streaming jobs, to reprocess history or to try a change on it."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwell.actions import run_concurrently
from stillwell.scratch import new_scratch_path, shared_folder
from stillwell.sources import folders
from stillwell.sources.tables import read_table, table_path

# By default, a log is split into at least two slices of about this many bytes per core.
SLICE_BYTES_PER_CORE = 64 << 20
# Up to this many slices, each task can write one file per slice without producing tiny files.
_SMALL_SLICE_COUNT = 16


def arrival_position() -> Column:
    return F.unix_micros("ingest_ts")


def compute_slice_boundaries(
    spark: SparkSession,
    data_dir: str,
    name: str,
    position: Column,
    num_slices: int | None = None,
) -> list[int]:
    """Return the values of `position` that split a table into slices of roughly equal size."""
    if num_slices is None:
        slice_bytes = SLICE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        num_slices = max(
            2, math.ceil(folders.size(spark, table_path(data_dir, name)) / slice_bytes)
        )
    if num_slices < 2:
        return []
    quantiles = F.percentile_approx(
        position, [i / num_slices for i in range(1, num_slices)], 50 * num_slices
    )
    return sorted(
        set(read_table(spark, data_dir, name).agg(quantiles).first()[0] or [])
    )


def iter_slices(
    df: DataFrame, position: Column, boundaries: Sequence[int]
) -> Iterator[DataFrame]:
    """Yield the slices of `df` between `boundaries`, using filters that can be pushed down to the scan."""
    for start, end in pairwise([None, *boundaries, None]):
        slice_df = df if start is None else df.filter(position >= start)
        yield slice_df if end is None else slice_df.filter(position < end)


class Replay:
    """Delivers tables to `<inbox>/<name>` one slice at a time, all split at the same values of `position`.

    A row whose position equals a boundary belongs to the later slice. Each iteration delivers one slice of
    every table, so a job that drains the inbox between iterations sees the tables in sync. The staged copy of
    the data is deleted when `run` finishes or a `with` block exits.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        position: Column,
        boundaries: Sequence[int],
    ):
        self._spark = next(iter(tables.values())).sparkSession
        self._copy = folders.ScratchDirectories()
        replay_dir = self._copy.make(f"{shared_folder(self._spark)}/replay")
        self.inbox = f"{replay_dir}/inbox"
        self._waiting = f"{replay_dir}/waiting"
        self._names = list(tables)
        self._slices = len(boundaries) + 1
        boundary_array = F.expr(
            f"CAST(array({', '.join(f'{boundary}L' for boundary in boundaries)}) AS ARRAY<BIGINT>)"
        )
        slice_index = F.size(
            F.filter(boundary_array, lambda boundary: position >= boundary)
        )
        num_cores = self._spark.sparkContext.defaultParallelism

        def stage_table(name: str) -> None:
            sliced_df = tables[name].withColumn("slice", slice_index)
            if (
                self._slices > _SMALL_SLICE_COUNT
                or tables[name].rdd.getNumPartitions() <= num_cores
            ):
                # Limit each slice to one file per core, regardless of how the input is partitioned.
                sliced_df = sliced_df.repartition(
                    "slice", F.pmod(F.hash(*tables[name].columns), F.lit(num_cores))
                )
            sliced_df.write.partitionBy("slice").parquet(f"{self._waiting}/{name}")
            folders.create(self._spark, f"{self.inbox}/{name}")

        run_concurrently(self._spark, *(partial(stage_table, name) for name in tables))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._copy.keep_newest(self._spark, 0)

    def __iter__(self) -> Iterator[int]:
        for slice_index in range(self._slices):
            for name in self._names:
                staged_path = f"{self._waiting}/{name}/slice={slice_index}"
                if folders.exists(self._spark, staged_path):
                    folders.move(
                        self._spark, staged_path, f"{self.inbox}/{name}/{slice_index}"
                    )
            yield slice_index

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """After delivering each slice, start a query that processes the available input and await its termination."""
        with self:
            for _ in self:
                start_query().awaitTermination()


def resolve_replay_output(spark: SparkSession, output: str | None) -> str:
    """Return `output`, or a new scratch path if none is given.

    The path must be unused: a job resuming from a checkpoint there would treat the replay as new data.
    """
    if output and folders.exists(spark, f"{output}/progress"):
        raise FileExistsError(f"{output} already holds the result of a streaming job")
    return output or new_scratch_path(spark, "replayed")


def replay_by_arrival(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    num_slices: int | None = None,
) -> Replay:
    """Create a replay of tables aligned on `ingest_ts`, with boundaries that split the first table evenly."""
    return _create_replay(spark, data_dir, names, arrival_position(), num_slices)


def replay_by_offset(
    spark: SparkSession, data_dir: str, name: str, num_slices: int | None = None
) -> Replay:
    """Create a replay of one table in log order, in which `ingest_ts` may be out of order."""
    return _create_replay(spark, data_dir, [name], F.col("seq"), num_slices)


def _create_replay(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    position: Column,
    num_slices: int | None,
) -> Replay:
    boundaries = compute_slice_boundaries(
        spark, data_dir, names[0], position, num_slices
    )
    return Replay(
        {name: read_table(spark, data_dir, name) for name in names},
        position,
        boundaries,
    )
