"""Letting a streaming job and a compaction share a table, by taking turns on the partitions that both need.

Each side shows what it is about to touch before it looks at the other: the stream by its files below
`_incoming`, the compaction by empty folders below `_claims`. So at least one of them sees the other and waits.
Partitions are named by their folders, such as `feed=json/arrival_date=2024-10-27`.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stillwell.sources import folders

STAGING_DIR = "_incoming"
LOCK_TIMEOUT_CONF = "spark.stillwell.claimWaitSeconds"
DEFAULT_LOCK_TIMEOUT_SECONDS = 3600
_POLL_SECONDS = 0.5


@contextmanager
def claimed(spark: SparkSession, path: str, partitions: set[str]) -> Iterator[None]:
    """Lock `partitions` against appends. While locked, they contain either all of a micro-batch's files or none."""
    lock_dirs = folders.ScratchDirectories()

    def has_no_staged_files() -> bool:
        return not _has_staged_files(spark, path, partitions)

    try:
        while True:
            _wait_until(
                spark,
                has_no_staged_files,
                f"{path} has a half-published micro-batch; restart its streaming job",
            )
            lock_dir = lock_dirs.make(f"{path}/_claims/claim")
            for partition in partitions:
                folders.create(spark, f"{lock_dir}/{partition}")
            if has_no_staged_files():
                break
            lock_dirs.keep_newest(spark, 0)
        yield
    finally:
        lock_dirs.keep_newest(spark, 0)


def wait_until_unlocked(spark: SparkSession, path: str, partitions: set[str]) -> None:
    def is_unlocked() -> bool:
        lock_paths = (
            f"{lock_dir}/{partition}"
            for lock_dir in _list_active_locks(spark, path)
            for partition in partitions
        )
        return not any(folders.exists(spark, lock_path) for lock_path in lock_paths)

    _wait_until(
        spark,
        is_unlocked,
        f"a compaction holds partitions of {path}; if it was killed, run it again",
    )


def release_stale_locks(spark: SparkSession, path: str) -> None:
    """Release the locks left by a killed compaction. Only one compaction may run on a table at a time."""
    for lock_dir in _list_active_locks(spark, path):
        folders.create(spark, f"{lock_dir}/_VOID")


def _list_active_locks(spark: SparkSession, path: str) -> list[str]:
    return [
        lock_dir
        for lock_dir in folders.find(spark, path, "_claims/*")
        if not folders.exists(spark, f"{lock_dir}/_VOID")
    ]


def _has_staged_files(spark: SparkSession, path: str, partitions: set[str]) -> bool:
    """Return whether `partitions` have staged but unpublished files. Only the latest micro-batch can have any."""
    latest_batch_id = max(
        (
            int(batch_dir.rpartition("/")[2])
            for batch_dir in folders.find(spark, path, f"{STAGING_DIR}/*")
        ),
        default=0,
    )
    return any(
        folders.find(spark, marker.removesuffix("_SUCCESS") + partition, "part-*")
        for marker in folders.find(
            spark, path, f"{STAGING_DIR}/{latest_batch_id}/*/_SUCCESS"
        )
        for partition in partitions
    )


def _wait_until(
    spark: SparkSession, condition: Callable[[], bool], timeout_message: str
) -> None:
    deadline = time.monotonic() + float(
        spark.conf.get(LOCK_TIMEOUT_CONF, str(DEFAULT_LOCK_TIMEOUT_SECONDS))
    )
    while not condition():
        if time.monotonic() >= deadline:
            raise TimeoutError(timeout_message)
        time.sleep(_POLL_SECONDS)
