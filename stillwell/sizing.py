"""Keep task size fixed so that the number of tasks scales with the input.

Spark splits scans and coalesces shuffle partitions by compressed size. A point takes about fifteen times as much
space in a sort as on disk, so with the default sizes a task exceeds its memory and spills.
"""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_BYTES_CONF = "spark.stillwell.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20
_STORED_POINT_BYTES = 16
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Per session: the number of active `sized_for` contexts, and the config to restore when the last one exits.
_active_contexts: Counter[SparkSession] = Counter()
_original_confs: dict[SparkSession, dict[str, str | None]] = {}
_lock = threading.Lock()


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target task size in bytes of stored points."""
    return _parse_byte_string(
        spark, spark.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES))
    )


def get_task_rows(spark: SparkSession) -> int:
    """Return the target task size as a number of points."""
    return max(get_task_bytes(spark) // _STORED_POINT_BYTES, 1)


@contextmanager
def sized_for(
    spark: SparkSession, stored_bytes: int, density: int = 1
) -> Iterator[None]:
    """Temporarily tune scan splits, shuffle partitions and row groups for an input of `stored_bytes`.

    `density` is the input's rows per byte relative to stored points. Settings that already give smaller partitions
    are kept. The overrides are session-wide and are reverted when the session's last active context exits.
    """
    task_bytes = get_task_bytes(spark)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes // density,
        "spark.sql.files.openCostInBytes": task_bytes // 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
    }
    with _lock:
        overrides = {
            key: min(_parse_byte_string(spark, spark.conf.get(key)), limit)
            for key, limit in size_limits.items()
        }
        overrides[_SHUFFLE_PARTITIONS_CONF] = max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
            math.ceil(stored_bytes / task_bytes),
        )
        overrides["parquet.block.size"] = task_bytes // density
        if spark not in _original_confs:
            _original_confs[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
        _apply_conf(spark, overrides)
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _apply_conf(spark, _original_confs.pop(spark))


def _apply_conf(spark: SparkSession, conf: dict) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value))


def _parse_byte_string(spark: SparkSession, text: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(text)
