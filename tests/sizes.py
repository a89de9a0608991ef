"""Test helpers for checking how a job sizes its scan and shuffle partitions."""

import re

import pytest
from pyspark.sql import DataFrameReader

from stillwell.sizing import TASK_BYTES_CONF

_TRACKED_CONFIGS = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")


class _FirstRead(Exception):
    pass


def shuffle_partition_counts(df):
    """Return the partition count of each shuffle in the physical plan of `df`."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(count) for count in re.findall(r"Exchange \w+\(.*, (\d+)\), ", plan)]


def assert_tasks_scale_with_input(spark, job, data_dir, settings, monkeypatch):
    """Assert that halving the task size halves the scan partition size and doubles the shuffle partition count.

    Also check that the job restores the session config.
    """

    def abort_read(*_, **__):
        raise _FirstRead(
            *(int(spark.conf.get(name).rstrip("b")) for name in _TRACKED_CONFIGS)
        )

    def get_configs_at_first_read(task_bytes):
        settings({TASK_BYTES_CONF: str(task_bytes)})
        original_conf = spark.conf.getAll
        with pytest.raises(_FirstRead) as exc_info:
            job(spark, data_dir)
        assert spark.conf.getAll == original_conf
        return exc_info.value.args

    monkeypatch.setattr(DataFrameReader, "parquet", abort_read)
    (coarse_partitions, coarse_scan_bytes), (fine_partitions, fine_scan_bytes) = (
        get_configs_at_first_read(4096),
        get_configs_at_first_read(2048),
    )
    assert (
        fine_partitions in (2 * coarse_partitions - 1, 2 * coarse_partitions)
        and coarse_scan_bytes == 2 * fine_scan_bytes <= 4096
    )
