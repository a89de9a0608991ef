"""Table and scalar state persisted between micro-batches.

Spark's keyed state sends all rows of a key through one task, in no particular order. The logic here is
order-dependent and must handle skew, such as one station sending a third of all rows. Batch handlers therefore
store state in a table and combine it with each micro-batch using the same parallel operators as the batch jobs.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from stillwell.sources import folders
from stillwell.sources.sinks import list_committed_tables, read_or_empty, write_table


class _StateSnapshots:
    """Versioned state. Each micro-batch reads the previous batch's snapshot, so a replay gives the same result.

    A running job deletes its own outdated snapshots. Snapshots left by earlier runs are never deleted or modified.
    """

    def __init__(self, state_dir: str):
        self._folder = state_dir
        self._copies = folders.ScratchDirectories()

    def _saved_before(self, spark: SparkSession, batch_id: int) -> str:
        snapshot_paths = list_committed_tables(spark, self._folder, f"{batch_id - 1}-*")
        if not snapshot_paths:
            raise FileNotFoundError(
                f"{self._folder} lacks the state of micro-batch {batch_id - 1}"
            )
        return snapshot_paths[0]


class TableState(_StateSnapshots):
    def load(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Load the state saved by the previous micro-batch, using the schema of `template_df`."""
        if batch_id == 0:
            return template_df.limit(0)
        return read_or_empty(
            template_df.sparkSession,
            self._saved_before(template_df.sparkSession, batch_id),
            template_df.schema,
        )

    def save(self, batch_id: int, state_df: DataFrame) -> None:
        write_table(state_df, self._copies.make(f"{self._folder}/{batch_id}"))
        self._copies.keep_newest(state_df.sparkSession, 2)


class ScalarState(_StateSnapshots):
    """A few named integers, such as per-feed high-water marks, stored as JSON to avoid running a Spark job."""

    def load(self, spark: SparkSession, batch_id: int) -> dict[str, int]:
        if batch_id == 0:
            return {}
        return json.loads(
            folders.read_bytes(
                spark, f"{self._saved_before(spark, batch_id)}/values.json"
            )
        )

    def save(self, spark: SparkSession, batch_id: int, values: dict[str, int]) -> None:
        snapshot_path = self._copies.make(f"{self._folder}/{batch_id}")
        folders.write_bytes(
            spark, f"{snapshot_path}/values.json", json.dumps(values).encode()
        )
        folders.create(spark, f"{snapshot_path}/_SUCCESS")
        self._copies.keep_newest(spark, 2)
