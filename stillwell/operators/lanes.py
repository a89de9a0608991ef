"""Skew-aware repartitioning that co-locates similar rows, such as those of one station.

A station's points repeat its name, thresholds and position. When co-located, they compress to a fraction
of their scattered size, both in this shuffle and in all downstream shuffles and files.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stillwell.sizing import get_task_rows


class SkewProfile:
    """Detects skew in `df`, grouped by the `together` columns, in one pass.

    A group is skewed (`is_crowded`) if it exceeds half the target row count per task.
    """

    def __init__(self, df: DataFrame, together: Sequence[str]) -> None:
        self._together = together
        self._group = F.xxhash64(*together)
        rows_per_task = get_task_rows(df.sparkSession)
        group_counts = df.groupBy(self._group.alias("group")).count()
        skewed_groups_agg = F.collect_set(
            F.when(2 * F.col("count") > rows_per_task, F.col("group"))
        )
        skewed_groups, n_rows = group_counts.agg(
            skewed_groups_agg, F.sum("count")
        ).first()
        self._n_tasks = math.ceil((n_rows or 0) / rows_per_task)
        self.any_crowded = bool(skewed_groups)
        self.is_crowded = self._group.isin(skewed_groups)

    def deal(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition by a new `_lane` column: the hash of the group or, for skewed groups, of `key`.

        `key` must include the grouping columns. A window over `_lane` and `key` needs no further shuffle.
        """
        keyed = df.withColumn(
            "_lane", F.when(self.is_crowded, F.xxhash64(*key)).otherwise(self._group)
        )
        if self._n_tasks > df.sparkSession.sparkContext.defaultParallelism:
            return keyed.repartition(self._n_tasks, "_lane")
        return keyed.repartition("_lane")

    def by_key(self, key: Sequence[str]) -> WindowSpec:
        """Return a window per `key` for the output of `deal`. Columns that vary within a `_lane` are compared first."""
        return Window.partitionBy(
            "_lane", *sorted(key, key=lambda name: name in self._together)
        )
