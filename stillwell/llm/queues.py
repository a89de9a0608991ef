"""Order each source's rows in a seeded random order, without sorting a whole source in a single task.

Input rows have a non-null `queue`, a `size`, and a random 64-bit `draw` that buckets each queue into sections.
A row's offset is the total size of the preceding sections plus that of the preceding rows in its own section.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.operators.joins import hint_shuffle_join

_MIN_SECTIONS = 256
_ROWS_PER_SECTION = 10_000


def with_sections(df: DataFrame, n_rows: int) -> DataFrame:
    n_sections = max(_MIN_SECTIONS, math.ceil(n_rows / _ROWS_PER_SECTION))
    return df.withColumn("section", F.pmod("draw", F.lit(n_sections)))


def compute_section_offsets(df: DataFrame) -> DataFrame:
    """Return `section_size` and `section_start` (the offset within the queue) per `queue` and `section`."""
    sections_df = df.groupBy("queue", "section").agg(
        F.sum("size").alias("section_size")
    )
    running_total = F.sum("section_size").over(
        Window.partitionBy("queue").orderBy("section")
    )
    return sections_df.withColumn(
        "section_start", running_total - F.col("section_size")
    )


def with_queue_offsets(
    df: DataFrame, sections_df: DataFrame, *tiebreakers: Column | str
) -> DataFrame:
    """Join `sections_df` and add `place`, the total size of the preceding rows in the queue."""
    return df.join(hint_shuffle_join(sections_df), ["queue", "section"]).withColumn(
        "place", queue_offset(*tiebreakers)
    )


def queue_offset(*tiebreakers: Column | str) -> Column:
    """Return a row's offset within its queue. The DataFrame must have `section_start` and complete sections."""
    section_window = Window.partitionBy("queue", "section").orderBy(
        "draw", *tiebreakers
    )
    running_total = F.sum("size").over(
        section_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.col("section_start") + running_total - F.col("size")
