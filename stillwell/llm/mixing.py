"""Mix data sources to target weights by capped water-filling, using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.llm.cluster import Workspace, store
from stillwell.llm.queues import compute_section_offsets, queue_offset, with_sections
from stillwell.operators.joins import SizedTable, lookup_join, materialize_with_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """A data mixture of `volume` times the corpus word count, with each source capped at `max_epochs` epochs.

    `weights` maps sources to weights, with `None` as the key for the null source; unlisted sources get weight 0.
    A sequence of weights is instead assigned round-robin to the sources, in code point order with null last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and `repeats` for each row.

    The volume is allocated to sources by weight. A source that would exceed `max_epochs` is capped, and the excess
    is redistributed by weight until no source is over its cap. Every document is repeated once per full epoch of
    its source. The remaining partial epoch is filled by sampling whole documents in a seeded order, which brings
    each source within half a document of its target. The result doesn't depend on how the input is partitioned.

    A null or empty text has size 0, a source with no words gets no repeats, and texts are never truncated.
    Null is treated as a regular source, and rows with a null or duplicate id as regular documents. Other
    columns are ignored, and empty input gives an empty result.
    """
    plan_df = _plan_repeats(docs, mixture, id_column, text_column, source_column)
    return plan_df.select(
        "doc_id",
        F.col("queue")[0].alias("source"),
        "size",
        "source_size",
        "target",
        "repeats",
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row of `docs`, with all its columns, the number of times given by `plan_mix`.

    For each source, only the section in which its partial epoch ends is shuffled and sorted.
    """
    plan_df = _plan_repeats(docs, mixture, id_column, text_column, source_column)
    return plan_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    ).select("row.*")


def allocate_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a `target` word count for each source, based on its `source_size` and `weight`.

    Sources reach their caps in ascending order of size / weight. Capping a prefix of them and redistributing the
    remainder gives a water level, in words per unit weight. The level rises with each source that exceeds its cap
    and falls from the first that doesn't, so its maximum is the fixed point of iterative redistribution.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap_order_window = Window.orderBy(
        F.try_divide(size, weight).asc_nulls_last(), weight
    )
    capped_size = F.zeroifnull(
        F.sum(size).over(cap_order_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    capped_weight = F.zeroifnull(
        F.sum(weight).over(cap_order_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    full_window = cap_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        float(volume) * F.sum(size).over(full_window) - float(max_epochs) * capped_size
    )
    level = F.when(
        weight > 0,
        F.try_divide(remaining_budget, F.sum(weight).over(full_window) - capped_weight),
    )
    target = F.least(
        float(max_epochs) * size,
        weight * F.zeroifnull(F.max("level").over(full_window)),
    )
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _plan_repeats(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("doc_id"),
        F.array(F.col(source_column).cast("string")).alias("queue"),
        F.zeroifnull(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        F.xxhash64(
            F.lit(mixture.seed),
            id_column,
            F.when(F.isnull(id_column), F.col(text_column)),
        ).alias("draw"),
    )
    rows = with_sections(rows, docs.count())
    rows = lookup_join(rows, _compute_quotas(rows, mixture), ["queue"], "inner")
    in_boundary_section = F.col("section") == F.col("last_section")
    non_boundary_rows = rows.filter(~in_boundary_section).withColumn(
        "once_more", F.col("section") < F.col("last_section")
    )
    doc_midpoint = queue_offset("doc_id", "size") + F.col("size") / 2
    boundary_rows = rows.filter(in_boundary_section).withColumn(
        "once_more", doc_midpoint < F.col("fraction")
    )
    return non_boundary_rows.unionByName(boundary_rows).withColumn(
        "repeats", F.col("epochs") + F.col("once_more").cast("long")
    )


def _compute_quotas(rows: DataFrame, mixture: Mixture) -> SizedTable:
    """Split each source's `target` into full `epochs` and a remainder in words (`fraction`) ending in `last_section`."""
    with Workspace(rows.sparkSession) as workspace:
        sections = workspace.store(compute_section_offsets(rows))
        sources = sections.groupBy("queue").agg(
            F.sum("section_size").alias("source_size")
        )
        targets = (
            allocate_targets(
                sources.withColumn("weight", _source_weight(mixture)),
                mixture.volume,
                mixture.max_epochs,
            )
            .withColumn(
                "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
            )
            .withColumn(
                "fraction", F.col("target") - F.col("epochs") * F.col("source_size")
            )
        )
        in_partial_epoch = F.col("section_start") < F.col("fraction")
        last_section = F.max(
            F.when(in_partial_epoch, F.col("section")).otherwise(-1)
        ).alias("last_section")
        last_section_start = F.max(
            F.when(in_partial_epoch, F.col("section_start"))
        ).alias("section_start")
        return materialize_with_size(
            sections.join(targets, "queue")
            .groupBy(*targets.columns)
            .agg(last_section, last_section_start),
            store,
        )


def _source_weight(mixture: Mixture) -> Column:
    source = F.col("queue")[0]
    if isinstance(mixture.weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in mixture.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    weight_index = (
        F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    ) % len(mixture.weights)
    return F.get(F.lit([float(weight) for weight in mixture.weights]), weight_index)
