"""Near-duplicate document detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.llm.arrays import (
    to_list_array,
    run_start_mask,
    ngram_hashes,
    rebatch_by_bytes,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from stillwell.llm.cluster import (
    Workspace,
    distribute_package,
    store,
    aggregate_for_skew_join,
)
from stillwell.llm.components import find_component_roots, replace_with_roots
from stillwell.llm.units import WordUnits
from stillwell.operators.joins import hint_shuffle_join

_BATCH_BYTES = 1 << 19
_TILE_SHINGLES = 1 << 20
_SIGNATURE_SCHEMA = "doc_id long, size long, fingerprint binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"


@dataclass(frozen=True)
class MinMaxHash:
    """An LSH scheme in which documents match if their Jaccard similarity, as a percentage, is at least `percent`.

    Similarity is measured on sets of shingles, each `shingle_words` words long. Each of the `permutations`
    yields two signature values, and each band uses `band_values` values. The defaults give 32 bands, with a
    false negative rate of 1 in 200,000 for pairs at exactly 75% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 64
    band_values: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.permutations % self.band_values:
            raise ValueError(
                "percent must be from 1 to 100, and band_values must divide permutations"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        words = WordUnits(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.lengths + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes()
        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        shingles = splitmix64(
            ngram_hashes(padded, self.shingle_words)[concat_ranges(starts[:-1], counts)]
        )
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = run_start_mask(shingles, row_indices(counts))
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature per non-empty set: its minimum under each permutation, then its maximum under each.

        Each value collides between two sets with probability equal to their Jaccard similarity. The minimum and
        maximum can't come from the same shingle, so the estimate has lower variance than MinHash with twice the
        permutations.
        """
        multipliers = splitmix64(np.arange(self.permutations) + (self.seed << 32)) | 1
        values = np.empty((2, self.permutations, len(starts)), np.uint64)
        permuted = np.empty_like(shingles)
        for i, multiplier in enumerate(multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            values[0, i] = np.minimum.reduceat(permuted, starts)
            values[1, i] = np.maximum.reduceat(permuted, starts)
        return values.reshape(2 * self.permutations, len(starts)).T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a bucket key. A band's values come from different permutations."""
        keys = splitmix64(np.arange(2 * self.permutations // self.band_values))
        for offset in range(self.band_values):
            keys = splitmix64(keys + signatures[:, offset :: self.band_values])
        return keys.view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame,
    scheme: MinMaxHash = MinMaxHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) for each row.

    Letters A to Z are lowercased and words are split on ASCII whitespace. Documents with identical shingle sets
    are deduplicated first. Each LSH bucket's members are then compared only with the bucket's leader, so the
    number of comparisons is at most the bucket size. If a bucket still spans several components, an exact
    prefix filter finds all remaining matches. Every match is verified against the full shingle sets.

    A text that is null or has no words has an empty set and matches nothing. Texts are never truncated.
    Rows with a null id are dropped. Rows that share an id are treated as one document with the matches of all
    their texts. Other columns are ignored, and empty input gives an empty result.
    """
    distribute_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )
    texts = texts.filter(F.isnotnull("doc_id"))
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.store(
            texts.mapInArrow(
                lambda batches: _compute_signatures(scheme, batches), _SIGNATURE_SCHEMA
            )
        )
        dedup_aggs = F.min("doc_id").alias("doc_id"), F.first("buckets").alias(
            "buckets"
        )
        distinct_signatures = workspace.store(
            signatures.filter("size > 0").groupBy("fingerprint").agg(*dedup_aggs)
        )
        members = workspace.store(
            _with_bucket_leaders(
                workspace.store(_find_bucket_collisions(distinct_signatures))
            )
        )
        candidate_texts = texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        shingle_sets = workspace.store(
            candidate_texts.mapInArrow(
                lambda batches: _compute_shingle_sets(scheme, batches),
                _SHINGLE_SET_SCHEMA,
            )
        )

        representatives = distinct_signatures.select(
            "fingerprint", F.col("doc_id").alias("original")
        )
        exact_duplicate_pairs = signatures.join(representatives, "fingerprint").select(
            "doc_id", "original"
        )
        leader_pairs = members.filter("doc_id != leader").select("doc_id", "leader")
        roots = find_component_roots(
            _verify_pairs(leader_pairs, shingle_sets, scheme).union(
                exact_duplicate_pairs
            ),
            workspace,
        )

        unresolved_sets = shingle_sets.join(
            _find_docs_in_mixed_buckets(members, roots), "doc_id", "left_semi"
        )
        unresolved_sets = workspace.store(_with_component(unresolved_sets, roots))
        candidates = workspace.store(
            _find_prefix_candidates(
                workspace.store(_build_prefix_index(unresolved_sets, scheme))
            )
        )
        merged_roots = find_component_roots(
            _find_component_links(candidates, unresolved_sets, scheme), workspace
        )

        clusters = replace_with_roots(
            _with_component(signatures, roots), "component", merged_roots
        )
        return store(
            clusters.select("doc_id", "size", "component").toDF(
                "doc_id", "n_shingles", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinMaxHash = MinMaxHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id or no words are all kept.
    """
    representatives = cluster_near_duplicates(
        docs, scheme, id_column, text_column
    ).filter("doc_id = component_id")
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row")[text_column].asc_nulls_last())
    )
    deduplicated = (
        rows.filter(F.isnotnull("doc_id"))
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        deduplicated.join(representatives, "doc_id", "left_semi")
        .select("row.*")
        .union(docs.filter(F.isnull(id_column)))
    )


def _compute_signatures(
    scheme: MinMaxHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        shingles, offsets = scheme.shingle_sets(batch["text"])
        sizes = np.diff(offsets)
        buckets = scheme.buckets(scheme.signatures(shingles, offsets[:-1][sizes > 0]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "buckets": to_list_array(
                    buckets.ravel(), lengths_to_offsets(sizes > 0) * buckets.shape[1]
                ),
            }
        )


def _compute_shingle_sets(
    scheme: MinMaxHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        shingles, offsets = scheme.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }
        )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets with two or more documents. `company` sums those buckets' sizes per document."""
    entries = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = aggregate_for_skew_join(
        entries, ["bucket"], F.count("*").alias("n_members")
    ).filter("n_members > 1")
    total_bucket_size = F.sum("n_members").over(Window.partitionBy("doc_id"))
    return entries.join(hint_shuffle_join(shared_buckets), "bucket").withColumn(
        "company", total_bucket_size
    )


def _with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Add each bucket's `leader`, the member with the largest total bucket size (`company`).

    That member is the most central in its cluster, so it matches most of the other members.
    """
    leaders = aggregate_for_skew_join(
        members,
        ["bucket"],
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("leader"),
    )
    return members.join(leaders, "bucket").drop("company")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    with_left_set = (
        pairs.toDF("one", "other")
        .distinct()
        .join(hint_shuffle_join(shingle_sets.toDF("one", "ours")), "one")
    )
    with_both_sets = with_left_set.join(
        hint_shuffle_join(shingle_sets.toDF("other", "theirs")), "other"
    )
    overlap = F.size(F.array_intersect("ours", "theirs"))
    return with_both_sets.filter(
        F.size("theirs") <= _max_match_size(overlap, F.size("ours"), scheme)
    ).select("one", "other")


def _max_match_size(overlap: Column, size: Column, scheme: MinMaxHash) -> Column:
    """Return the largest set size that can match a set of `size` shingles with `overlap` shingles in common."""
    return (
        F.floor(overlap.cast("long") * (100 + scheme.percent) / scheme.percent) - size
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return replace_with_roots(
        df.withColumn("component", F.col("doc_id")), "component", roots
    )


def _find_docs_in_mixed_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the documents that share a bucket with a document in another component, excluding bucket leaders."""
    non_leaders = members.filter("n_members > 2 AND doc_id != leader").select(
        "bucket", "doc_id"
    )
    is_mixed = (F.min("component") != F.max("component")).alias("divided")
    mixed_buckets = aggregate_for_skew_join(
        _with_component(non_leaders, roots), ["bucket"], is_mixed
    ).filter("divided")
    return non_leaders.join(mixed_buckets, "bucket").select("doc_id").distinct()


def _build_prefix_index(shingle_sets: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """Index each set's rarest shingles, one of which any matching set must share (Xiao, Wang, Lin and Yu, 2008).

    If a shingle is the rarest that two sets share, their overlap is limited to it and the more frequent ones.
    `room` is the largest set size that could match with that overlap. Boilerplate shingles are the most
    frequent, so they are mostly filtered out.
    """
    sized_sets = shingle_sets.withColumns(
        {"version": F.xxhash64("shingles"), "size": F.size("shingles")}
    )
    entries = sized_sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    frequencies = aggregate_for_skew_join(
        entries, ["shingle"], F.count("*").alias("frequency")
    ).filter("frequency > 1")
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("frequency"), "shingle"
    )
    max_match_size = _max_match_size(
        F.row_number().over(frequency_window), F.col("size"), scheme
    )
    ranked = (
        entries.join(hint_shuffle_join(frequencies), "shingle")
        .withColumn("room", max_match_size)
        .drop("version", "frequency")
    )
    return ranked.filter(
        100 * F.col("room") >= scheme.percent * F.col("size").cast("long")
    )


def _find_prefix_candidates(prefixes: DataFrame) -> DataFrame:
    """Pair each document with every other component (`target`) that shares a prefix shingle and passes the size filter.

    The smaller set of a matching pair always satisfies `room >= size`. Such sets are aggregated per shingle and
    component before the join, which avoids a quadratic self-join within a large cluster of near duplicates.
    """
    target_prefixes = prefixes.filter("room >= size").withColumnRenamed(
        "component", "target"
    )
    size_bounds = aggregate_for_skew_join(
        target_prefixes,
        ["shingle", "target"],
        F.min("size").alias("least"),
        F.max("room").alias("most"),
    )
    is_candidate = F.expr(
        "component != target AND least <= least(size, room) AND size <= most"
    )
    return (
        prefixes.join(hint_shuffle_join(size_bounds), "shingle")
        .filter(is_candidate)
        .select("doc_id", "target")
        .distinct()
    )


def _find_component_links(
    candidates: DataFrame, shingle_sets: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    """Return the matching component pairs, comparing each target's members and candidates in tiles of bounded size."""
    members = shingle_sets.withColumn("target", F.col("component")).join(
        aggregate_for_skew_join(candidates, ["target"]), "target"
    )
    combined = members.unionByName(
        candidates.join(hint_shuffle_join(shingle_sets), "doc_id")
    )
    is_member = F.col("component") == F.col("target")

    def count_tiles(is_on_side: Column) -> Column:
        return F.ceil(F.sum(F.when(is_on_side, F.size("shingles"))) / _TILE_SHINGLES)

    def assign_tiles(is_on_side: Column, count_column: str) -> Column:
        hashed_tile = F.array(F.pmod(F.xxhash64("doc_id"), count_column))
        return F.explode(
            F.when(is_on_side, hashed_tile).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    tile_counts = aggregate_for_skew_join(
        combined,
        ["target"],
        count_tiles(is_member).alias("n_ours"),
        count_tiles(~is_member).alias("n_theirs"),
    )
    return (
        combined.join(tile_counts, "target")
        .withColumn("ours", assign_tiles(is_member, "n_ours"))
        .withColumn("theirs", assign_tiles(~is_member, "n_theirs"))
        .repartition("target", "ours", "theirs")
        .groupBy("target", "ours", "theirs")
        .applyInArrow(
            lambda tile: _verify_tile_candidates(scheme, tile),
            "component long, target long",
        )
    )


def _verify_tile_candidates(scheme: MinMaxHash, tile: pa.Table) -> pa.Table:
    """Verify candidates against an inverted index of the members' shingles, stopping at one match per component."""
    is_member = pc.equal(tile["component"], tile["target"])
    members = tile["shingles"].filter(is_member)
    candidates = tile.filter(pc.invert(is_member))
    shingles, sizes = pc.list_flatten(members).to_numpy(), pc.list_value_length(
        members
    ).to_numpy().astype(np.int64)
    order = np.argsort(shingles)
    shingles, postings = shingles[order], row_indices(sizes)[order]
    matched_rows = {}
    for row, (component, candidate_shingles) in enumerate(
        zip(candidates["component"].to_pylist(), candidates["shingles"].to_numpy())
    ):
        if component not in matched_rows:
            starts, ends = (
                np.searchsorted(shingles, candidate_shingles, side)
                for side in ("left", "right")
            )
            overlap = np.bincount(
                postings[concat_ranges(starts, ends - starts)], minlength=len(sizes)
            )
            if (
                100 * overlap
                >= scheme.percent * (len(candidate_shingles) + sizes - overlap)
            ).any():
                matched_rows[component] = row
    return candidates.select(["component", "target"]).take(
        np.array(list(matched_rows.values()), np.int64)
    )
