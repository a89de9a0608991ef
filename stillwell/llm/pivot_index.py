"""Find near-duplicate vectors with a pivot-permutation index (Chávez, Figueroa and Navarro, 2008; Tellez et al., 2013)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from stillwell.llm.arrays import to_list_array, to_matrix
from stillwell.llm.cluster import Workspace, distribute_package, store
from stillwell.llm.components import find_component_roots, replace_with_roots
from stillwell.llm.vectors import clean_vectors
from stillwell.operators.joins import hint_shuffle_join, lookup_join
from stillwell.operators.rows import union_all

_LEAST_PIVOTS, _MOST_PIVOTS = 256, 16_384
# Maximum number of vector components per tile, and number of vectors per comparison block.
_TILE_COMPONENTS = 1 << 22
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class PivotIndex:
    """Inverted index over pivot signatures.

    A vector's signature is its `nearest` closest pivots in order, and it is added to the posting lists of the
    first `listed`. Two vectors in the same list are a candidate pair if their signatures have at least `shared`
    pivots in common. Pivots are seeded random directions, so recall depends on a pair's angle and on the number
    of pivots, which grows with the table size. The settings apply to the minimum pivot count, and `scaled_to`
    increases them for larger counts: with the defaults, recall stays above 99% at a cosine similarity of 0.9.
    Lower thresholds need more lists. A list longer than `tile_vectors` (by default twice the mean list length)
    is split into tiles. The lists are processed in `passes` passes, so that only `listed / passes` copies of the
    vectors are on disk at a time.
    """

    nearest: int = 24
    listed: int = 8
    shared: int = 4
    seed: int = 0
    tile_vectors: int | None = None
    passes: int = 4

    def __post_init__(self) -> None:
        if not 0 < max(self.listed, self.shared) <= self.nearest < _LEAST_PIVOTS:
            raise ValueError(
                f"listed and shared can't exceed nearest, which must be below {_LEAST_PIVOTS}"
            )
        if self.passes < 1:
            raise ValueError("there must be at least one pass")

    def scaled_to(self, n_pivots: int) -> "PivotIndex":
        """Return an index with the same recall at `n_pivots`. Using 64x the pivots requires 2x the lists."""
        scale_factor = (n_pivots / _LEAST_PIVOTS) ** (1 / 6)
        nearest, listed = (
            min(round(count * scale_factor), _LEAST_PIVOTS - 1)
            for count in (self.nearest, self.listed)
        )
        return replace(
            self,
            nearest=nearest,
            listed=listed,
            passes=math.ceil(self.passes * listed / self.listed),
        )

    def describe(self, vectors: np.ndarray, n_pivots: int) -> np.ndarray:
        """Return each vector's signature: the indices of its nearest pivots, sorted by distance."""
        distances = -_l2_normalize(vectors).astype(np.float32) @ _generate_pivots(
            self.seed, n_pivots, vectors.shape[1]
        )
        nearest = np.argpartition(distances, self.nearest, axis=1)[:, : self.nearest]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def cluster_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each vector's `vec_id`, `n_links` and `component_id` (the smallest id in its connected component).

    Candidate pairs from the index are linked if their cosine similarity, in double precision, is at least
    `threshold`. Exact duplicates are detected by a 128-bit fingerprint, indexed once and weighted by their
    count. Linked pairs are never shuffled: each task emits only per-vector link counts and a spanning forest.
    Counting links within a cluster of distinct near-duplicates is still quadratic in its size, but tiling
    distributes that work across executors.

    Vectors that are null, empty or zero, or have a null or non-finite component, get no links, and vectors of
    different dimensions are never linked. Rows with a null id are dropped, and for duplicate ids the smallest
    vector is used. Other columns are ignored, and empty input gives an empty result.
    """
    distribute_package(df.sparkSession)
    with Workspace(df.sparkSession) as workspace:
        index, fingerprints, representatives, tiles = _build_index(
            clean_vectors(df, id_column, vector_column), index, workspace
        )
        links = union_all(
            workspace.store(_find_links_for_pass(tiles, index, threshold, pass_idx))
            for pass_idx in range(index.passes)
        )

        link_counts = links.groupBy("original").agg(F.sum("n_links").alias("n_links"))
        components = representatives.join(link_counts, "original", "left").withColumn(
            "root", F.col("original")
        )
        components = replace_with_roots(
            components,
            "root",
            find_component_roots(links.select("original", "root"), workspace),
        )
        return store(
            fingerprints.join(components, "fingerprint", "left").select(
                "vec_id",
                (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                F.coalesce("root", "vec_id").alias("component_id"),
            )
        )


def _build_index(
    df: DataFrame, index: PivotIndex, workspace: Workspace
) -> tuple[PivotIndex, DataFrame, DataFrame, DataFrame]:
    """Deduplicate the vectors by fingerprint and build posting lists for the distinct ones.

    Returns the scaled index, each row's `fingerprint`, each fingerprint's representative id (`original`) and
    count (`copies`), and the tiled posting lists. Only the lists contain vectors, so the stages after the
    comparison shuffle just a few numbers per row.
    """
    hash_halves = (
        F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low")
    )
    fingerprint = F.when(
        F.exists("vector", lambda component: component != 0), F.struct(*hash_halves)
    )
    with Workspace(df.sparkSession) as temp_workspace:
        df = temp_workspace.store(df.withColumn("fingerprint", fingerprint))
        fingerprints = workspace.store(df.drop("vector"))
        by_fingerprint = fingerprints.filter(F.isnotnull("fingerprint")).groupBy(
            "fingerprint"
        )
        representatives = by_fingerprint.agg(
            F.min("vec_id").alias("original"), F.count("*").alias("copies")
        )
        representatives, n_vectors = workspace.store_and_measure(
            representatives, F.count("*")
        )

        vectors = df.select(
            F.col("vec_id").alias("original"),
            "vector",
            F.size("vector").alias("dimension"),
        )
        distinct_vectors = hint_shuffle_join(vectors).join(
            representatives.drop("fingerprint"), "original"
        )
        n_pivots = min(max(4 * math.isqrt(n_vectors), _LEAST_PIVOTS), _MOST_PIVOTS)
        index = index.scaled_to(n_pivots)
        schema = StructType(list(distinct_vectors.schema)).add(
            "pivots", ArrayType(IntegerType())
        )
        signatures = workspace.store(
            distinct_vectors.mapInArrow(
                lambda batches: _compute_pivot_signatures(index, n_pivots, batches),
                schema,
            )
        )
    tile_size = index.tile_vectors or max(2 * n_vectors * index.listed // n_pivots, 256)
    return (
        index,
        fingerprints,
        representatives,
        _build_tile_pairs(signatures, index, tile_size),
    )


def _find_links_for_pass(
    tiles: DataFrame, index: PivotIndex, threshold: float, pass_idx: int
) -> DataFrame:
    tile_pairs = tiles.filter(F.col("pivot") % index.passes == pass_idx).groupBy(
        "dimension", "pivot", "low", "high"
    )
    return tile_pairs.applyInArrow(
        lambda tile_pair: _compare_tiles(index, threshold, tile_pair),
        "original long, n_links long, root long",
    )


def _compute_pivot_signatures(
    index: PivotIndex, n_pivots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions):
            for block in map(batch.take, _split_into_blocks(dimensions == dimension)):
                signatures = index.describe(to_matrix(block["vector"]), n_pivots)
                yield block.append_column(
                    "pivots",
                    to_list_array(
                        signatures.ravel(), np.arange(len(block) + 1) * index.nearest
                    ),
                )


def _build_tile_pairs(
    signatures: DataFrame, index: PivotIndex, tile_size: int
) -> DataFrame:
    """Split the posting lists into tiles and replicate each posting to every tile pair that includes its tile."""
    postings = signatures.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.listed))
    )
    list_lengths = postings.groupBy("dimension", "pivot").agg(
        F.count("*").alias("length")
    )
    n_tiles = F.ceil(
        F.col("length")
        / F.least(F.lit(tile_size), _TILE_COMPONENTS / F.col("dimension"))
    )
    return (
        lookup_join(postings, list_lengths, ["dimension", "pivot"])
        .withColumn("tile", F.pmod(F.xxhash64("original"), n_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("length", "partner")
        .repartition("dimension", "pivot", "low", "high")
    )


def _compare_tiles(
    index: PivotIndex, threshold: float, tile_pair: pa.Table
) -> pa.Table:
    """Compare two tiles of a posting list, or one tile with itself.

    To avoid double counting, a pair is counted only in the lowest-numbered list that contains both vectors.
    """
    pivot, low, high = (tile_pair[name][0].as_py() for name in ("pivot", "low", "high"))
    ids, copy_counts, tile_ids = (
        tile_pair[name].to_numpy() for name in ("original", "copies", "tile")
    )
    vectors = _l2_normalize(to_matrix(tile_pair["vector"]))
    signatures = to_matrix(tile_pair["pivots"])
    list_ids = signatures[:, : index.listed]
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))

    blocks = _split_into_blocks(tile_ids == low)
    block_pairs = (
        combinations_with_replacement(blocks, 2)
        if low == high
        else product(blocks, _split_into_blocks(tile_ids == high))
    )
    for left, right in block_pairs:
        is_candidate = (
            _count_shared_pivots(signatures[left], signatures[right]) >= index.shared
        )
        is_candidate &= (
            _count_shared_pivots(
                np.where(list_ids[left] < pivot, list_ids[left], -1), list_ids[right]
            )
            == 0
        )
        if left is right:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(1))
        columns = np.flatnonzero(is_candidate.any(0))
        left, right = left[rows], right[columns]
        src, dst = np.nonzero(
            is_candidate[rows][:, columns]
            & (vectors[left] @ vectors[right].T >= threshold)
        )
        src, dst = left[src], right[dst]
        np.add.at(n_links, src, copy_counts[dst])
        np.add.at(n_links, dst, copy_counts[src])
        _union_components(roots, src, dst)
    return pa.table(
        {"original": ids, "n_links": n_links, "root": _min_id_per_component(ids, roots)}
    ).filter(n_links > 0)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of `left` and `right` signatures, using an inverted index of `right`."""
    pivots, pivot_idx = np.unique(np.concatenate((left, right)), return_inverse=True)
    inverted_index = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_index[pivot_idx[len(left) :], np.arange(len(right))[:, None]] = 1
    return inverted_index[pivot_idx[: len(left)]].sum(axis=1, dtype=np.uint8)


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each (`src`, `dst`) edge in place, compressing paths so each node points to its root."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _min_id_per_component(ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _split_into_blocks(mask: np.ndarray) -> list[np.ndarray]:
    row_idx = np.flatnonzero(mask)
    return [
        row_idx[start : start + _BLOCK_ROWS]
        for start in range(0, len(row_idx), _BLOCK_ROWS)
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute component first to avoid overflow when squaring.
    vectors = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _generate_pivots(seed: int, n_pivots: int, dimension: int) -> np.ndarray:
    return (
        _l2_normalize(
            np.random.default_rng(seed).standard_normal((n_pivots, dimension))
        )
        .astype(np.float32)
        .T
    )
