"""Tests for the pivot index and exact vector search against brute-force references."""

import math
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from stillwell.llm.exact_search import ApproximationFile, top_inner_products
from stillwell.llm.pivot_index import PivotIndex, cluster_near_duplicate_vectors
from tests.llm.corpora import reference_connected_components, with_clashing_columns

INVALID_VECTORS = [
    None,
    [1.0, None, 1.0],
    [math.nan, 1.0, 1.0],
    [math.nan, 1.0, 1.0],
    [-math.inf, 1.0, 1.0],
]


def make_embeddings_df(spark, vectors, ids=None):
    rows = zip(range(len(vectors)) if ids is None else ids, vectors)
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    )


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_clusters(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    degrees = Counter(chain(*edges))
    return [
        (vec_id, degrees[vec_id], root)
        for vec_id, root in reference_connected_components(
            range(len(unit_vectors)), edges
        ).items()
    ]


def brute_force_top_k(queries, vectors, k):
    hits = []
    for query_id, query in queries.items():
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        ranked = sorted(
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in candidates
            if len(v) == len(query)
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.parametrize(
    "index",
    [PivotIndex(tile_vectors=5000), PivotIndex(tile_vectors=90), PivotIndex(passes=1)],
)
def test_clusters_exact_and_near_duplicates_but_not_pairs_below_threshold(spark, index):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((200, 64))
    dense_cluster = make_vectors_at_cosine(rng, np.tile(base[0], (700, 1)), 0.995)
    near_duplicates = 3 * make_vectors_at_cosine(rng, base[1:50], 0.98)
    below_threshold = make_vectors_at_cosine(rng, base[50:], 0.899)
    parts = (
        base,
        dense_cluster,
        np.tile(dense_cluster[0], (300, 1)),
        near_duplicates,
        below_threshold,
    )
    vectors = rng.permutation(np.concatenate(parts)).astype(np.float32)
    clusters_df = cluster_near_duplicate_vectors(
        make_embeddings_df(spark, vectors.tolist()), index=index
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(vectors)


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((1000, 64))
    vectors = np.concatenate((base, make_vectors_at_cosine(rng, base, 0.9001))).astype(
        np.float32
    )
    linked_rows = {
        tuple(row)
        for row in cluster_near_duplicate_vectors(
            make_embeddings_df(spark, vectors.tolist())
        ).collect()
        if row.n_links
    }
    assert linked_rows <= set(brute_force_clusters(vectors))
    assert len(linked_rows) >= 0.98 * len(vectors)


def test_recall_at_max_pivot_count():
    rng = np.random.default_rng(2)
    index = PivotIndex()
    base = rng.standard_normal((500, 64))
    pairs = zip(
        index.describe(base, 16_384).tolist(),
        index.describe(make_vectors_at_cosine(rng, base, 0.9), 16_384).tolist(),
    )
    is_candidate = [
        len({*a} & {*b}) >= index.shared
        and bool({*a[: index.listed]} & {*b[: index.listed]})
        for a, b in pairs
    ]
    assert np.mean(is_candidate) > 0.95


@pytest.mark.parametrize("n_pivots", [256, 2048, 16_384])
def test_scaled_index_maintains_recall_as_pivot_count_grows(n_pivots):
    rng = np.random.default_rng(6)
    index = PivotIndex().scaled_to(n_pivots)
    base = rng.standard_normal((3000, 64))
    pairs = zip(
        index.describe(base, n_pivots).tolist(),
        index.describe(make_vectors_at_cosine(rng, base, 0.9), n_pivots).tolist(),
    )
    is_candidate = [
        len({*a} & {*b}) >= index.shared
        and bool({*a[: index.listed]} & {*b[: index.listed]})
        for a, b in pairs
    ]
    assert np.mean(is_candidate) >= 0.999 and index.listed / index.passes <= 2


def test_large_table_links_pairs_missed_by_unscaled_index(spark):
    rng = np.random.default_rng(7)
    index = PivotIndex()
    base = rng.standard_normal((8192, 64)).astype(np.float32)
    near_duplicates = make_vectors_at_cosine(rng, base, 0.9001).astype(np.float32)
    pivot_lists = (
        index.describe(side, 512)[:, : index.listed].tolist()
        for side in (base, near_duplicates)
    )
    missed_ids = {
        vec_id
        for vec_id, (left, right) in enumerate(zip(*pivot_lists))
        if not {*left} & {*right}
    }
    clusters_df = cluster_near_duplicate_vectors(
        make_embeddings_df(spark, np.concatenate((base, near_duplicates)).tolist())
    )
    assert (
        clusters_df.filter(
            clusters_df.vec_id.isin(missed_ids) & (clusters_df.n_links == 1)
        ).count()
        > 0
    )


def test_invalid_and_degenerate_vectors_are_not_linked(spark):
    vectors = [
        *INVALID_VECTORS,
        [],
        [],
        [0.0] * 3,
        [-0.0] * 3,
        [1.0] * 2,
        [1.0] * 3,
        [3e38] * 3,
        [3e38] * 3,
        [1.0] * 3,
    ]
    clusters_df = cluster_near_duplicate_vectors(
        make_embeddings_df(spark, vectors, [*range(12), 11, None])
    )
    assert sorted(clusters_df.collect()) == [
        *((vec_id, 0, vec_id) for vec_id in range(10)),
        (10, 1, 10),
        (11, 1, 10),
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [[1.0]])
    assert cluster_near_duplicate_vectors(empty_df).collect() == []
    for queries_df, embeddings_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, embeddings_df).collect() == []


@pytest.mark.parametrize("block_components", [1 << 21, 700])
def test_search_is_exact_with_ties_and_invalid_vectors(spark, block_components):
    rng = np.random.default_rng(3)
    valid_vectors = rng.standard_normal((300, 8)).astype(np.float32).tolist()
    valid_vectors += (
        [valid_vectors[0]] * 150
        + [[0.0] * 8] * 3
        + [[2.0**20] * 8, [1.0, -0.001], [0.5, 2.0], [], []]
    )
    vectors = [*valid_vectors, *INVALID_VECTORS, valid_vectors[1], valid_vectors[2]]
    embeddings_df = make_embeddings_df(
        spark, vectors, [*range(len(vectors) - 2), 1, None]
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(valid_vectors)
    }
    queries = {
        vec_id: vector
        for vec_id, vector in quantized.items()
        if vec_id % 5 == 0 or vec_id > 450
    }
    hits_df = top_inner_products(
        embeddings_df.filter("vec_id % 5 = 0 OR vec_id > 450"),
        embeddings_df,
        block_components=block_components,
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(queries, quantized, 5)


@pytest.mark.parametrize("block_components", [1 << 21, 30])
def test_large_magnitude_vectors_are_scored_exactly(spark, block_components):
    vectors = [
        [*vector, 0.0, 0.0]
        for vector in np.random.default_rng(5).uniform(0.1, 1, (40, 2)).tolist()
    ]
    vectors += [
        [2.0**24, 0.0, 0.0, 0.0],
        [0.01, 2.0**40, 0.0, 0.0],
        [2.0, 0.01, 1e30, -1e30],
        [3.0, 0.01, 1e30, 1e30],
    ]
    vectors = np.array([*vectors, [-1e30, -1e30, 0.0, 0.0]], np.float32).tolist()
    embeddings_df = make_embeddings_df(spark, vectors)
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(vectors)
    }
    hits_df = top_inner_products(
        embeddings_df.filter("vec_id < 44"),
        embeddings_df,
        block_components=block_components,
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(
        {vec_id: quantized[vec_id] for vec_id in range(44)}, quantized, 5
    )


@pytest.mark.parametrize("component", [1e30, -1e30, 2.0**44])
def test_search_raises_when_hit_score_overflows(spark, component):
    embeddings_df = make_embeddings_df(spark, [[1.0] * 8, [component] * 8])
    with pytest.raises(
        PySparkException, match="query 0 and vector 1 overflows 64 bits"
    ):
        top_inner_products(embeddings_df.filter("vec_id = 0"), embeddings_df).collect()


@given(
    st.integers(0, 10**6),
    st.integers(1, 90),
    st.sampled_from([1, 3, 10**9]),
    st.integers(1, 8),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_approximation_file_matches_brute_force(seed, n_rows, max_magnitude, bits, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_rows)
    vectors = rng.integers(-max_magnitude, max_magnitude + 1, (n_rows, 3))
    hits = ApproximationFile(ids, vectors, bits).search(ids, vectors, k, skip_own=True)
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors_by_id, vectors_by_id, k
        )
    ]
    assert [tuple(hit.values()) for hit in hits.to_pylist()] == expected


def test_approximation_file_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(4).normal(0, 32, (5000, 64)).astype(np.int64)
    approximation_file = ApproximationFile(np.arange(5000), vectors, bits=6)
    approximation_file.search(np.arange(100), vectors[:100], 5, skip_own=True)
    assert approximation_file.n_read < 0.02 * 100 * 5000
