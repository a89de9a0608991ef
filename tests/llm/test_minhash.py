"""Tests for MinHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from stillwell.llm import minhash
from stillwell.llm.arrays import splitmix64
from stillwell.llm.cluster import Workspace
from stillwell.llm.components import find_component_roots
from stillwell.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_texts,
    prose,
    reference_connected_components,
    sorted_rows,
    with_clashing_columns,
    split_words,
)


def shingles_of(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(shingle_sets):
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left
        and 100 * (n_shared := len(left & right))
        >= 75 * (len(left) + len(right) - n_shared)
    ]


def test_clusters_match_brute_force(spark):
    words = [f"word{i}" for i in range(400)]
    boilerplate = prose("notice", 100)
    texts = [
        *make_edge_case_texts(),
        # A chain in which only adjacent documents are similar, then pairs at and just below the Jaccard threshold.
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 12)),
        *("a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"),
        *(f"{boilerplate} {prose(seed, seed % 45)}" for seed in range(100, 190)),
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = list(map(shingles_of, texts))
    roots = reference_connected_components(
        range(len(texts)), find_similar_pairs(shingle_sets)
    )
    actual = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(spark, texts))
    )
    assert sorted(actual.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize("tile_shingles", [100, 1 << 20])
def test_finds_exactly_the_edges_missed_by_bucket_leaders(
    spark, monkeypatch, tile_shingles
):
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", tile_shingles)

    class SingleBucketHash(MinMaxHash):
        def buckets(self, signatures):
            return np.zeros((len(signatures), 1), np.int64)

    texts = [
        apply_random_edits(prose(base_seed, 120), seed, 1 + seed % 4)
        for base_seed in range(6)
        for seed in range(10)
    ]
    roots = reference_connected_components(
        range(len(texts)), find_similar_pairs(list(map(shingles_of, texts)))
    )
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts), SingleBucketHash()
    )
    assert dict(actual.select("doc_id", "component_id").collect()) == roots
    assert 7 < len(set(roots.values())) < 50


def test_prefix_filter_skips_boilerplate_and_same_component_pairs(spark):
    boilerplate = [
        (doc_id, doc_id, [*range(60), *range(100 * doc_id, 100 * doc_id + 25)])
        for doc_id in range(1, 300)
    ]
    same_component = [
        (doc_id, 300, [*range(-90, 0), 100 * doc_id]) for doc_id in range(300, 600)
    ]
    shingles_df = spark.createDataFrame(
        boilerplate + same_component,
        "doc_id long, component long, shingles array<long>",
    )
    assert (
        minhash._find_prefix_candidates(
            minhash._build_prefix_index(shingles_df, MinMaxHash())
        ).count()
        == 0
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    article = prose("article", 200)
    texts = [
        article,
        apply_random_edits(article, 1, 1),
        article,
        "short",
        "short",
        None,
        "",
        article,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, ["web"], ids=[5, 3, 9, 7, 7, 1, 2, None])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df) == sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (5, 9)").distinct()
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    actual = cluster_near_duplicates(make_documents_df(spark, texts))
    assert sorted(actual.collect()) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("size", [3, 300])
def test_jaccard_estimates_are_unbiased_with_bounded_variance(size):
    shingles = splitmix64(np.arange(2000 * 4 * size // 3)).reshape(2000, -1)
    starts = np.arange(2000) * size
    left, right = (
        MinMaxHash().signatures(part.ravel(), starts)
        for part in (shingles[:, :size], shingles[:, -size:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    # The baseline is the variance of standard MinHash with twice as many permutations.
    assert estimates.var() < 0.25 / 128 * (0.8 if size == 3 else 1.1)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(node, node + 1) for node in range(100)]
        + [(999, node) for node in range(500, 900)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = reference_connected_components(range(1300), edges)
    with Workspace(spark) as workspace:
        actual = find_component_roots(
            spark.createDataFrame(edges, "a long, b long"), workspace
        ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in roots.items() if node != root
    ]
