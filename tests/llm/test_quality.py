"""Tests for the quality classifier: gradients, chunk coverage of the full text and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stillwell.llm import quality, queries
from stillwell.llm.byte_network import CHUNK, FILTER_WIDTH, ByteNetwork, Chunks
from stillwell.llm.quality import fit_quality_network, filter_by_quality, score_quality
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_random_network():
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(
            weights + rng.normal(0, 0.1, weights.shape)
            for weights in ByteNetwork.untrained(rng)
        )
    )


@pytest.fixture
def training_sets(monkeypatch):
    """Replace `train` with a stub that records the texts and labels of each call."""
    calls = []
    monkeypatch.setattr(
        quality,
        "train",
        lambda texts, labels, *_, **__: calls.append((texts.to_pylist(), [*labels])),
    )
    return calls


def test_gradients_match_finite_differences():
    network = make_random_network()
    texts = pa.array([prose(1, 90), "", prose(2, 5)])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(network.probabilities(texts) - 1 + labels)).mean()

    for weights, gradient in zip(network, network.gradients(Chunks.of(texts), labels)):
        perturbation = np.random.default_rng(1).normal(0, 1e-8, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    "length", [FILTER_WIDTH, CHUNK - 1, CHUNK, CHUNK + 1, 2 * CHUNK, 5001]
)
def test_chunks_cover_every_filter_position(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [
        bytes(symbol for symbol in chunk if symbol < 256)
        for chunk in Chunks.of(pa.array([text])).symbols
    ]
    assert all(
        any(text[start : start + FILTER_WIDTH] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_held_out_accuracy(spark, medium_tables):
    labels = queries.read_corpus_table(spark, medium_tables, "labels")
    rows = (
        queries.score_documents(spark, medium_tables)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )


def test_training_excludes_held_out_labels(spark, small_tables, training_sets):
    queries.build_quality_network(spark, small_tables)
    docs, labels = (
        queries.read_corpus_table(spark, small_tables, name)
        for name in ("documents", "labels")
    )
    train_rows = [
        row
        for row in sorted(docs.join(labels, "doc_id").collect())
        if zlib.crc32(b"%d" % row.doc_id) % 3 != 1
    ]
    assert training_sets == [
        ([row.text.encode() for row in train_rows], [row.quality for row in train_rows])
    ]


def test_training_sample_respects_limits_and_skips_invalid_labels(spark, training_sets):
    docs = make_documents_df(spark, ["0123456789"] * 100)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    fit_quality_network(docs, labels, max_rows=30)
    fit_quality_network(docs, labels, max_bytes=125)
    assert [len(texts) for texts, _ in training_sets] == [30, 12]
    dirty_labels = spark.createDataFrame(
        [(0, 1), (0, 0), (1, None), (2, 7), (3, 1), (None, 1), (9, 1)], LABEL_SCHEMA
    )
    fit_quality_network(
        with_clashing_columns(
            make_documents_df(spark, ["a", "b", "c", None, "a"], ids=[0, 1, 2, 3, 0])
        ),
        dirty_labels,
    )
    assert training_sets[-1] == ([b"a", None], [0, 1])


def test_batch_scores_match_single_row_scores_on_edge_cases(spark):
    network = make_random_network()
    texts = make_edge_case_texts()
    ids = [None, 1, 1, *range(3, len(texts))]
    docs = with_clashing_columns(make_documents_df(spark, texts, ids=ids))
    expected_scores = [
        network.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert score_quality(docs, network).collect() == list(
        zip(ids, map(pytest.approx, expected_scores))
    )
    filtered_df = filter_by_quality(
        docs, network, threshold=float(np.mean(expected_scores))
    )
    assert filtered_df.collect() == [
        row
        for row, score in zip(docs.collect(), expected_scores)
        if score >= np.mean(expected_scores)
    ]


def test_scores_default_to_one_half_without_labels(spark):
    network = fit_quality_network(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_quality(
        make_documents_df(spark, ["text", None]), network
    ).collect() == [(0, 0.5), (1, 0.5)]
    assert score_quality(make_documents_df(spark, []), network).collect() == []
