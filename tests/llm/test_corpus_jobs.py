"""Tests for the corpus jobs: parity with reference SQL, query plans and the end-to-end pipeline."""

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from stillwell.llm import __main__ as command
from stillwell.llm import queries, queries_sql
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    sorted_rows,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_token_output import assert_windows_filled, ids_of

REFERENCE_SQL = {
    queries.dedup_word_windows: queries_sql.WORD_DEDUP_SQL,
    queries.near_duplicate_documents: queries_sql.SHINGLE_COMPONENTS_SQL,
    queries.near_duplicate_embeddings: queries_sql.COSINE_COMPONENTS_SQL,
    queries.search_embeddings: queries_sql.TOP_INNER_PRODUCTS_SQL,
}


def run_all_stages(spark, docs, data_dir, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(docs.collect())
    return results


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_tables, job):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{small_tables}/{name}.parquet").create_view(name)
        expected = conn.sql(REFERENCE_SQL[job])
        actual = job(spark, small_tables)
        assert actual.columns == expected.columns
        assert sorted_rows(actual) == sorted(expected.fetchall(), key=repr)


@pytest.mark.parametrize("job", [queries.mix_sources, queries.scan_secrets])
def test_mixing_and_secret_scan_use_no_python_udfs(spark, small_tables, job):
    result = job(spark, small_tables)
    assert result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|UDF|RDD|NestedLoop", plan)


def test_training_shards_preserve_token_count(spark, small_tables):
    slots = queries.materialize_training_order(spark, small_tables).collect()
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, small_tables, "documents").collect()
    ]
    assert (
        sorted(row.slot for row in slots)
        == sorted(row.sequence_id for row in slots)
        == list(range(len(slots)))
    )
    assert sum(row.n_tokens for row in slots) == sum(
        len(ids_of(text)) for text in texts
    )


def test_cli_writes_job_result(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda _: spark)
    command.main(
        ["mix_sources", "--data", small_tables, "--result", f"{tmp_path}/result"]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert sorted_rows(saved_df) == sorted_rows(
        queries.mix_sources(spark, small_tables)
    )


def test_pipeline_applies_every_stage(spark, medium_tables, tmp_path):
    docs, labels = (
        queries.read_corpus_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    good_docs = (
        docs.join(labels, "doc_id")
        .where("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
        .collect()
    )
    # Synthetic rows: spam, a near duplicate, a fake leaked password, a very long text, a duplicate row and nulls.
    extra_docs = [
        (-1, "BUY!! NOW!! CHEAP!! " * 60),
        (10**6, apply_random_edits(good_docs[0].text, 0, 2)),
        (
            -3,
            f"{good_docs[1].text[:900]} password=9f3c07be51a2d4486e {good_docs[2].text[:900]}",
        ),
        (-4, " ".join(row.text for row in good_docs)),
        *[(-5, good_docs[3].text[:500])] * 2,
        (None, good_docs[4].text[:500]),
        (-6, None),
        (-7, ""),
    ]
    extra_docs = spark.createDataFrame(
        [(*row, None, None, None) for row in extra_docs], DOCUMENT_SCHEMA
    )
    docs = with_clashing_columns(docs.union(extra_docs))
    *stage_rows, pieces = run_all_stages(spark, docs, medium_tables, tmp_path)
    assert all(list(rows[0].asDict()) == docs.columns for rows in stage_rows)
    filtered, deduped, redacted, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )

    assert (
        -1 not in filtered
        and {row.doc_id for row in good_docs} | {10**6, -3, -4, -5, None}
        <= filtered.keys()
    )
    assert (
        10**6 not in deduped
        and deduped[-5] == deduped[None] == 1
        and deduped < filtered
    )
    assert redacted == deduped and all(
        row.n_chars == (row.text and len(row.text)) for row in stage_rows[2] if row.text
    )
    assert "password=<REDACTED> " in next(
        row.text for row in stage_rows[2] if row.doc_id == -3
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in stage_rows[2:]
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.05)
        and max(mixed.values()) == 2
    )
    assert_windows_filled(pieces, 1024)
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert Counter(packed_ids.tolist()) == Counter(
        token for row in stage_rows[3] for token in ids_of(row.text)
    )


def test_pipeline_returns_no_rows_for_empty_corpus(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        queries.read_corpus_table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
