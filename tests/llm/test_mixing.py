"""Tests for source mixing: targets match a reference implementation, and samples match their targets."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from stillwell.llm import queries
from stillwell.llm.mixing import Mixture, mix_documents, plan_mix
from stillwell.operators.joins import BROADCAST_BYTES_CONF
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    prose,
    sorted_rows,
    with_clashing_columns,
    split_words,
)

SOURCES = (
    "web",
    "web",
    "web",
    "books",
    "Zeitung",
    "ｆｕｌｌ",
    "😀",
    "",
    None,
    "code",
    "web",
)


def reference_mixture_targets(sizes, weights, mixture):
    targets, budget = {}, mixture.volume * sum(sizes.values())
    while remaining := sizes.keys() - targets.keys():
        shares = {
            source: budget * weights[source] / (sum(map(weights.get, remaining)) or 1)
            for source in remaining
        }
        capped = {
            source: cap
            for source in remaining
            if shares[source] > (cap := mixture.max_epochs * sizes[source])
        }
        targets |= capped or shares
        budget -= sum(capped.values())
    return targets


def make_varied_texts():
    rng = random.Random(0)
    return [prose(seed, rng.randrange(1, 80)) for seed in range(1500)]


@pytest.mark.parametrize(
    "texts, mixture",
    [
        (make_varied_texts(), queries.TRAINING_MIXTURE),
        (make_edge_case_texts(), queries.TRAINING_MIXTURE),
        (
            make_varied_texts(),
            Mixture(
                {"web": 0.1, "books": 0.7, None: 0.2, "absent": 5},
                volume=0.9,
                max_epochs=3.5,
            ),
        ),
        (make_varied_texts(), Mixture((1,), volume=9, max_epochs=2)),
        ([None, "", " "], queries.TRAINING_MIXTURE),
        ([], queries.TRAINING_MIXTURE),
    ],
)
def test_sampled_size_is_within_half_a_document_of_target(spark, texts, mixture):
    plan_rows = plan_mix(
        with_clashing_columns(make_documents_df(spark, texts, SOURCES)), mixture
    ).collect()
    assert [row.size for row in sorted(plan_rows)] == [
        len(split_words(text)) for text in texts
    ]
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    if isinstance(mixture.weights, dict):
        weights = {source: mixture.weights.get(source, 0) for source in sizes}
    else:
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(mixture.weights),
            )
        )
    for source, target in reference_mixture_targets(sizes, weights, mixture).items():
        rows, epochs = rows_by_source[source], target // (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.size * row.repeats for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            epochs <= row.repeats <= epochs + 1 and row.repeats < mixture.max_epochs + 1
            for row in rows
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(spark, make_varied_texts(), SOURCES)
    baseline = sorted_rows(plan_mix(docs, Mixture((1,))))
    assert sorted_rows(plan_mix(docs.repartition(7), Mixture((1,)))) == baseline
    assert sorted_rows(plan_mix(docs, Mixture((1,), seed=1))) != baseline


def test_resampling_preserves_rows_with_duplicate_or_null_ids(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark, ["a b", "a b", "c d", "e f"], ["web"], ids=[1, 1, None, None]
        )
    )
    mixed_df = mix_documents(docs, Mixture((1,), volume=2))
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(2 * docs.collect())
    assert mix_documents(docs, Mixture((1,), volume=0.75)).count() == 3


def make_numbered_documents(spark):
    text_expr = "repeat('word ', CAST(id % 7 AS INT)) AS text"
    source_expr = "element_at(array('a', 'b', NULL), 1 + INT(id % 3))"
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        text_expr,
        f"{source_expr} AS source",
        "map('id', id) AS section",
    )


def test_shuffles_only_one_section_per_source(spark):
    mixed_df = mix_documents(make_numbered_documents(spark), Mixture((1,), volume=1.5))
    assert len(mixed_df.collect()) == pytest.approx(9000, rel=0.02)
    plan = mixed_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    stages = plan.collectLeaves()
    shuffles = [
        stage
        for stage in map(stages.apply, range(stages.size()))
        if "Shuffle" in stage.nodeName()
    ]
    assert (
        0
        < sum(
            stage.plan().metrics().apply("shuffleRecordsWritten").value()
            for stage in shuffles
        )
        < 100
    )


def test_mix_is_unchanged_when_broadcast_is_disabled(spark, settings):
    def collect_mixed_ids():
        mixed_df = mix_documents(
            make_numbered_documents(spark), Mixture((5, 2, 1), volume=1.5, max_epochs=2)
        )
        return sorted(row.section["id"] for row in mixed_df.collect())

    ids_with_broadcast = collect_mixed_ids()
    settings({BROADCAST_BYTES_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_mixed_ids() == ids_with_broadcast
