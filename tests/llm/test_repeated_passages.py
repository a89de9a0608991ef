"""Tests for word- and byte-level substring deduplication against a brute-force index of all windows."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillwell.llm import queries
from stillwell.llm.fm_index import FMIndex
from stillwell.llm.passages import SearchSpec, ShardedCorpus, ShardingConfig
from stillwell.llm.repeat_groups import (
    BYTE_SHARDING,
    find_repeat_groups,
    find_maximal_repeats,
    remove_repeated_bytes,
)
from stillwell.llm.substring_dedup import _match_earlier_text, remove_repeated_words
from stillwell.llm.units import ByteUnits, WordUnits
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    prose,
    sorted_rows,
    with_clashing_columns,
    split_words,
)

# Forces many shards, salting of nearly every anchor, and several search rounds to merge the salted shards.
FINE_GRAINED_SHARDING = ShardingConfig(
    block_bytes=20_000, stretch=64, crowd=2, fan_in=5
)
short_texts = st.lists(st.text("abc", max_size=30), min_size=1, max_size=4)


def reference_repeat_masks(sequences, window, within_document):
    """Return a boolean mask per document marking the units covered by a previously seen window."""
    first_doc_by_window, masks = {}, {}
    for doc_id, units in sorted(sequences.items()):
        masks[doc_id] = [False] * len(units)
        for start in range(len(units) - window + 1):
            key = units[start : start + window]
            if key in first_doc_by_window and (
                within_document or first_doc_by_window[key] != doc_id
            ):
                masks[doc_id][start : start + window] = [True] * window
            first_doc_by_window.setdefault(key, doc_id)
    return masks


def expected_rows(sequences, window, within_document, join_units):
    rows = []
    for doc_id, mask in reference_repeat_masks(
        sequences, window, within_document
    ).items():
        repeat_runs = [
            list(run)
            for is_repeat, run in groupby(range(len(mask)), mask.__getitem__)
            if is_repeat
        ]
        deduped_text = join_units(
            unit for unit, is_repeat in zip(sequences[doc_id], mask) if not is_repeat
        )
        rows.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                [(run[0], len(run)) for run in repeat_runs],
                deduped_text,
            )
        )
    return rows


def without_words(texts, window=20):
    return expected_rows(
        {doc_id: tuple(split_words(text)) for doc_id, text in texts},
        window,
        True,
        " ".join,
    )


def without_bytes(texts, window=50):
    return expected_rows(
        {doc_id: (text or "").encode() for doc_id, text in texts}, window, False, bytes
    )


def result_rows(df):
    return sorted(
        (*row[:3], [tuple(span) for span in row.spans], row[4]) for row in df.collect()
    )


parametrize_words_and_bytes = pytest.mark.parametrize(
    "remove, expected",
    [(remove_repeated_words, without_words), (remove_repeated_bytes, without_bytes)],
)


@parametrize_words_and_bytes
@pytest.mark.parametrize("options", [{}, {"sharding": FINE_GRAINED_SHARDING}])
def test_dedup_matches_reference_on_edge_cases(spark, remove, expected, options):
    texts = make_edge_case_texts()
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    docs = with_clashing_columns(make_documents_df(spark, texts, ids=ids))
    assert result_rows(remove(docs, **options)) == expected(zip(ids, texts))


@parametrize_words_and_bytes
def test_dedup_matches_reference_on_random_small_alphabet_texts(
    spark, remove, expected
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "c"], k=rng.randrange(200))) for _ in range(60)
    ]
    actual = remove(
        make_documents_df(spark, texts),
        9,
        sharding=ShardingConfig(block_bytes=1500, stretch=16, crowd=3, fan_in=3),
    )
    assert result_rows(actual) == expected(enumerate(texts), 9)


@parametrize_words_and_bytes
def test_handles_null_ids_duplicate_ids_and_empty_input(spark, remove, expected):
    text = prose(1, 40)
    docs = make_documents_df(
        spark, [text, text, text, "zz " + text, None, text], ids=[None, 1, 1, 1, 1, 2]
    )
    assert result_rows(remove(docs)) == expected([(1, text), (2, text)])
    assert result_rows(remove(make_documents_df(spark, [None, ""]))) == expected(
        [(0, None), (1, "")]
    )
    assert remove(make_documents_df(spark, [])).collect() == []


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    passage = prose("everywhere", 40)
    docs = make_documents_df(
        spark,
        [f"{prose(seed, 6)} {passage} {prose(-seed, 6)}" for seed in range(1, 2000)],
    )
    spec = SearchSpec(
        WordUnits,
        20,
        _match_earlier_text,
        ShardingConfig(block_bytes=40_000, stretch=512, crowd=16),
    )
    for shards in ShardedCorpus(docs, spec, "doc_id", "text").searches():
        shard_sizes = [row["count"] for row in shards.count().collect()]
        assert len(shard_sizes) > 12 and max(shard_sizes) < sum(shard_sizes) / 5


def test_shared_phrase_just_over_half_a_window_is_pruned_before_sharding(spark):
    # Surround one shared phrase with random letters.
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    noise = ["".join(rng.choices(letters, k=120)) for _ in range(100)]
    docs = make_documents_df(
        spark,
        [f"{text[:60]} at the foot of the old mill {text[60:]}" for text in noise],
    )
    corpus = ShardedCorpus(
        docs,
        SearchSpec(ByteUnits, 50, _match_earlier_text, BYTE_SHARDING),
        "doc_id",
        "text",
    )
    assert corpus.searches()[0].count().collect() == []


@parametrize_words_and_bytes
def test_multi_pass_dedup_matches_reference_and_persists_only_spans(
    spark, remove, expected
):
    texts = make_edge_case_texts()
    deduped_df = remove(
        make_documents_df(spark, texts),
        sharding=replace(FINE_GRAINED_SHARDING, folds=3, passes=3, blocks_at_once=1),
    )
    assert len({file.rpartition("/")[0] for file in deduped_df.inputFiles()}) == 3
    assert result_rows(deduped_df) == expected(enumerate(texts))


def test_texts_are_scanned_and_shuffled_once(spark, small_tables):
    docs = queries.read_corpus_table(spark, small_tables, "documents")
    deduped_df = remove_repeated_bytes(
        docs, sharding=ShardingConfig(block_bytes=50_000, stretch=1000)
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in plan


def test_jobs_return_sha256_of_deduplicated_text(spark, small_tables):
    texts = (
        queries.read_corpus_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert set(sorted_rows(queries.dedup_word_windows(spark, small_tables))) == {
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in without_words(texts)
    }
    assert set(sorted_rows(queries.dedup_byte_repeats(spark, small_tables))) == {
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in without_bytes(texts)
    }


def test_repeat_group_lists_every_occurrence(spark):
    passage = prose("shared", 30)
    texts = [f"{'<[{'[i] * (i + 1)}{passage}{'>]}'[i]}" for i in range(3)] + [
        prose("alone", 50)
    ]
    actual = find_repeat_groups(make_documents_df(spark, texts)).collect()
    assert len({row.repeat_id for row in actual}) == 1
    assert sorted(row[1:] for row in actual) == [
        (len(passage.encode()), i, i + 1) for i in range(3)
    ]


@given(short_texts, short_texts, st.integers(1, 12), st.integers(0, 120))
@settings(deadline=None)
def test_matching_statistics_return_longest_match_lengths(
    indexed_texts, query_texts, limit, query_offset
):
    query_texts = [text.replace("cc", "z") for text in query_texts]
    query = ByteUnits(pa.array(query_texts))
    corpus = "\0".join(indexed_texts)
    index = FMIndex(ByteUnits(pa.array(indexed_texts)).terminated()[0], limit)
    actual = index.matching_statistics(
        query.codes.astype(int) + 1,
        query.offsets,
        np.full(len(query_texts), query_offset),
    )
    assert actual.tolist() == [
        min(
            limit,
            sum(
                0 <= corpus.find(text[start:end]) < query_offset + start
                for end in range(start + 1, len(text) + 1)
            ),
        )
        for text in query_texts
        for start in range(len(text))
    ]


@given(short_texts, st.integers(1, 5))
@settings(deadline=None)
def test_maximal_repeats_are_left_and_right_maximal(texts, min_length):
    occurrences_by_substring = defaultdict(list)
    offset = 0
    for doc_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left = text[start - 1] if start else doc_index
                right = text[end] if end < len(text) else doc_index
                occurrences_by_substring[text[start:end]].append(
                    (offset + start, left, right)
                )
        offset += len(text)
    expected = [
        (len(substring), [occurrence[0] for occurrence in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (1, 2)
        )
    ]
    repeats = find_maximal_repeats(ByteUnits(pa.array(texts)), min_length)
    actual = [(length, sorted(positions.tolist())) for length, positions in repeats]
    assert sorted(actual) == sorted(expected)
