"""Tests for sequence packing and training shards against the reference tokenizer and a round-robin simulation."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stillwell.llm import queries
from stillwell.llm.arrays import row_indices, concat_ranges
from stillwell.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from stillwell.llm.tokens import Vocabulary, default_vocabulary
from stillwell.llm.training_shards import (
    iterate_sequences,
    permute,
    read_layout,
    read_training_shards,
    write_training_shards,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    prose,
    sorted_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　aZ1.'é漢😀\x00",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
tokenizer = cache(Tokenizer.from_file)


def ids_of(text, path=None):
    return [
        *tokenizer(path or default_vocabulary())
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


def assert_windows_filled(pieces, window):
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert (
        all(token_counts[i] == window for i in range(len(token_counts) - 1))
        and token_counts[len(token_counts) - 1] <= window
    )


def mixture_errors(stream, window):
    """Return the maximum per-window and cumulative deviation of any source from its share, in tokens."""
    totals = np.bincount(stream)
    windows = stream[: len(stream) // window * window].reshape(-1, window)
    errors = (
        np.array([np.bincount(sources, minlength=len(totals)) for sources in windows])
        - totals / len(stream) * window
    )
    return np.array([np.abs(errors).max(), np.abs(errors.cumsum(axis=0)).max()])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_fast_paths_match_reference_tokenizer(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, offsets = Vocabulary(path).encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        ids_of(t, path) for t in texts
    ]


def test_fast_paths_match_reference_on_common_characters_and_concatenated_tokens():
    rng = random.Random(0)
    reference_tokenizer = tokenizer(default_vocabulary())
    texts = [
        " {0} a{0}\n{0}1 {0}. '{0}{0}s".format(chr(code_point))
        for code_point in range(0x600)
    ]
    texts += [
        " "
        + reference_tokenizer.decode([token, *rng.choices(range(3000), k=2)]).replace(
            " ", ""
        )
        for token in range(50_256)
    ]
    assert Vocabulary().encode(pa.array(texts))[0].tolist() == list(
        chain(*map(ids_of, texts))
    )


@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 80)), min_size=1, max_size=5)
)
@settings(deadline=None)
def test_positions_match_simulated_deficit_round_robin(queues):
    totals, quanta_in_eighths = map(np.array, zip(*queues))
    stream = []
    emitted = [0] * len(queues)
    deficits = [0] * len(queues)
    while len(stream) < totals.sum():
        for queue, total in enumerate(totals):
            deficits[queue] += quanta_in_eighths[queue]
            while deficits[queue] >= 8 and emitted[queue] < total:
                stream.append((queue, emitted[queue]))
                emitted[queue] += 1
                deficits[queue] -= 8
    positions = DeficitRoundRobin(totals, quanta_in_eighths / 8).positions(
        *map(np.array, zip(*stream))
    )
    assert positions.tolist() == list(range(len(stream)))


@pytest.mark.parametrize("options", [{}, {"max_queues": 2, "windows_per_cycle": 4}])
def test_every_token_is_packed_exactly_once(spark, options):
    texts = [*make_edge_case_texts(), "twice", "twice", "no id"]
    ids = [*range(len(texts) - 3), -1, -1, None]
    packed_df = pack_documents(
        with_clashing_columns(make_documents_df(spark, texts, ids=ids)), 100, **options
    )
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    assert_windows_filled(pieces, 100)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        doc_tokens = tokens_by_doc[
            piece.doc_id, piece.doc_tokens, piece.source, piece.doc_place
        ]
        assert piece.start == len(doc_tokens)
        doc_tokens += np.frombuffer(piece.ids, "<u4").tolist()
    expected = Counter(
        (doc_id, len(ids_of(text)), *ids_of(text)) for doc_id, text in zip(ids, texts)
    )
    assert (
        Counter((*key[:2], *doc_tokens) for key, doc_tokens in tokens_by_doc.items())
        == expected
    )

    stream = b"".join(
        piece.ids
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    )
    padding = (7).to_bytes(4, "little") * (-len(stream) // 4 % 100)
    assert (
        b"".join(
            row.ids
            for row in sorted(assemble_sequences(packed_df, 100, pad_id=7).collect())
        )
        == stream + padding
    )


def test_windows_match_source_weights_regardless_of_partitioning(spark):
    weights = {"web": 0.55, "books": 0.4431, None: 0.0069}
    docs = make_documents_df(
        spark, [prose(seed, 10 + seed % 50) for seed in range(600)]
    )
    packed_df = pack_documents(docs, 64, weights)
    pieces = packed_df.collect()
    window_counts = defaultdict(Counter)
    cumulative_counts = Counter()
    assert_windows_filled(pieces, 64)
    for piece in pieces:
        window_counts[piece.sequence_id][piece.source] += piece.length
    first_exhausted_window = min(
        max(i for i in window_counts if window_counts[i][source]) for source in weights
    )
    assert first_exhausted_window > 400
    for i in range(first_exhausted_window):
        cumulative_counts += window_counts[i]
        for source, weight in weights.items():
            assert (
                abs(window_counts[i][source] - 64 * weight) < 3
                and abs(cumulative_counts[source] - 64 * weight * (i + 1)) < 3
            )
    assert sorted_rows(pack_documents(docs.repartition(7), 64, weights)) == sorted_rows(
        packed_df
    )


@pytest.mark.parametrize(
    ("n_sources", "options"),
    [(300, {}), (23, {"max_queues": 3}), (16, {"max_queues": 1})],
)
def test_shared_queues_preserve_source_proportions(spark, n_sources, options):
    sources = [None, "", *(f"site{i}" for i in range(n_sources - 2))]
    texts = [prose(seed, 10 + seed % 47 + seed % n_sources % 90) for seed in range(600)]
    docs = make_documents_df(spark, texts, sources)
    packed_df = pack_documents(docs, 1024, **options)
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    assert_windows_filled(pieces, 1024)
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == dict(enumerate(map(ids_of, texts)))

    stream = np.repeat(
        [sources.index(piece.source) for piece in pieces],
        [piece.length for piece in pieces],
    )
    totals = np.sort(np.bincount(stream))[::-1]
    positions = DeficitRoundRobin(totals, totals / totals.sum() * 1024).positions(
        row_indices(totals), concat_ranges(0, totals)
    )
    dedicated_queue_stream = row_indices(totals)[np.argsort(positions)]
    assert (
        mixture_errors(stream, 1024) <= mixture_errors(dedicated_queue_stream, 1024)
    ).all()
    assert sorted_rows(pack_documents(docs.repartition(7), 1024, **options)) == sorted(
        map(tuple, pieces), key=repr
    )


def test_missing_source_weight_raises(spark):
    with pytest.raises(ValueError, match="books"):
        pack_documents(make_documents_df(spark, ["a", "b"]), weights={"web": 1})


def test_packing_job_checksums_each_piece(spark, small_tables):
    texts = (
        queries.read_corpus_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    pieces = queries.pack_sequences(spark, small_tables).collect()
    assert_windows_filled(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    assert all(
        piece.ids_crc32
        == zlib.crc32(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


@given(st.integers(1, 3000), st.integers())
@settings(deadline=None)
def test_permutation_is_bijective_and_invertible(size, key):
    slots = permute(np.arange(size), size, key)
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, key, inverse=True).tolist() == list(range(size))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(50_000)
    slots = permute(indices, len(indices), 1)
    for other in (indices, np.roll(slots, 1), permute(indices, len(indices), 2)):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.02
    assert (
        permute(permute(indices, 10**15, 1), 10**15, 1, inverse=True) == indices
    ).all()


def test_shards_round_trip_all_documents_and_resume_from_any_slot(spark, tmp_path):
    texts = [
        *make_edge_case_texts(),
        *(prose(seed, 5) for seed in range(5000)),
        "twice",
        "twice",
        "no id",
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, ids=[*range(len(texts) - 3), -1, -1, None])
    )
    output_dir = tmp_path / "first 100%"
    rerun_dir = tmp_path / "again"
    options = {"key": 5, "window": 50, "sequences_per_shard": 300}
    layout = write_training_shards(docs, str(output_dir), **options)
    shard_bytes = [path.read_bytes() for path in sorted(output_dir.glob("*.bin"))]
    assert layout == read_layout(str(output_dir)) and {
        len(content) for content in shard_bytes[:-1]
    } == {300 * 50 * 2}

    tokens_by_slot = np.frombuffer(b"".join(shard_bytes), "<u2").reshape(-1, 50)
    stream = tokens_by_slot[layout.slots_of(np.arange(len(tokens_by_slot)))].ravel()[
        : layout.n_tokens
    ]
    written_docs = np.split(stream, np.flatnonzero(stream == 0)[:-1] + 1)
    assert sorted(document.tolist() for document in written_docs) == sorted(
        map(ids_of, texts)
    )

    for slot in (
        0,
        300,
        random.Random(0).randrange(len(tokens_by_slot)),
        len(tokens_by_slot),
    ):
        assert (
            list(chain(*iterate_sequences(str(output_dir), slot)))
            == tokens_by_slot[slot:].ravel().tolist()
        )
    resumed_rows = sorted(read_training_shards(spark, str(output_dir), 777).collect())
    assert [row.slot for row in resumed_rows] == list(range(777, len(tokens_by_slot)))
    assert all(
        row.ids == shard_bytes[row.shard][row.byte_offset :][: layout.stride]
        for row in resumed_rows
    )

    write_training_shards(docs.repartition(7), str(rerun_dir), waves=1, **options)
    assert [
        path.read_bytes() for path in sorted(rerun_dir.glob("*.bin"))
    ] == shard_bytes
    with pytest.raises(FileExistsError):
        write_training_shards(docs, str(output_dir))


def test_handles_empty_input(spark, tmp_path):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
    assert (
        write_training_shards(make_documents_df(spark, []), str(tmp_path)).n_shards == 0
    )
    assert (
        read_training_shards(spark, str(tmp_path)).collect()
        == list(iterate_sequences(str(tmp_path)))
        == []
    )
