"""Find maximal repeats with an enhanced suffix array per shard (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stillwell.llm.arrays import run_start_mask, row_indices, concat_ranges, find_runs
from stillwell.llm.passages import (
    SearchSpec,
    ShardedCorpus,
    ShardingConfig,
    get_sorted_pieces,
)
from stillwell.llm.suffixes import SuffixArray
from stillwell.llm.units import ByteUnits, TextUnits

# Half a byte window spans only a few words, so chance matches are common in a large corpus.
BYTE_SHARDING = ShardingConfig(block_bytes=2 << 20, stretch=1920, folds=3, passes=2)
_OCCURRENCES_SCHEMA = "repeat_id string, length long, doc_id long, start long"
_ROWS_PER_BATCH = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    sharding: ShardingConfig = BYTE_SHARDING,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    For each maximal repeat, the occurrences in its first document are kept and all others are removed. Matches
    never cross document boundaries and are always computed against the original input.

    Returns one row per document with `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (start and
    length) and the `kept` bytes. `kept` is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped. Rows
    with the same id are deduplicated, keeping the minimum text. Other columns are ignored, and empty input
    produces an empty result.
    """
    corpus = ShardedCorpus(
        docs,
        SearchSpec(ByteUnits, min_bytes, _match_earlier_documents, sharding),
        id_column,
        text_column,
    )
    return corpus.without_repeats().withColumnRenamed("size", "n_bytes")


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    sharding: ShardingConfig = BYTE_SHARDING,
) -> DataFrame:
    """Return one row per occurrence of each repeat found by `remove_repeated_bytes`, with the same input handling.

    The columns are `repeat_id` (a hash of the repeated bytes), their `length`, and the occurrence's `doc_id` and
    `start`. Repeats are maximal only within a shard: one that is longer than `sharding.stretch`, or only partly
    shared with other documents, may be reported as several overlapping groups. For periodic text with a short
    period, the number of occurrences grows quadratically with `sharding.stretch`.
    """
    corpus = ShardedCorpus(
        docs,
        SearchSpec(ByteUnits, min_bytes, _match_earlier_documents, sharding),
        id_column,
        text_column,
    )

    def find_shard_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = get_sorted_pieces(pa.Table.from_batches(batches))
        if len(pieces):
            yield from _find_occurrences(pieces, min_bytes)

    occurrence_dfs = (
        shards.applyInArrow(find_shard_occurrences, _OCCURRENCES_SCHEMA)
        for shards in corpus.searches()
    )
    return reduce(DataFrame.unionByName, occurrence_dfs).distinct()


def find_maximal_repeats(
    texts: TextUnits, min_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the length and all positions of each repeat that cannot be extended to the left or right.

    Suffixes with a common prefix form an LCP interval of the suffix array, and these intervals form a tree,
    which is traversed bottom-up in a single stack-based scan. Every interval is a right-maximal repeat, and
    it is reported if it is also left-diverse, i.e. its suffixes are not all preceded by the same symbol.
    """
    text, text_offsets = texts.terminated()
    suffix_array = SuffixArray(text, min_length)
    starts = _left_diverse_mask(text, suffix_array)
    text_index = np.searchsorted(text_offsets, starts, "right") - 1
    suffix_lengths = text_offsets[text_index] + texts.lengths[text_index] - starts
    order = suffix_array.sort_fully(starts, suffix_lengths + 1)
    starts, suffix_lengths, positions = (
        starts[order],
        suffix_lengths[order],
        (starts - text_index)[order],
    )

    # lcp[i] is the longest common prefix length of rows i - 1 and i, or 0 if it is below min_length.
    lcp = np.pad(
        suffix_array.common_prefixes(starts[:-1], starts[1:], suffix_lengths[1:]), 1
    )
    lcp[lcp < min_length] = 0
    n_differences = _count_left_differences(text, starts)

    stack = [(0, 0)]
    boundary_rows = np.flatnonzero(run_start_mask(lcp))
    for row, prefix_length in zip(boundary_rows.tolist(), lcp[boundary_rows].tolist()):
        interval_start = row - 1
        while stack[-1][0] > prefix_length:
            length, interval_start = stack.pop()
            if n_differences[row - 1] > n_differences[interval_start]:
                yield length, positions[interval_start:row]
        if stack[-1][0] < prefix_length:
            stack.append((prefix_length, interval_start))


def _left_diverse_mask(text: np.ndarray, suffix_array: SuffixArray) -> np.ndarray:
    """Return suffix starts in left-diverse subtrees. Other subtrees have no maximal repeat and need no more sorting."""
    run_starts, run_lengths = find_runs(suffix_array.classes[suffix_array.order])
    n_differences = _count_left_differences(text, suffix_array.order)
    is_diverse = n_differences[run_starts + run_lengths - 1] > n_differences[run_starts]
    return suffix_array.order[
        concat_ranges(run_starts[is_diverse], run_lengths[is_diverse])
    ]


def _count_left_differences(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a running count of changes in the symbol preceding each suffix. The start of a text always counts."""
    preceding = text[starts - 1]
    return np.cumsum(run_start_mask(preceding) | (preceding == 0), dtype=np.int32)


def _match_earlier_documents(
    pieces: TextUnits, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    doc_id_by_position = np.repeat(doc_ids, pieces.lengths)
    match_lengths = np.zeros(len(doc_id_by_position), np.int64)
    # Parent intervals are yielded last and are shorter, so iterate in reverse to keep the longest repeat per position.
    for length, positions in reversed(list(find_maximal_repeats(pieces, min_bytes))):
        repeat_doc_ids = doc_id_by_position[positions]
        match_lengths[positions[repeat_doc_ids > repeat_doc_ids.min()]] = length
    return match_lengths


def _find_occurrences(pieces: pa.Table, min_bytes: int) -> Iterator[pa.RecordBatch]:
    units = ByteUnits(pieces["text"])
    doc_id_by_position = np.repeat(pieces["doc_id"].to_numpy(), units.lengths)
    offset_deltas = np.repeat(
        pieces["start"].to_numpy() - units.offsets[:-1], units.lengths
    )
    groups = list(find_maximal_repeats(units, min_bytes))
    group_sizes = np.array([len(positions) for _, positions in groups], np.int64)
    batch_bounds = [
        *np.flatnonzero(run_start_mask(np.cumsum(group_sizes) // _ROWS_PER_BATCH)),
        len(groups),
    ]
    for batch in map(slice, batch_bounds, batch_bounds[1:]):
        lengths, group_positions = zip(*groups[batch])
        digests = [
            xxhash.xxh3_128_hexdigest(units.codes[starts[0] : starts[0] + length])
            for length, starts in groups[batch]
        ]
        group_indices, positions = row_indices(group_sizes[batch]), np.concatenate(
            group_positions
        )
        yield pa.record_batch(
            {
                "repeat_id": pa.array(digests).take(group_indices),
                "length": np.array(lengths)[group_indices],
                "doc_id": doc_id_by_position[positions],
                "start": positions + offset_deltas[positions],
            }
        )
