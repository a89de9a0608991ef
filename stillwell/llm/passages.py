"""Shard a corpus so that duplicate passages are colocated in the same small text index.

A *window* is a fixed number of consecutive units (words or bytes). Searching every document in every
shard would take quadratic time, so each window is routed to a single shard based on its content:

1. The *anchor* of a window is a substring selected by hash, a mod-minimizer (Groot Koerkamp and
   Pibiri, 2024). Identical windows have identical anchors, and adjacent windows usually share one.
2. Each block of documents emits its distinct anchors. Windows whose anchor occurs only once are pruned. Every
   other anchor is assigned a *home*, a routing key derived from one document segment that contains it, so that
   a duplicated passage has the same home throughout.
3. Consecutive windows with the same home are shuffled to its shard as one *piece* of text. The shard's index
   compares the actual text to find windows that occur earlier. Hashes are only used for routing, so
   collisions do not affect the result.
4. Pieces with a skewed anchor are salted across many shards. Windows with no earlier copy in their shard are
   reshuffled individually by their own hash and compared with those from other shards in a later search round.

No task holds more than a few blocks of text, plus the longest document. Larger corpora have more anchors that
recur by chance, so steps 3 and 4 can process the homes in multiple passes, freeing disk space after each one.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stillwell.llm import arrays
from stillwell.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    pack,
    concat_ranges,
    find_runs,
    find_true_runs,
    unpack,
)
from stillwell.llm.cluster import Workspace, group_evenly, distribute_package, store
from stillwell.llm.units import TextUnits
from stillwell.operators.rows import union_all

_ANCHOR_STATS_SCHEMA = (
    "bucket long, block long, anchors binary, stretches binary, weights binary"
)
_ROUTES_SCHEMA = "block long, turn long, anchors binary, homes binary, salt_bits binary"
# Rows with text are pieces still to be searched; rows with null text are confirmed duplicate spans.
_PIECES_SCHEMA = (
    "key long, doc_id long, start long, length long, text binary, salted boolean"
)
_BLOCKS_PER_BUCKET = 6
# Number of hashes per chunk, sized to fit in the CPU cache.
_STEP = 1 << 15


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. None of them affects which windows are found.

    `block_bytes` is the text size of a block of documents, and there are as many shards as blocks. `stretch` is
    the segment length, the maximum number of units that share a home. An anchor found in more than `crowd`
    segments is salted, and each later search round merges up to `fan_in` salts.

    An anchor covers about `folds / (folds + 1)` of its window. Longer anchors recur less often by chance, but
    there are more of them. A corpus with more than `blocks_at_once` blocks is searched in `passes` passes.
    """

    block_bytes: int
    stretch: int
    crowd: int = 256
    fan_in: int = 4096
    folds: int = 1
    passes: int = 1
    blocks_at_once: int = 32


@dataclass(frozen=True)
class SearchSpec:
    """Parameters and matching function for a duplicate passage search.

    `match(pieces, doc_ids, window)` receives a shard's pieces in corpus order. It returns a match length for
    every unit, such that the spans of at least `window` units cover exactly the windows that count as repeated.
    """

    units: type[TextUnits]
    window: int
    match: Callable[[TextUnits, np.ndarray, int], np.ndarray]
    sharding: ShardingConfig

    def __post_init__(self) -> None:
        if self.window < 2 or self.sharding.fan_in < 2:
            raise ValueError("the window and the fan-in must be at least 2")


class ShardedCorpus:
    """Documents partitioned for a `SearchSpec`. With a single pass, the text is shuffled into blocks only once."""

    def __init__(
        self, docs: DataFrame, spec: SearchSpec, id_column: str, text_column: str
    ) -> None:
        distribute_package(docs.sparkSession)
        texts = docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(text_column).cast("binary").alias("text"),
        ).filter(F.isnotnull("doc_id"))
        total_bytes = (
            texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 1
        )
        self._search = spec
        self._texts = texts
        self._n_blocks = math.ceil(total_bytes / spec.sharding.block_bytes)
        self._n_buckets = math.ceil(self._n_blocks / _BLOCKS_PER_BUCKET)

    def searches(self) -> list[GroupedData]:
        """Return the shards of the initial search round, followed by those of each salt-merging round."""
        return self._searches(self._routes(n_passes=1))

    def without_repeats(self) -> DataFrame:
        """Remove duplicate passages from each document.

        Returns `doc_id`, its `size` in units, `n_removed`, the removed `spans` and the `kept` bytes.
        """
        spec = self._search
        spans = self._all_spans()
        schema = "doc_id long, size long, n_removed long, spans array<struct<start: long, length: long>>, kept binary"
        blocks = self._by_block(self._texts).cogroup(self._by_block(spans))
        return blocks.applyInArrow(
            lambda docs, block_spans: _remove_spans(spec, docs, block_spans), schema
        )

    def _all_spans(self) -> DataFrame:
        """Find all duplicate spans. Identical windows share a home and thus a pass, so only spans are retained."""
        sharding = self._search.sharding
        n_passes = sharding.passes if self._n_blocks > sharding.blocks_at_once else 1
        if n_passes == 1:
            return self._spans_along(self._routes(n_passes))
        with Workspace(self._texts.sparkSession) as workspace:
            routes = workspace.store(self._routes(n_passes))
            return union_all(
                store(self._spans_along(routes.filter(F.col("turn") == pass_idx)))
                for pass_idx in range(n_passes)
            )

    def _spans_along(self, routes: DataFrame) -> DataFrame:
        return self._searched(self._searches(routes)[-1], salts=0).select(
            "doc_id", "start", "length"
        )

    def _searches(self, routes: DataFrame) -> list[GroupedData]:
        rounds = [self._by_shard(self._pieces(routes))]
        salts = max(self._n_blocks, 2)
        while salts > 1:
            salts = math.ceil(salts / self._search.sharding.fan_in)
            rounds.append(self._by_shard(self._searched(rounds[-1], salts)))
        return rounds

    def _routes(self, n_passes: int) -> DataFrame:
        spec, n_buckets = self._search, self._n_buckets
        anchor_stats = self._by_block(self._texts).applyInArrow(
            lambda docs: _collect_anchor_stats(spec, n_buckets, docs),
            _ANCHOR_STATS_SCHEMA,
        )
        buckets = group_evenly(anchor_stats, "bucket", self._n_blocks)
        return buckets.applyInArrow(
            lambda bucket_stats: _route_anchors(spec, n_passes, bucket_stats),
            _ROUTES_SCHEMA,
        )

    def _pieces(self, routes: DataFrame) -> DataFrame:
        spec, n_buckets = self._search, self._n_buckets
        blocks = self._by_block(self._texts).cogroup(
            group_evenly(routes, "block", self._n_blocks)
        )
        return blocks.applyInArrow(
            lambda docs, block_routes: _split_into_pieces(
                spec, n_buckets, docs, block_routes
            ),
            _PIECES_SCHEMA,
        )

    def _searched(self, shards: GroupedData, salts: int) -> DataFrame:
        spec = self._search
        return shards.applyInArrow(
            lambda shard: pa.concat_tables(_search_shard(spec, salts, shard)),
            _PIECES_SCHEMA,
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self._n_blocks))
        return group_evenly(df.withColumn("block", block_id), "block", self._n_blocks)

    def _by_shard(self, pieces: DataFrame) -> GroupedData:
        return group_evenly(
            pieces.withColumn("shard", F.pmod("key", F.lit(self._n_blocks))),
            "shard",
            self._n_blocks,
        )


def get_sorted_pieces(shard: pa.Table) -> pa.Table:
    """Return a shard's pieces (rows with non-null `text`), sorted by `doc_id` and `start`."""
    return shard.filter(shard["text"].is_valid()).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share the same anchor occurrence."""

    first: np.ndarray
    n_windows: np.ndarray
    document: np.ndarray
    stretch: np.ndarray
    anchor: np.ndarray


def _decode_block(spec: SearchSpec, block: pa.Table) -> tuple[np.ndarray, TextUnits]:
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    block = block.filter(run_start_mask(block["doc_id"].to_numpy()))
    return block["doc_id"].to_numpy(), spec.units(block["text"])


def _window_start_mask(units: TextUnits, window: int) -> np.ndarray:
    tail_lengths = np.minimum(units.lengths, window - 1)
    is_window_start = np.ones(units.offsets[-1], bool)
    is_window_start[concat_ranges(units.offsets[1:] - tail_lengths, tail_lengths)] = (
        False
    )
    return is_window_start


def _anchor_windows(
    spec: SearchSpec, n_buckets: int, doc_ids: np.ndarray, units: TextUnits
) -> _AnchorRuns:
    """Compute each window's anchor. A 64-bit anchor id holds the bucket in its upper half and 32 more hash bits.

    The anchor starts at the offset of the window's minimum-hash n-gram, modulo the number of possible starts.
    """
    window, folds = spec.window, spec.sharding.folds
    ngram_size = max(window // (folds + 1), 1)
    n_starts = max((window - ngram_size + 1) // folds, 1)
    anchor_offsets = np.arange(window) % n_starts
    last_ngram_offset = window - n_starts + 1 - ngram_size
    is_window_start = _window_start_mask(units, window)
    chunks = []
    for start in range(0, max(len(is_window_start), 1), _STEP):
        ngrams = ngram_hashes(
            units.hashes(slice(start, start + _STEP + window - 1)), ngram_size
        )
        minimizers = arrays.sliding_minimum(
            ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64),
            window - ngram_size + 1,
        )
        anchor_starts = np.arange(len(minimizers))
        anchor_starts += anchor_offsets.take(
            (minimizers & 0xFFFFFFFF).view(np.int64) - anchor_starts
        )
        run_starts, n_windows = find_true_runs(
            is_window_start[start : start + len(minimizers)], anchor_starts
        )
        anchor_starts = anchor_starts[run_starts]
        hashes = splitmix64(ngrams[anchor_starts + last_ngram_offset])
        for offset in range(0, last_ngram_offset, ngram_size):
            hashes = splitmix64(hashes + ngrams[anchor_starts + offset])
        chunks.append((start + run_starts, n_windows, hashes))
    run_starts, n_windows, hashes = map(np.concatenate, zip(*chunks))
    doc_idx = np.searchsorted(units.offsets, run_starts, "right") - 1
    segment_hashes = splitmix64(
        splitmix64(doc_ids)[doc_idx].view(np.int64)
        + (run_starts - units.offsets[doc_idx]) // spec.sharding.stretch
    )
    return _AnchorRuns(
        run_starts,
        n_windows,
        doc_idx,
        segment_hashes,
        (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF,
    )


def _collect_anchor_stats(
    spec: SearchSpec, n_buckets: int, block: pa.Table
) -> pa.Table:
    """Return a block's distinct anchors by bucket, weighted by segment count (at least 2 if the anchor repeats)."""
    runs = _anchor_windows(spec, n_buckets, *_decode_block(spec, block))
    order = np.argsort(runs.anchor, kind="stable")
    anchors = runs.anchor[order]
    segment_hashes = runs.stretch[order]
    first_idx, counts = find_runs(anchors)
    weights = np.maximum(
        np.add.reduceat(run_start_mask(anchors, segment_hashes), first_idx),
        np.minimum(counts, 2),
    )
    buckets = (anchors[first_idx] >> 32).view(np.int64)
    starts, lengths = find_runs(buckets)
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "bucket": buckets[starts],
            "block": np.full(len(starts), block["block"][0].as_py()),
            "anchors": pack(anchors[first_idx].astype(np.uint32), offsets),
            "stretches": pack(segment_hashes[first_idx].astype(np.uint16), offsets),
            "weights": pack(np.minimum(weights, 0xFFFF).astype(np.uint16), offsets),
        }
    )


def _route_anchors(spec: SearchSpec, n_passes: int, anchor_stats: pa.Table) -> pa.Table:
    """Assign each repeated anchor a home and a salt count (a power of two). Return one row per block and pass."""
    anchors, offsets = unpack(anchor_stats["anchors"], np.uint32)
    block_ids = np.repeat(anchor_stats["block"].to_numpy(), np.diff(offsets))
    order = np.argsort(anchors.astype(np.int64) << 32 | block_ids)
    first_idx, counts = find_runs(anchors[order])
    weights = np.add.reduceat(
        unpack(anchor_stats["weights"], np.uint16)[0][order], first_idx, dtype=np.int64
    )
    first_idx = first_idx[weights > 1]
    counts = counts[weights > 1]
    weights = weights[weights > 1]
    home_keys = splitmix64(
        block_ids[order[first_idx]] << 16
        | unpack(anchor_stats["stretches"], np.uint16)[0][order[first_idx]]
    )
    salt_bits = np.ceil(np.log2(np.maximum(weights / spec.sharding.crowd, 1))).astype(
        np.uint8
    )

    pass_idx = (home_keys % n_passes).view(np.int64)
    entry_idx = order[concat_ranges(first_idx, counts)]
    anchor_idx = row_indices(counts)
    group_keys = block_ids[entry_idx] * n_passes + pass_idx[anchor_idx]
    group_order = np.argsort(group_keys)
    entry_idx = entry_idx[group_order]
    anchor_idx = anchor_idx[group_order]
    starts, lengths = find_runs(group_keys[group_order])
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "block": block_ids[entry_idx[starts]],
            "turn": pass_idx[anchor_idx[starts]],
            "anchors": pack(
                anchors[entry_idx].astype(np.uint64)
                | anchor_stats["bucket"][0].as_py() << 32,
                offsets,
            ),
            "homes": pack(home_keys[anchor_idx], offsets),
            "salt_bits": pack(salt_bits[anchor_idx], offsets),
        }
    )


def _split_into_pieces(
    spec: SearchSpec, n_buckets: int, block: pa.Table, routes: pa.Table
) -> pa.Table:
    doc_ids, units = _decode_block(spec, block)
    runs = _anchor_windows(spec, n_buckets, doc_ids, units)
    route_idx = arrays.index_in(runs.anchor, unpack(routes["anchors"], np.uint64)[0])
    runs, route_idx = (
        _AnchorRuns(*(column[route_idx >= 0] for column in runs)),
        route_idx[route_idx >= 0],
    )
    salts = np.uint64(1) << unpack(routes["salt_bits"], np.uint8)[0][route_idx]
    keys = splitmix64(
        unpack(routes["homes"], np.uint64)[0][route_idx] + runs.stretch % salts
    )

    windows_skipped = runs.first - lengths_to_offsets(runs.n_windows)[:-1]
    first_run_idx, _ = find_runs(keys, salts > 1, runs.stretch, windows_skipped)
    lengths = np.add.reduceat(runs.n_windows, first_run_idx) + spec.window - 1
    starts = runs.first[first_run_idx]
    doc_idx = runs.document[first_run_idx]
    texts = units.join(concat_ranges(starts, lengths), lengths_to_offsets(lengths))
    return _build_piece_table(
        keys[first_run_idx],
        doc_ids[doc_idx],
        starts - units.offsets[doc_idx],
        lengths,
        texts,
        salts[first_run_idx] > 1,
    )


def _search_shard(spec: SearchSpec, salts: int, shard: pa.Table) -> Iterator[pa.Table]:
    """Yield known and new duplicate spans and, if `salts` is nonzero, unmatched salted windows for the next round."""
    known_spans = shard.filter(shard["text"].is_null())
    yield _build_span_table(
        *(known_spans[name].to_numpy() for name in ("doc_id", "start", "length"))
    )
    if not salts:
        # The final round holds single windows, and duplicates share a key, so unique keys can be dropped.
        _, key_idx, key_counts = np.unique(
            shard["key"].to_numpy(), return_inverse=True, return_counts=True
        )
        shard = shard.filter(key_counts[key_idx] > 1)
    pieces = get_sorted_pieces(shard)
    if not len(pieces):
        return
    window = spec.window
    doc_ids = pieces["doc_id"].to_numpy()
    lengths = pieces["length"].to_numpy()
    unit_to_piece = row_indices(lengths)
    offset_shift = pieces["start"].to_numpy() - lengths_to_offsets(lengths)[:-1]

    is_repeated = _find_repeated_windows(spec, pieces)
    starts, n_windows = find_true_runs(is_repeated)
    yield _build_span_table(
        doc_ids[unit_to_piece[starts]],
        starts + offset_shift[unit_to_piece[starts]],
        n_windows + window - 1,
    )

    if salts:
        units = spec.units(pieces["text"])
        unmatched_starts = np.flatnonzero(
            pieces["salted"].to_numpy()[unit_to_piece]
            & _window_start_mask(units, window)
            & ~is_repeated
        )
        hashes = ngram_hashes(units.hashes(), window)
        for starts in np.split(
            unmatched_starts, range(_STEP, len(unmatched_starts), _STEP)
        ):
            piece_idx = unit_to_piece[starts]
            sizes = np.full(len(starts), window)
            keys = splitmix64(hashes[starts] + splitmix64(doc_ids[piece_idx]) % salts)
            texts = units.join(concat_ranges(starts, sizes), lengths_to_offsets(sizes))
            yield _build_piece_table(
                keys,
                doc_ids[piece_idx],
                starts + offset_shift[piece_idx],
                sizes,
                texts,
                np.full(len(starts), salts > 1),
            )


def _find_repeated_windows(spec: SearchSpec, pieces: pa.Table) -> np.ndarray:
    """Return a mask of the units that start a repeated window.

    Identical pieces are deduplicated before matching: only the first occurrence, one more from the same
    document and one from a later document are indexed.
    """
    doc_ids = pieces["doc_id"].to_numpy()
    texts = arrays.to_contiguous_array(pieces["text"])
    first_idx = arrays.index_in(texts, texts)
    dedup_keys = (
        3 * first_idx
        + (first_idx != np.arange(len(texts)))
        + (doc_ids != doc_ids[first_idx])
    )
    representative_idx = arrays.index_in(dedup_keys, dedup_keys)
    unique_idx, inverse_idx = np.unique(representative_idx, return_inverse=True)

    units = spec.units(texts.take(unique_idx))
    match_lengths = spec.match(units, doc_ids[unique_idx], spec.window)
    positions = np.arange(len(match_lengths))
    is_repeated = (
        np.maximum.accumulate(positions + match_lengths - spec.window) >= positions
    )
    return is_repeated[
        concat_ranges(units.offsets[inverse_idx], units.lengths[inverse_idx])
    ]


def _remove_spans(spec: SearchSpec, block: pa.Table, spans: pa.Table) -> pa.Table:
    doc_ids, units = _decode_block(spec, block)
    spans = spans.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_idx = np.searchsorted(doc_ids, spans["doc_id"].to_numpy())
    starts = units.offsets[doc_idx] + spans["start"].to_numpy()
    running_max_end = np.maximum.accumulate(starts + spans["length"].to_numpy())
    first_idx = np.flatnonzero(
        run_start_mask(doc_idx) | (starts > np.roll(running_max_end, 1))
    )
    doc_idx, starts, lengths = (
        doc_idx[first_idx],
        starts[first_idx],
        np.maximum.reduceat(running_max_end, first_idx) - starts[first_idx],
    )

    gap_starts = np.append(0, starts + lengths)
    kept_idx = concat_ranges(
        gap_starts, np.append(starts, units.offsets[-1]) - gap_starts
    )
    kept_offsets = np.searchsorted(kept_idx, units.offsets)
    merged_spans = pa.StructArray.from_arrays(
        [starts - units.offsets[doc_idx], lengths], ["start", "length"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": units.lengths,
            "n_removed": units.lengths - np.diff(kept_offsets),
            "spans": arrays.to_list_array(
                merged_spans, np.searchsorted(doc_idx, np.arange(len(doc_ids) + 1))
            ),
            "kept": units.join(kept_idx, kept_offsets),
        }
    )


def _build_span_table(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    keys = splitmix64(splitmix64(doc_ids).view(np.int64) + starts)
    return _build_piece_table(
        keys,
        doc_ids,
        starts,
        lengths,
        pa.nulls(len(keys), pa.binary()),
        np.zeros(len(keys), bool),
    )


def _build_piece_table(keys: np.ndarray, *columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        [keys.view(np.int64), *columns],
        names=["key", "doc_id", "start", "length", "text", "salted"],
    )
