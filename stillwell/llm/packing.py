"""Pack documents into fixed-length training sequences using deficit round-robin (Shreedhar and Varghese, 1995)."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.llm.arrays import (
    to_matrix,
    rebatch_by_bytes,
    lengths_to_offsets,
    row_indices,
    pack,
    concat_ranges,
    find_runs,
    unpack,
)
from stillwell.llm.cluster import Workspace, store
from stillwell.llm.queues import (
    compute_section_offsets,
    with_queue_offsets,
    with_sections,
)
from stillwell.llm.tokens import Vocabulary, tokenize
from stillwell.operators.joins import hint_shuffle_join

_PIECES_SCHEMA = (
    "doc_id long, source string, doc_place long, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)
_BATCH_BYTES = 2 << 20
# Number of sources (or subgroups) interleaved in each group of the shared queue.
_GROUP_SIZE = 4


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Schedule that interleaves queues of `totals` tokens into a single stream.

    In each cycle a queue adds its quantum to its deficit, emits the integer part as tokens, and carries over
    the remainder. After c cycles it has emitted floor(c * quantum) tokens, capped at its total. This closed form
    lets any task compute the deficits for any cycle, so they carry across partitions as well as windows.
    """

    totals: np.ndarray
    quanta: np.ndarray

    def turns(
        self, queue_ids: np.ndarray, queue_offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents at turn boundaries. Return each segment's document index, queue offset and length."""
        return _split_ranges(
            queue_offsets, sizes, np.maximum(self.quanta[queue_ids], 1)
        )

    def positions(self, queue_ids: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Map token offsets within queues to positions in the interleaved stream."""
        return _interleaved_positions(
            queue_ids,
            queue_offsets,
            self.quanta[queue_ids],
            zip(self.totals, self.quanta),
        )


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    vocabulary: Vocabulary | None = None,
    windows_per_cycle: int = 1,
    max_queues: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Split documents into pieces that fill sequences of `window` tokens. Only the last sequence can be shorter.

    Every window mixes the sources in proportion to their `weights`, to within a few tokens, and the error does
    not accumulate. When a source is exhausted, its share is redistributed to the others. By default, sources
    are weighted by token count, so they all run out together. If there are more than `max_queues` sources, the
    smallest share one queue through nested round-robins that also preserve their proportions. Increasing
    `windows_per_cycle` gives longer pieces, with the proportions met over that many windows. Documents are
    queued in a seeded order that is independent of the input partitioning.

    Returns one row per piece: `doc_id`, `source`, `doc_place` (the document's token offset in its queue),
    `doc_tokens`, `start` and `length` within the document, `sequence_id`, `offset` within the sequence, and the
    token `ids` as little-endian unsigned 32-bit integers.

    A null or empty text yields only the end token, and a long text spans as many sequences as needed. A null
    source is treated as a regular source. Rows with a null or duplicate id are all packed and have distinct
    `doc_place` values. Other columns are ignored, and empty input gives an empty result.
    """
    if min(window, windows_per_cycle, max_queues, *(weights or {}).values()) <= 0:
        raise ValueError(
            "the window, the cycle, the number of queues and all weights must be positive"
        )
    vocabulary = vocabulary or Vocabulary()
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("draw"),
        F.col(text_column).cast("string").alias("text"),
    )
    tokenized = store(tokenize(texts, vocabulary))
    queue_id, schedule, n_shared_sources = _build_schedule(
        tokenized, weights, window * windows_per_cycle, max_queues
    )
    # Compute offsets per source, even for sources that share a queue.
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sectioned = with_sections(
        tokenized.withColumn("queue", source_key), tokenized.count()
    )
    section_offsets = compute_section_offsets(sectioned)
    route_columns = []
    if n_shared_sources > 1:
        routes = _routes(
            sectioned.filter(queue_id == len(schedule.totals) - 1), n_shared_sources
        )
        section_offsets = section_offsets.join(
            hint_shuffle_join(routes), "queue", "left"
        )
        route_columns = ["member", "route"]
    queued = with_queue_offsets(
        sectioned, section_offsets, "doc_id", "source"
    ).withColumn("queue", queue_id)
    dtype = vocabulary.dtype

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            yield _pieces(batch, schedule, window, dtype)

    return queued.select(
        "doc_id", "source", "queue", "place", "size", "ids", *route_columns
    ).mapInArrow(split_documents, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate `pack_documents` pieces into sequences: `sequence_id`, `n_tokens`, and `ids` padded to `window`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded_ids.alias("ids")
    )


def _build_schedule(
    tokenized: DataFrame,
    weights: Mapping[str | None, float] | None,
    cycle_tokens: int,
    max_queues: int,
) -> tuple[Column, DeficitRoundRobin, int]:
    """Return the queue id column, the schedule, and the number of sources that share the last queue."""
    source_totals = tokenized.groupBy("source").agg(F.sum("size").alias("total"))
    max_dedicated_queues = max_queues - 1 if weights is None else len(weights) + 1
    totals = dict(
        source_totals.orderBy(F.desc("total"), "source")
        .limit(max_dedicated_queues)
        .collect()
    )
    if weights is not None and (unweighted := totals.keys() - weights.keys()):
        raise ValueError(
            f"these sources have no weight: {sorted(map(str, unweighted))}"
        )
    n_tokens, n_sources = source_totals.agg(F.sum("total"), F.count("*")).first()
    n_shared_tokens = (n_tokens or 0) - sum(totals.values())
    queue_sizes = np.array([*totals.values(), n_shared_tokens])
    queue_weights = (
        queue_sizes
        if weights is None
        else np.array([*(weights[source] for source in totals), 0])
    )
    queue_id_cases = (
        F.when(F.col("source").eqNullSafe(F.lit(source)), queue_id)
        for queue_id, source in enumerate(totals)
    )
    schedule = DeficitRoundRobin(
        queue_sizes, queue_weights / (queue_weights.sum() or 1) * cycle_tokens
    )
    return (
        F.coalesce(*queue_id_cases, F.lit(len(totals))),
        schedule,
        n_sources - len(totals),
    )


def _routes(docs: DataFrame, n_sources: int) -> DataFrame:
    """Build a tree of nested source groups and return each source's path to the root.

    Returns one row per source: its `queue`, its index as `member`, and as `route` the token totals of the
    `_GROUP_SIZE` members of each enclosing group, innermost first. A task needs nothing else to compute the
    positions of the source's tokens.
    """
    sources = (
        docs.groupBy("queue")
        .agg(F.sum("size").alias("total"))
        .withColumnRenamed("queue", "name")
    )
    source_queue = sources.withColumns(
        {"queue": F.lit(0), "size": F.lit(1), "draw": F.xxhash64("name")}
    )
    group_id = F.expr(f"member DIV {_GROUP_SIZE}").alias("group")
    slot_totals = (
        F.when(F.col("member") % _GROUP_SIZE == slot, F.col("total")).otherwise(0)
        for slot in range(_GROUP_SIZE)
    )
    member_totals = F.array(*map(F.sum, slot_totals))
    with Workspace(docs.sparkSession) as workspace:
        source_queue = workspace.store(with_sections(source_queue, n_sources))
        indexed_sources = with_queue_offsets(
            source_queue, compute_section_offsets(source_queue), "name"
        )
        members = sources = workspace.store(
            indexed_sources.selectExpr("name AS queue", "place AS member", "total")
        )
        levels = []
        while _GROUP_SIZE ** len(levels) < n_sources:
            groups = members.groupBy(group_id).agg(
                member_totals.alias("route"), F.sum("total").alias("total")
            )
            members = workspace.store(groups.withColumnRenamed("group", "member"))
            levels.append(members)
        routes = levels.pop()
        for level in (*reversed(levels), sources.withColumn("route", F.array())):
            parent_routes = hint_shuffle_join(
                routes.selectExpr("member AS group", "route AS outer_route")
            )
            joined = level.select("*", group_id).join(parent_routes, "group")
            routes = joined.withColumn("route", F.concat("route", "outer_route"))
        return store(routes.select("queue", "member", "route"))


def _locate_queue_segments(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin
) -> tuple[np.ndarray, ...]:
    """Return the document index, queue offset and length of each contiguous document segment in its queue."""
    unsplit_segments = (
        np.arange(len(docs)),
        docs["place"].to_numpy(),
        docs["size"].to_numpy(),
    )
    in_shared_queue = docs["queue"].to_numpy() == len(schedule.totals) - 1
    if "route" not in docs.schema.names or not in_shared_queue.any():
        return unsplit_segments
    doc_idx, *shared_segments = _route_through_groups(
        docs.filter(in_shared_queue), schedule.quanta[-1] / schedule.totals[-1]
    )
    shared_segments = np.flatnonzero(in_shared_queue)[doc_idx], *shared_segments
    segments = [
        np.concatenate((unsplit[~in_shared_queue], shared))
        for unsplit, shared in zip(unsplit_segments, shared_segments)
    ]
    order = np.argsort(segments[0], kind="stable")
    return tuple(column[order] for column in segments)


def _route_through_groups(docs: pa.RecordBatch, rate: float) -> tuple[np.ndarray, ...]:
    """Interleave documents at each level of their routes. Every member emits `rate` of its total per cycle."""
    members, queue_offsets, lengths = (
        docs[name].to_numpy() for name in ("member", "place", "size")
    )
    doc_idx = np.arange(len(docs))
    for totals in to_matrix(docs["route"]).T.reshape(-1, _GROUP_SIZE, len(docs)):
        members, slots = np.divmod(members, _GROUP_SIZE)
        quanta = np.choose(slots, totals) * rate
        segment_idx, queue_offsets, lengths = _split_ranges(
            queue_offsets, lengths, np.maximum(quanta[doc_idx], 1)
        )
        doc_idx = doc_idx[segment_idx]
        group_queues = ((total[doc_idx], total[doc_idx] * rate) for total in totals)
        queue_offsets = _interleaved_positions(
            slots[doc_idx], queue_offsets, quanta[doc_idx], group_queues
        )
    return doc_idx, queue_offsets, lengths


def _pieces(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin, window: int, dtype: np.dtype
) -> pa.RecordBatch:
    queue_ids, queue_offsets, sizes = (
        docs[name].to_numpy() for name in ("queue", "place", "size")
    )
    doc_idx, *segments = _locate_queue_segments(docs, schedule)
    segment_idx, turn_offsets, lengths = schedule.turns(queue_ids[doc_idx], *segments)
    doc_idx = doc_idx[segment_idx]
    positions = schedule.positions(queue_ids[doc_idx], turn_offsets)
    # Merge turns of the same document that are adjacent in the stream into a single run.
    run_starts, _ = find_runs(doc_idx, positions - lengths_to_offsets(lengths)[:-1])
    run_idx, positions, lengths = _split_ranges(
        positions[run_starts],
        np.add.reduceat(lengths, run_starts),
        np.full(len(run_starts), window),
    )
    doc_idx = doc_idx[run_starts][run_idx]

    token_ids, doc_offsets = unpack(docs["ids"], dtype)
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "doc_place": queue_offsets[doc_idx],
            "doc_tokens": sizes[doc_idx],
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": lengths,
            "sequence_id": positions // window,
            "offset": positions % window,
            "ids": pack(token_ids.astype("<u4"), piece_offsets),
        }
    )


def _interleaved_positions(
    queue_ids: np.ndarray,
    queue_offsets: np.ndarray,
    quanta: np.ndarray,
    all_queues: Iterable[tuple],
) -> np.ndarray:
    """Map offsets in queues with these `quanta` to stream positions, given the (total, quantum) of `all_queues`."""
    cycles = _interval_index(queue_offsets, quanta)
    positions = queue_offsets.copy()
    for other_id, (total, quantum) in enumerate(all_queues):
        positions += np.minimum(
            _boundary_position(cycles + (other_id < queue_ids), quantum), total
        ) * (other_id != queue_ids)
    return positions


def _split_ranges(
    starts: np.ndarray, sizes: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split ranges at their step boundaries. Return each segment's range index, start and length."""
    first_interval = _interval_index(starts, steps)
    counts = _interval_index(starts + sizes - 1, steps) - first_interval + 1
    range_idx = row_indices(counts)
    interval_idx = concat_ranges(first_interval, counts)
    segment_starts = np.maximum(
        _boundary_position(interval_idx, steps[range_idx]), starts[range_idx]
    )
    segment_ends = np.minimum(
        _boundary_position(interval_idx + 1, steps[range_idx]),
        (starts + sizes)[range_idx],
    )
    return range_idx, segment_starts, segment_ends - segment_starts


def _boundary_position(index: np.ndarray, step: np.ndarray | float) -> np.ndarray:
    return (index * step).astype(np.int64)


def _interval_index(position: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Return the index of the last boundary at or before `position`, correcting off-by-one rounding errors."""
    index = np.ceil((position + 1) / step).astype(np.int64) - 1
    index += _boundary_position(index + 1, step) <= position
    return index - (_boundary_position(index, step) > position)
