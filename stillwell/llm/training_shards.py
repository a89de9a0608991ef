"""Write and read binary shards of token sequences in shuffled training order."""

import json
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.llm.arrays import (
    rebatch_by_bytes,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    pack,
    concat_ranges,
    unpack,
)
from stillwell.llm.cluster import (
    Workspace,
    group_evenly,
    releasing_shuffles,
    distribute_package,
)
from stillwell.llm.tokens import Vocabulary, tokenize
from stillwell.sources import folders

MANIFEST_FILENAME = "manifest.json"
_SLOTS_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, ids binary"
_FEISTEL_ROUNDS = 6
_ROWS_PER_SECTION = 1024
_SECTIONS_PER_TASK = 4
# Section offsets are sent to every executor; this caps them at 8 MB.
_MAX_SECTIONS = 1 << 20
_TOKENS_PER_ROW = 4096
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """The manifest of a shard folder, with the metadata needed to locate any slot and identify its sequence."""

    n_tokens: int
    window: int
    sequences_per_shard: int
    dtype: str
    key: int
    pad_id: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.window)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.window * np.dtype(self.dtype).itemsize

    def slots_in(self, shard: int) -> range:
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.n_sequences),
        )

    def slots_of(self, sequence_ids: np.ndarray) -> np.ndarray:
        return permute(sequence_ids, self.n_sequences, self.key)

    def sequences_at(self, slots: np.ndarray) -> np.ndarray:
        return permute(slots, self.n_sequences, self.key, inverse=True)


def permute(
    indices: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of `range(size)` without a lookup table (Black and Rogaway, 2002).

    Uses a Feistel network over the next power of four. Out-of-range results are mapped back by cycle walking,
    which takes fewer than four passes on average.
    """
    half_bits = max(1, math.ceil((size - 1).bit_length() / 2))
    mask = (1 << half_bits) - 1
    subkeys = splitmix64(
        splitmix64(np.array([key % (1 << 64)], np.uint64))
        + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if len(values) and values.max() >= size:
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys[::-1] if inverse else subkeys:
            left, right = right, left ^ (splitmix64(right ^ subkey) & mask)
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.view(np.int64)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    key: int = 0,
    window: int = 1024,
    sequences_per_shard: int = 2048,
    vocabulary: Vocabulary | None = None,
    waves: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ShardLayout:
    """Tokenize all documents and write them to `folder` as shards in training order.

    Documents are terminated with the end id, concatenated in a deterministic, content-based order and split
    into sequences of `window` tokens; the last is padded with the end id. `permute` assigns each sequence a
    slot. Each shard stores a range of slots as raw little-endian ids, so slot s starts at byte
    `s % sequences_per_shard * stride` of shard `s // sequences_per_shard`. Shards are written in `waves`
    batches to limit how much shuffle data is on disk at once.

    Each shard is committed by renaming a temporary file, and the manifest is written last. Task retries are
    idempotent. Raises `FileExistsError` if the folder already contains a manifest.

    A null or empty text produces only the end id, and a long text can span multiple sequences. Rows with null
    or duplicate ids are all written. Other columns are ignored, and empty input produces only a manifest.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or Vocabulary()
    if min(window, sequences_per_shard, waves) < 1:
        raise ValueError(
            "the window, the size of a shard and the number of waves must be positive"
        )
    if folders.exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{folder} already holds training shards")
    folders.create(spark, folder)
    folder = folders.qualify_path(spark, folder)

    n_sections = min(math.ceil(docs.count() / _ROWS_PER_SECTION) or 1, _MAX_SECTIONS)
    doc_hash = F.xxhash64(id_column, text_column)
    texts = docs.select(
        doc_hash.alias("draw"), F.col(text_column).cast("string").alias("text")
    )
    with Workspace(spark) as workspace:
        token_stream = workspace.store(
            _build_token_stream(texts, vocabulary, n_sections)
        )
        section_sizes = np.zeros(n_sections, np.int64)
        section_totals = (
            token_stream.groupBy("section").agg(F.sum("size").alias("size")).toArrow()
        )
        section_sizes[section_totals["section"].to_numpy()] = section_totals[
            "size"
        ].to_numpy()
        n_tokens = int(section_sizes.sum())
        layout = ShardLayout(
            n_tokens,
            window,
            sequences_per_shard,
            vocabulary.dtype.str,
            key,
            vocabulary.end_id,
        )
        for start, stop in pairwise(
            sorted({layout.n_shards * wave // waves for wave in range(waves + 1)})
        ):
            _write_shard_batch(
                token_stream,
                lengths_to_offsets(section_sizes),
                layout,
                range(start, stop),
                folder,
            )
    folders.write_bytes(
        spark, f"{folder}/{MANIFEST_FILENAME}", json.dumps(asdict(layout)).encode()
    )
    return layout


def read_layout(folder: str) -> ShardLayout:
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{MANIFEST_FILENAME}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def iterate_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, resuming at `first_slot` without reading earlier slots."""
    layout = read_layout(folder)
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        yield from _read_shard(folder, layout, shard, first_slot)[1]


def read_training_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read one row per slot, starting at `first_slot`.

    The columns are `slot`, `shard`, `byte_offset`, `sequence_id`, `n_tokens` and the padded `ids`.
    """
    distribute_package(spark)
    folder = folders.qualify_path(spark, folder)
    layout = read_layout(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots, ids = _read_shard(folder, layout, shard, first_slot)
            sequence_ids = layout.sequences_at(slots)
            yield pa.record_batch(
                {
                    "slot": slots,
                    "shard": np.full(len(slots), shard),
                    "byte_offset": slots % layout.sequences_per_shard * layout.stride,
                    "sequence_id": sequence_ids,
                    "n_tokens": np.minimum(
                        layout.n_tokens - sequence_ids * layout.window, layout.window
                    ),
                    "ids": pack(ids.ravel(), np.arange(len(slots) + 1) * layout.window),
                }
            )

    shards = spark.range(first_slot // layout.sequences_per_shard, layout.n_shards)
    return shards.mapInArrow(read_shards, _SLOTS_SCHEMA)


def _build_token_stream(
    texts: DataFrame, vocabulary: Vocabulary, n_sections: int
) -> DataFrame:
    """Concatenate the token ids of each `section` and split them into rows of `size` tokens at offset `start`."""
    dtype = vocabulary.dtype

    def concat_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_section, position = None, 0
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            ids, offsets = unpack(batch["ids"], dtype)
            sections, first_rows = np.unique(
                batch["section"].to_numpy(), return_index=True
            )
            for section, tokens in zip(
                sections, np.split(ids, offsets[first_rows[1:]])
            ):
                current_section, position = section, (
                    position if section == current_section else 0
                )
                bounds = np.append(
                    np.arange(0, len(tokens), _TOKENS_PER_ROW), len(tokens)
                )
                columns = [
                    np.full(len(bounds) - 1, current_section),
                    position + bounds[:-1],
                    np.diff(bounds),
                    pack(tokens, bounds),
                ]
                yield pa.record_batch(
                    columns, names=["section", "start", "size", "ids"]
                )
                position += len(tokens)

    tokenized = tokenize(texts, vocabulary).withColumn(
        "section", F.pmod("draw", F.lit(n_sections))
    )
    partitioned = tokenized.repartition(
        math.ceil(n_sections / _SECTIONS_PER_TASK), "section"
    )
    sorted_df = partitioned.sortWithinPartitions("section", "draw", "ids")
    return sorted_df.select("section", "ids").mapInArrow(
        concat_sections, "section long, start long, size long, ids binary"
    )


def _write_shard_batch(
    token_stream: DataFrame,
    section_offsets: np.ndarray,
    layout: ShardLayout,
    shards: range,
    folder: str,
) -> None:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            fragments = _split_into_fragments(batch, section_offsets, layout)
            shard_ids = fragments["shard"].to_numpy()
            yield fragments.filter(
                (shards.start <= shard_ids) & (shard_ids < shards.stop)
            )

    by_shard = group_evenly(
        token_stream.mapInArrow(split_batches, "shard long, place long, ids binary"),
        "shard",
        len(shards),
    )
    with releasing_shuffles(token_stream.sparkSession):
        written = by_shard.applyInArrow(
            lambda fragments: _write_shard(folder, layout, fragments), "shard long"
        )
        n_written = written.agg(F.count("shard")).collect()[0][0]
    if n_written != len(shards):
        raise OSError(
            f"only {n_written} of the shards {shards.start} to {shards.stop - 1} were written"
        )


def _split_into_fragments(
    batch: pa.RecordBatch, section_offsets: np.ndarray, layout: ShardLayout
) -> pa.RecordBatch:
    """Split token stream rows at sequence boundaries and assign each fragment a `shard` and token offset (`place`)."""
    ids, offsets = unpack(batch["ids"], layout.dtype)
    row_starts = (
        section_offsets[batch["section"].to_numpy()] + batch["start"].to_numpy()
    )
    first_sequence_ids = row_starts // layout.window
    fragment_counts = (
        (row_starts + np.diff(offsets) - 1) // layout.window - first_sequence_ids + 1
    )
    source_rows = row_indices(fragment_counts)
    sequence_ids = concat_ranges(first_sequence_ids, fragment_counts)
    positions = np.maximum(sequence_ids * layout.window, row_starts[source_rows])
    shards, rows_in_shard = np.divmod(
        layout.slots_of(sequence_ids), layout.sequences_per_shard
    )
    return pa.record_batch(
        {
            "shard": shards,
            "place": rows_in_shard * layout.window + positions % layout.window,
            "ids": pack(
                ids,
                np.append(
                    offsets[source_rows] + positions - row_starts[source_rows], len(ids)
                ),
            ),
        }
    )


def _write_shard(folder: str, layout: ShardLayout, fragments: pa.Table) -> pa.Table:
    shard = fragments["shard"][0].as_py()
    ids, offsets = unpack(fragments["ids"], layout.dtype)
    buffer = np.full(
        len(layout.slots_in(shard)) * layout.window, layout.pad_id, layout.dtype
    )
    for start, fragment in zip(
        fragments["place"].to_pylist(), np.split(ids, offsets[1:-1])
    ):
        buffer[start : start + len(fragment)] = fragment
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(buffer)
    filesystem.move(temp_path, _shard_path(path, shard))
    return pa.table({"shard": [shard]})


def _read_shard(
    folder: str, layout: ShardLayout, shard: int, first_slot: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_slots = layout.slots_in(shard)
    slots = np.arange(max(shard_slots.start, first_slot), shard_slots.stop)
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(_shard_path(path, shard)) as file:
        buffer = file.read_at(
            len(slots) * layout.stride, (len(shard_slots) - len(slots)) * layout.stride
        )
    return slots, np.frombuffer(buffer, layout.dtype).reshape(len(slots), layout.window)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if urlparse(folder).scheme:
        return fs.FileSystem.from_uri(
            quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
        )
    return fs.LocalFileSystem(), os.path.abspath(folder)
