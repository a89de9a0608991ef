"""NumPy and Arrow helpers for use inside tasks. A ragged array is a pair of flat values and offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(
    mask: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values, splitting runs where `group_keys` change."""
    starts, lengths = find_runs(mask, *group_keys)
    return starts[mask[starts]], lengths[mask[starts]]


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in `value_set`, or -1 if it is absent."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash, using the constants of the SplitMix64 generator."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` 64-bit hashes, in about log2(width) passes."""
    for step in doubling_steps(width):
        combined = hashes[:-step] * 0xBF58476D1CE4E5B9
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as a binary column, which Spark transfers without per-element overhead."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. Nulls become empty rows."""
    column = to_contiguous_array(column.cast(pa.large_binary()).fill_null(b""))
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = to_contiguous_array(column).flatten().to_numpy()
    return values.reshape(len(column), len(values) // len(column))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[tuple[int, int]]:
    """Return the start and length of consecutive slices, each exceeding `target_bytes` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, counts = find_runs(lengths_to_offsets(lengths)[:-1] // target_bytes)
    return list(zip(starts.tolist(), counts.tolist()))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of `column`, to bound task memory usage."""
    for batch in batches:
        for start, length in slice_by_bytes(batch[column], target_bytes):
            yield batch.slice(start, length)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to `width` by repeatedly merging it with a shifted copy."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
