"""Represent a text column as a flat sequence of units (bytes or words). Null texts are treated as empty."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stillwell.llm.arrays import (
    to_list_array,
    to_contiguous_array,
    splitmix64,
    lengths_to_offsets,
    pack,
    unpack,
)

_BYTE_HASHES = splitmix64(np.arange(256))


class TextUnits:
    """Base class for integer-encoded texts. `codes` has one code per unit; text i starts at `offsets[i]`.

    Two units have the same code if and only if they are equal.
    """

    codes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, positions: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the units at `positions`. Unlike codes, hashes are stable across tasks."""
        raise NotImplementedError

    def join(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build a binary array of new texts from a ragged array of unit positions."""
        raise NotImplementedError

    def terminated(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes incremented by one with a 0 terminator after each text, and each text's start offset."""
        terminated_codes = np.insert(
            self.codes.astype(np.int32) + 1, self.offsets[1:], 0
        )
        return terminated_codes, lengths_to_offsets(self.lengths + 1)[:-1]


class ByteUnits(TextUnits):
    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.codes, self.offsets = unpack(texts, np.uint8)

    def hashes(self, positions: slice | np.ndarray = slice(None)) -> np.ndarray:
        return _BYTE_HASHES.take(self.codes[positions])

    def join(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pack(self.codes[positions], offsets)


class WordUnits(TextUnits):
    """Word-level units, split on ASCII whitespace and rejoined with a single space."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        fields = pc.ascii_split_whitespace(
            to_contiguous_array(texts)
            .cast(pa.binary())
            .fill_null(b"")
            .view(pa.string())
        )
        is_word = pc.binary_length(fields.values).to_numpy() > 0
        self._words = fields.values.view(pa.binary()).filter(is_word)
        self.offsets = lengths_to_offsets(is_word)[fields.offsets.to_numpy()]

    @cached_property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    def hashes(self, positions: slice | np.ndarray = slice(None)) -> np.ndarray:
        return self._vocabulary_hashes.take(self.codes[positions])

    def join(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(to_list_array(self._words.take(positions), offsets), b" ")

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self._words.dictionary_encode()

    @cached_property
    def _vocabulary_hashes(self) -> np.ndarray:
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
