"""Tokenize text into token ids using a `tokenizers` vocabulary file."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stillwell.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    pack,
    slice_by_bytes,
    unpack,
)
from stillwell.llm.cluster import distribute_package

_BATCH_BYTES = 8 << 20
_BYTES_PER_CALL = 1 << 16
# For text without consecutive whitespace, byte-level BPE only merges within matches of this pattern.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)
# Byte-level BPE vocabularies map printable bytes to themselves and the rest, in order, to code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE}
_CHAR_TO_BYTE |= {
    chr(code): byte
    for code, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
}
# A separator, then visible Latin, Greek or Cyrillic characters, whose categories are stable in recent Unicode versions.
_SIMPLE_WORD_PATTERN = r"\A[ \n][!-~\x{A1}-\x{4FF}]+\z"
# `tiktoken` can take quadratic time in the word length.
_MAX_SIMPLE_WORD_BYTES = 256


def default_vocabulary() -> str:
    """Return the path of the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a vocabulary file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file and its end-of-document token id. `path` must be readable from every node."""

    path: str = field(default_factory=default_vocabulary)
    end_id: int = 0

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype(
            "<u2"
            if max(_read_max_token_id(self.path), self.end_id) < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text, append `end_id` and return (ids, offsets). No other special tokens are added."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(
            ids.astype(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def tokenize(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with `ids` (token ids packed as `vocabulary.dtype`) and `size` (the token count)."""
    distribute_package(df.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"])
            with_ids = batch.drop_columns("text").append_column(
                "ids", pack(ids, offsets)
            )
            yield with_ids.append_column("size", pa.array(np.diff(offsets)))
        # Python workers are reused, so release this memory for the executor's later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        encode_batches,
        StructType(list(df.drop("text").schema))
        .add("ids", "binary")
        .add("size", "long"),
    )


class _Encoder:
    """A tokenizer wrapper with two optimizations for plain byte-level BPE. Neither changes the token ids.

    Byte-level BPE never merges a visible character with the following space, so texts are split there and each
    distinct word is encoded once. Simple words are encoded with `tiktoken`, which applies the same merges
    several times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        ranks = _extract_merge_ranks(json.loads(self._tokenizer.to_str()))
        self._merger = ranks and tiktoken.Encoding(
            path, pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(_read_max_token_id(path) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts, np.uint8)
        if not self._merger:
            return unpack(self._encode_each(pack(data, text_offsets)), np.uint32)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
            data[:-1] > ord(" ")
        )
        # Don't split after characters with UTF-8 lead byte C2 or E1-E3, which may be whitespace themselves.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = pack(data, boundaries).dictionary_encode()
        ids, word_offsets = unpack(
            self._encode_words(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(
            words.view(pa.string()), _SIMPLE_WORD_PATTERN
        )
        is_simple = pc.and_(
            is_simple, pc.less(pc.binary_length(words), _MAX_SIMPLE_WORD_BYTES)
        )
        for token in self._added:
            is_simple = pc.and_not(is_simple, pc.match_substring(words, token))
        # Simple words can be concatenated in any order without affecting each other's token ids.
        data, offsets = unpack(words.filter(is_simple), np.uint8)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        simple_ids = pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        fallback_ids = self._encode_each(words.filter(pc.invert(is_simple)))
        return pa.concat_arrays([fallback_ids, simple_ids]).take(
            pc.subtract(pc.rank(is_simple), 1)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start, count in slice_by_bytes(texts, _BYTES_PER_CALL):
            decoded = [
                text.decode(errors="replace")
                for text in texts.slice(start, count).to_pylist()
            ]
            encoding = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=count
            )
            encoded.append(
                pack(
                    np.array(encoding.ids, np.uint32), lengths_to_offsets(token_counts)
                )
            )
        return pa.concat_arrays(encoded)


def _extract_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order; otherwise return an empty dict."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return {}
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if not vocab.keys() >= _CHAR_TO_BYTE.keys() or any(
        vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)
    ):
        return {}
    return {
        bytes(map(_CHAR_TO_BYTE.get, token)): vocab[token]
        for token in (*_CHAR_TO_BYTE, *merged_tokens)
    }


@lru_cache
def _read_max_token_id(path: str) -> int:
    """Read the largest token id directly from the file, so the driver never has to load a tokenizer."""
    config = json.loads(Path(path).read_bytes())
    vocab = config["model"]["vocab"]
    max_vocab_id = max(vocab.values()) if isinstance(vocab, dict) else len(vocab) - 1
    return max([max_vocab_id, *(token["id"] for token in config["added_tokens"])])


@lru_cache(maxsize=2)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
