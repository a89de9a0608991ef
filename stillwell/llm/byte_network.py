"""A byte-level convolutional network in NumPy, based on Kim (2014) and Zhang, Zhao and LeCun (2015).

Each text is split into overlapping chunks. Learned filters are convolved over each chunk's bytes and max-pooled,
and a hidden layer maps the result to chunk features. The output probability uses both the mean and the maximum
of these features across chunks, so it reflects the text's overall content as well as its worst part.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from stillwell.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    slice_by_bytes,
    concat_ranges,
    unpack,
)

CHUNK, OVERLAP, FILTER_WIDTH = 128, 8, 4
N_FILTERS, N_FEATURES = 32, 16
# Pads texts that are shorter than one chunk.
_PADDING_SYMBOL = 256
# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 32
_BATCH_BYTES = 1 << 20


class Chunks(NamedTuple):
    """Chunked texts: one row of `CHUNK` symbols per chunk, and the number of chunks per text."""

    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Chunk each text, aligning the last chunk with its end. Empty or null text yields one chunk of padding."""
        text_bytes, offsets = unpack(texts, np.uint8)
        lengths = np.diff(offsets)
        last_start = np.maximum(lengths - CHUNK, 0)
        counts = -(-last_start // (CHUNK - OVERLAP)) + 1
        text_idx = row_indices(counts)
        starts = offsets[text_idx] + np.minimum(
            concat_ranges(0, counts) * (CHUNK - OVERLAP), last_start[text_idx]
        )
        symbols = np.lib.stride_tricks.sliding_window_view(
            np.pad(text_bytes, (0, CHUNK)), CHUNK
        )[starts]
        return cls(
            np.where(
                np.arange(CHUNK) < lengths[text_idx, None],
                symbols,
                np.int16(_PADDING_SYMBOL),
            ),
            counts,
        )


class ByteNetwork(NamedTuple):
    """Model weights, about 130 kB. `filters[offset, byte]` holds each filter's weight for a byte at that offset."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize a network that predicts a probability of 0.5 for every text."""
        weights = (
            rng.normal(0, 0.1, (FILTER_WIDTH, _PADDING_SYMBOL + 1, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_FEATURES)),
            np.zeros(N_FEATURES),
            np.zeros(2 * N_FEATURES),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        result = np.empty(len(texts))
        for start, count in slice_by_bytes(texts, _BATCH_BYTES):
            chunks = Chunks.of(texts.slice(start, count))
            pooled = np.concatenate(
                [
                    self._responses(batch).max(axis=0)
                    for batch in _split_into_batches(chunks.symbols)
                ]
            )
            result[start : start + count] = self._probability(
                _pool_chunks(self._features(pooled), chunks.counts)
            )
        return result

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        max_positions = np.concatenate(
            [
                self._responses(batch).argmax(axis=0)
                for batch in _split_into_batches(chunks.symbols)
            ]
        )
        kernel_offsets = np.arange(FILTER_WIDTH)[:, None, None]
        filter_idx = np.arange(N_FILTERS)
        window_symbols = chunks.symbols[
            np.arange(len(max_positions))[:, None], max_positions + kernel_offsets
        ]
        pooled = self.filters[kernel_offsets, window_symbols, filter_idx].sum(axis=0)
        features = self._features(pooled)
        text_features = _pool_chunks(features, chunks.counts)
        grad_logits = (self._probability(text_features) - labels) / len(labels)

        text_idx = row_indices(chunks.counts)
        is_max = features == text_features[text_idx, N_FEATURES:]
        max_pool_weights = (
            is_max
            / np.add.reduceat(is_max, lengths_to_offsets(chunks.counts)[:-1])[text_idx]
        )
        feature_weights = (
            self.output[:N_FEATURES] / chunks.counts[text_idx, None]
            + self.output[N_FEATURES:] * max_pool_weights
        )
        grad_preact = grad_logits[text_idx, None] * feature_weights * (1 - features**2)
        grad_filters = np.zeros_like(self.filters)
        np.add.at(
            grad_filters,
            (kernel_offsets, window_symbols, filter_idx),
            (grad_preact @ self.hidden.T).astype(grad_filters.dtype),
        )
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_preact,
            grad_preact.sum(0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Convolve the filters over a batch of chunks, returning activations of shape (position, chunk, filter)."""
        symbols_by_position = symbols.T.astype(np.intp, order="C")
        n_positions = CHUNK - FILTER_WIDTH + 1
        activations = self.filters[0].take(symbols_by_position[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += self.filters[offset].take(
                symbols_by_position[offset : offset + n_positions], axis=0
            )
        return activations

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)

    def _probability(self, text_features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((text_features @ self.output + self.output_bias) / 2)) / 2


def train(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int = 600,
    batch_size: int = 24,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on whole texts with binary labels, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    batches = np.resize(
        rng.permutation(len(labels)), (steps if len(labels) else 0, batch_size)
    )
    for step, batch_idx in enumerate(batches, 1):
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        gradients = network.gradients(
            Chunks.of(texts.take(batch_idx)), labels[batch_idx]
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _split_into_batches(symbols: np.ndarray) -> list[np.ndarray]:
    return np.split(symbols, range(_CHUNKS_PER_BATCH, len(symbols), _CHUNKS_PER_BATCH))


def _pool_chunks(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(counts)[:-1]
    return np.hstack(
        (
            np.add.reduceat(features, starts) / counts[:, None],
            np.maximum.reduceat(features, starts),
        )
    )
