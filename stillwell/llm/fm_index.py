"""A per-shard FM-index (Ferragina and Manzini, 2000), with search vectorized across many texts."""

import numpy as np

from stillwell.llm.arrays import lengths_to_offsets, row_indices, concat_ranges
from stillwell.llm.suffixes import SuffixArray

# Texts are split into lanes of this many symbols, so that one long text doesn't stall the batch.
_LANE_LENGTH = 96


class WaveletTree:
    """An integer sequence stored as one bit vector per level, in the pointerless layout of Claude and Navarro (2012).

    Each 64-bit word packs 32 bits of a level in its low half and the count of preceding ones in its high half.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit_index in reversed(range(int(values.max()).bit_length())):
            is_one = (values >> bit_index & 1).astype(bool)
            bits = np.packbits(
                np.pad(is_one, (0, 32 - len(values) % 32)), bitorder="little"
            ).view("<u4")
            ones_before = lengths_to_offsets(np.bitwise_count(bits))
            self._levels.append(
                (
                    bit_index,
                    ones_before[:-1] << 32 | bits,
                    len(values) - ones_before[-1],
                )
            )
            values = np.concatenate((values.compress(~is_one), values.compress(is_one)))

    def descend(self, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each value's leaf offset plus its rank, the number of occurrences before the given row."""
        for bit_index, words, n_zeros in self._levels:
            ones = _rank1(words, rows)
            rows = np.where(values & 1 << bit_index, n_zeros + ones, rows - ones)
        return rows

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty row range, from `bounds[0]` to `bounds[1]` (exclusive)."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for _, words, n_zeros in self._levels:
            ones = _rank1(words, bounds)
            zeros = bounds - ones
            only_ones = zeros[0] == zeros[1]
            bounds = np.where(only_ones, n_zeros + ones, zeros)
            min_values += min_values + only_ones
        return min_values


class FMIndex:
    """An index over 0-terminated texts of positive symbols, supporting matches of up to `limit` symbols.

    The text itself is not stored. One wavelet tree holds its Burrows-Wheeler transform, and another holds the
    suffix array, which is used to find the first occurrence of a match.
    """

    def __init__(self, text: np.ndarray, limit: int) -> None:
        suffix_array = SuffixArray(text, _LANE_LENGTH + limit)
        order = suffix_array.order
        lcp = np.pad(
            suffix_array.common_prefixes(
                order[:-1], order[1:], np.full(len(text) - 1, _LANE_LENGTH + limit)
            ),
            1,
        )
        counts = np.bincount(text)
        self._limit, self._size = limit, len(text)
        self._transform = WaveletTree(text[order - 1])
        self._positions = WaveletTree(order.astype(np.int32))
        self._leaf_to_row = lengths_to_offsets(counts)[:-1] - self._transform.descend(
            np.arange(len(counts)), 0 * counts
        )
        self._lcp = lcp.astype(np.min_scalar_type(_LANE_LENGTH + limit))
        self._intervals = np.stack(
            (_previous_smaller(lcp), len(text) - _previous_smaller(lcp[::-1])[::-1])
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, index_offsets: np.ndarray
    ) -> np.ndarray:
        """Return, for each position in the texts, the length of the longest match that starts earlier in the index.

        `index_offsets` gives each text's start position in the index; a text that isn't indexed is placed at the end.
        Texts are scanned backwards. When a match can't be extended to the left, it is truncated on the right to
        the parent LCP interval and retried (Ohlebusch, Gog and Kügel, 2010).
        """
        index_positions = concat_ranges(index_offsets, np.diff(offsets))
        n_lanes = -(-np.diff(offsets) // _LANE_LENGTH)
        text_idx = row_indices(n_lanes)
        lane_starts = offsets[text_idx] + _LANE_LENGTH * concat_ranges(0, n_lanes)
        cursors = (
            np.minimum(
                lane_starts + _LANE_LENGTH + self._limit - 1, offsets[text_idx + 1]
            )
            - 1
        )
        match_lengths = np.zeros_like(cursors)
        bounds = np.stack((match_lengths, match_lengths + self._size))
        statistics = np.zeros(len(symbols), np.int64)
        while len(cursors):
            extended = self._prepend(symbols[cursors], bounds)
            found = (extended[0] < extended[1]) & (
                self._positions.minimum(extended) < index_positions[cursors]
            )
            should_advance = found | (match_lengths == 0)
            boundary = np.where(self._lcp[bounds[0]] >= self._lcp[bounds[1]], *bounds)
            bounds = np.where(found, extended, self._intervals[:, boundary])
            match_lengths = np.where(found, match_lengths + 1, self._lcp[boundary])
            found_in_lane = found & (cursors < lane_starts + _LANE_LENGTH)
            statistics[cursors[found_in_lane]] = match_lengths[found_in_lane]
            cursors = cursors - should_advance
            active = np.flatnonzero(cursors >= lane_starts)
            cursors = cursors[active]
            lane_starts = lane_starts[active]
            match_lengths = match_lengths[active]
            bounds = bounds.take(active, axis=1)
        return np.minimum(statistics, self._limit)

    def _prepend(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run one step of backward search. A symbol outside the index's alphabet yields an empty range."""
        rows = self._transform.descend(symbols, bounds) + self._leaf_to_row.take(
            symbols, mode="clip"
        )
        return rows * (symbols < len(self._leaf_to_row))


def _rank1(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    word = words.take(rows >> 5)
    return (word >> 32) + np.bitwise_count(word & (1 << (rows & 31)) - 1)


def _previous_smaller(lcp: np.ndarray) -> np.ndarray:
    """Return the index of each entry's previous smaller value, or 0 if there is none, using pointer jumping."""
    previous = np.where(lcp > 0, np.arange(len(lcp)) - 1, 0).astype(np.int32)
    active = np.flatnonzero(lcp)
    while len(active := active[lcp[previous[active]] >= lcp[active]]):
        previous[active] = previous[previous[active]]
    return previous
