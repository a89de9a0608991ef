"""Build the suffix array of a shard by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from stillwell.llm.arrays import run_start_mask, doubling_steps, find_runs


class SuffixArray:
    """Suffix array of a 0-terminated text. `order` holds the suffix starts, sorted by their first `depth` symbols.

    Two suffixes have the same equivalence class in `classes` if and only if those symbols are equal.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._depth, self._levels = depth, []
        self.classes, order = text.astype(np.int32), None
        for step in doubling_steps(depth):
            self._levels.append(self.classes)
            pair_keys = self.classes * (np.int64(self.classes.max()) + 1)
            pair_keys[:-step] += self.classes[step:]
            self.classes = pair_keys.astype(np.int32)
            order = None
            if pair_keys.max() > np.iinfo(np.int32).max:
                order, sorted_keys = _sort_with_indices(pair_keys)
                self.classes[order] = (
                    np.cumsum(run_start_mask(sorted_keys), dtype=np.int32) - 1
                )
        self.order = (
            _sort_with_indices(self.classes.astype(np.int64))[0]
            if order is None
            else order
        )

    def common_prefixes(
        self, left_starts: np.ndarray, right_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at `limits`."""
        lcp = np.zeros(len(left_starts), np.int64)
        active = np.arange(len(left_starts))
        while len(active):
            offsets = lcp[active]
            active = active[
                _same_class(
                    self.classes,
                    left_starts[active] + offsets,
                    right_starts[active] + offsets,
                )
            ]
            lcp[active] += self._depth
            active = active[lcp[active] < limits[active]]
        for level, classes in reversed(list(enumerate(self._levels))):
            lcp += _same_class(classes, left_starts + lcp, right_starts + lcp) * (
                1 << level
            )
        return np.minimum(lcp, limits)

    def sort_fully(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the permutation that sorts the given suffixes by at least `lengths` symbols, `depth` per pass."""
        order = np.arange(len(starts))
        groups = np.zeros(len(starts), np.int64)
        tied, n_compared = np.arange(len(starts)), 0
        while len(tied):
            tied_order, keys = _sort_with_indices(
                groups[tied] << 31
                | self.classes.take(starts[order[tied]] + n_compared, mode="clip")
            )
            order[tied] = order[tied[tied_order]]
            run_starts, run_lengths = find_runs(keys)
            groups[tied] = np.repeat(tied[run_starts], run_lengths)
            n_compared += self._depth
            tied = tied[
                np.repeat(run_lengths > 1, run_lengths)
                & (lengths[order[tied]] > n_compared)
            ]
        return order


def _same_class(
    classes: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    return classes.take(left_starts, mode="clip") == classes.take(
        right_starts, mode="clip"
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the argsort and sorted values of non-negative keys. Much faster when key and index pack into 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits
