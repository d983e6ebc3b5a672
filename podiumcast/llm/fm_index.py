"""An FM-index over integer symbols with vectorized pattern search."""

import numpy as np

from podiumcast.llm.bit_vectors import RankedBits


class WaveletTree:
    """An integer sequence stored as one rank-indexed bit vector per bit, most significant first.

    The tree uses the pointerless wavelet matrix layout: it is stored level by level, with all 0-branch nodes
    before all 1-branch nodes. Position ranges are arrays with two rows: starts and exclusive ends.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        permutation = np.arange(len(values), dtype=np.int32)
        values = values.astype(np.int32)
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & (1 << bit) != 0
            zero_indices = np.flatnonzero(~is_set)
            self._levels.append((bit, RankedBits.of(is_set), len(zero_indices)))
            permutation[: len(zero_indices)], permutation[len(zero_indices) :] = (
                zero_indices,
                np.flatnonzero(is_set),
            )
            values = values.take(permutation)
        # After the last level, equal values are contiguous.
        self._leaf_starts = np.zeros(int(values.max(initial=0)) + 1, np.int64)
        run_starts = np.flatnonzero(np.diff(values, prepend=-1))
        self._leaf_starts[values[run_starts]] = run_starts

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before its positions. Every value must be in the sequence."""
        for bit, bit_vector, num_zeros in self._levels:
            ranks = bit_vector.rank(positions)
            positions = np.where(
                values & (1 << bit), num_zeros + ranks, positions - ranks
            )
        return positions - self._leaf_starts.take(values)

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. Ranges must be non-empty."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for bit, bit_vector, num_zeros in self._levels:
            ranks = bit_vector.rank(ranges)
            all_ones = ranks[1] - ranks[0] == ranges[1] - ranges[0]
            ranges = np.where(all_ones, num_zeros + ranks, ranges - ranks)
            min_values += all_ones << bit
        return min_values


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation start offsets sorted by at least their first ``depth`` symbols, using prefix doubling."""
    keys, sorted_depth = symbols.astype(np.int64), 1
    while sorted_depth < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + np.roll(keys, -sorted_depth)
        sorted_depth *= 2
    return np.argsort(keys)


class FMIndex:
    """Stores a text's Burrows-Wheeler transform and the owner id of each suffix as two wavelet trees.

    Neither the text nor its suffix array is kept: each position takes about 1.5 times the combined bit
    width of a symbol and an owner id. Patterns may have up to ``depth`` symbols.
    """

    def __init__(self, symbols: np.ndarray, owner_ids: np.ndarray, depth: int):
        suffix_array = _sort_suffixes(symbols, depth)
        counts = np.bincount(symbols)
        self.depth, self._length = depth, len(symbols)
        self._smaller = np.cumsum(counts) - counts
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._owners = WaveletTree(owner_ids[suffix_array])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match in ``query`` ending at each of ``ends`` (exclusive), using backward search.

        A match must occur in the indexed text at least ``occurrences`` times and is capped at ``depth``
        symbols. Returns the length and suffix array range of each match.
        """
        lengths = np.zeros(len(ends), np.int64)
        ranges = np.repeat([[0], [self._length]], len(ends), axis=1)
        active = np.arange(len(ends))
        for length in range(1, self.depth + 1):
            active = active[ends[active] >= length]
            symbols = query[ends[active] - length]
            next_ranges = self._smaller.take(symbols) + self._transform.rank(
                symbols, ranges[:, active]
            )
            is_match = next_ranges[1] - next_ranges[0] >= occurrences
            active = active[is_match]
            lengths[active], ranges[:, active] = length, next_ranges[:, is_match]
        return lengths, ranges

    def first_owner(self, ranges: np.ndarray) -> np.ndarray:
        """Return the smallest owner id in each suffix array range."""
        return self._owners.minimum(ranges)
