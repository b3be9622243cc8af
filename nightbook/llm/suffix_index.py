"""A suffix array over a chunk of symbols, and a wavelet tree for finding occurrences near a given position.

Queries on both are vectorised.
"""

import numpy as np

from nightbook.llm.arrays import find_equal_runs


class SuffixIndex:
    """Suffix array of ``symbols``, built by prefix doubling. The first and last symbols must be unique.

    ``ranks[k][i]`` is the start of the range of ``suffixes`` that begin with the ``2**k`` symbols at position
    ``i``. All ranks in the last level are distinct.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.ranks: list[np.ndarray] = []
        rank = np.zeros(size, np.int32)
        tied = np.arange(size)
        keys = symbols
        while len(tied):
            order = np.argsort(keys)
            tied = tied[order]
            starts, lengths = find_equal_runs(keys[order])
            rank = rank.copy()
            rank[tied] += np.repeat(starts, lengths) - np.repeat(
                *find_equal_runs(rank[tied])
            )
            tied = tied[np.repeat(lengths > 1, lengths)]
            keys = (
                rank[tied].astype(np.int64) * size + rank[tied + 2 ** len(self.ranks)]
            )
            self.ranks.append(rank)
        self.suffixes = np.empty(size, np.int32)
        self.suffixes[rank] = np.arange(size)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position and ``suffixes`` range of each repeated aligned block of ``2**level`` symbols."""
        rank = self.ranks[level]
        range_starts = rank[:: 2**level]
        occurrences = np.bincount(rank)[range_starts]
        repeated = np.flatnonzero(occurrences > 1)
        return (
            repeated << level,
            range_starts[repeated],
            (range_starts + occurrences)[repeated],
        )

    def periodic_stretch(
        self, position: np.ndarray, period: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the maximal span around ``position`` that has the given ``period``."""
        start, end = position.copy(), position + period
        for level, rank in reversed(list(enumerate(self.ranks[:-1]))):
            end += (rank[end] == rank[end - period]) << level
            candidate_start = np.maximum(start - 2**level, 0)
            start -= (rank[candidate_start] == rank[candidate_start + period]) << level
        return start, end


class WaveletTree:
    """Range order-statistic queries on a permutation. Each level's nodes are stored contiguously in one array."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._levels: list[tuple[int, np.ndarray]] = []
        for power in reversed(range(self._size.bit_length())):
            goes_left = values & 2**power == 0
            left_counts = np.zeros(self._size + 1, np.int32)
            np.cumsum(goes_left, dtype=np.int32, out=left_counts[1:])
            self._levels.append((2**power, left_counts))
            values = np.concatenate(
                [values.compress(goes_left), values.compress(~goes_left)]
            )

    def count_below(self, bounds: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Count the values below ``limit`` in each half-open range ``[bounds[0], bounds[1])``."""
        limit, count = np.minimum(limit, self._size), np.zeros(len(limit), np.int64)
        for bit, left_counts in self._levels:
            left_bounds = left_counts[bounds]
            goes_right = limit & bit > 0
            count += (left_bounds[1] - left_bounds[0]) * goes_right
            bounds = np.where(
                goes_right, left_counts[-1] + bounds - left_bounds, left_bounds
            )
        return count

    def successor(self, bounds: np.ndarray, min_value: np.ndarray) -> np.ndarray:
        """Return the smallest value that is at least ``min_value`` in each range, or -1 if there is none."""
        rank = self.count_below(bounds, min_value)
        value = np.where(rank < bounds[1] - bounds[0], 0, -1)
        for bit, left_counts in self._levels:
            left_bounds = left_counts[bounds]
            goes_right = rank >= left_bounds[1] - left_bounds[0]
            rank -= (left_bounds[1] - left_bounds[0]) * goes_right
            value |= bit * goes_right
            bounds = np.where(
                goes_right, left_counts[-1] + bounds - left_bounds, left_bounds
            )
        return value
