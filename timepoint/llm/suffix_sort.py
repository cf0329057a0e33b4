"""Suffix array construction by merge sort, with O(log n) suffix comparisons.

Polynomial prefix hashes give the hash of any substring in constant time, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. A hash collision could produce
a wrong order, so the result is verified against the raw bytes and recomputed with another base on failure.
"""

import random
from collections.abc import Iterable, Iterator

import numpy as np

from timepoint.llm.tasks import expand_counts, run_starts


def modular_powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``base**(i + 1)`` and ``base**-i`` modulo 2**64 for ``i`` in ``range(count)``. The base must be odd."""
    powers = np.cumprod(np.full(count, base, np.uint64))
    return powers, np.cumprod(
        np.full(count, pow(base, -1, 2**64), np.uint64)
    ) * np.uint64(base)


class PrefixHashes:
    """Polynomial hashes of every prefix of a byte array, built from the :func:`modular_powers` of a base."""

    def __init__(
        self, data: np.ndarray, powers: np.ndarray, inverse_powers: np.ndarray
    ):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        self.back = inverse_powers
        np.cumsum(data * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hashes of the substrings with the given start offsets and lengths."""
        return (self.sums[starts + lengths] - self.sums[starts]) * self.back[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        return (self.sums[length:] - self.sums[:-length]) * self.back[
            : len(self.sums) - length
        ]


def _random_bases() -> Iterator[int]:
    rng = random.Random(0)
    while True:
        yield rng.getrandbits(64) | 1


class Suffixes:
    """Selected suffixes of a byte array, each with its own length, grouped by consecutive equal ``groups`` values."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        groups: np.ndarray,
    ):
        self.data = np.append(data, np.uint8(0))
        self.starts = starts
        self.lengths = lengths
        group_sizes = np.diff(run_starts(groups), append=len(groups))
        group_idx, self.in_group = expand_counts(group_sizes)
        self.group_end = np.cumsum(group_sizes)[group_idx]

    def _extension(
        self, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, using binary search on their hashes."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.lengths[a], self.lengths[b])
        a, b = self.starts[a], self.starts[b]
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high + 1) >> 1
            is_match = hashes.of(a, mid) == hashes.of(b, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return np.where(
            offset < self.lengths[suffix],
            self.data[self.starts[suffix] + offset].astype(np.int16),
            -1,
        )

    def _merged(
        self, hashes: PrefixHashes, order: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge all pairs of adjacent sorted runs by binary-searching the right run for each left element's rank."""
        left = np.flatnonzero(self.in_group & width == 0)
        right_start = left - self.in_group[left] % width + width
        low = right_start.copy()
        high = np.minimum(right_start + width, self.group_end[left])
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            a, b = order[mid], order[left[active]]
            lcp = self._extension(hashes, a, b)
            is_less = self._byte(a, lcp) < self._byte(b, lcp)
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        # Ranks are monotonic within a run. Enforcing this guarantees a permutation even after a hash collision.
        indices = np.arange(len(left))
        from_left = np.zeros(len(order), bool)
        from_left[
            np.maximum.accumulate(left + low - right_start - indices) + indices
        ] = True
        merged = np.empty_like(order)
        merged[from_left], merged[~from_left] = order[left], np.delete(order, left)
        return merged

    def _verified(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        pair, offset = expand_counts(lcp)
        is_match = np.array_equal(
            self.data[self.starts[a][pair] + offset],
            self.data[self.starts[b][pair] + offset],
        )
        next_a = self._byte(a, lcp)
        next_b = self._byte(b, lcp)
        return is_match and bool(((next_a < next_b) | (next_a < 0)).all())

    def sort(self, bases: Iterable[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-group suffix array and LCP array. The first entry of each group has an LCP of -1."""
        non_first = np.flatnonzero(self.in_group)
        for base in bases or _random_bases():
            hashes = PrefixHashes(self.data, *modular_powers(base, len(self.data)))
            order = np.arange(len(self.starts))
            for level in range(int(self.in_group.max(initial=0)).bit_length()):
                order = self._merged(hashes, order, 1 << level)
            lcp = np.full(len(order), -1)
            lcp[non_first] = self._extension(
                hashes, order[non_first - 1], order[non_first]
            )
            if self._verified(order[non_first - 1], order[non_first], lcp[non_first]):
                return order, lcp
        raise ValueError("Every base led to a hash collision")
