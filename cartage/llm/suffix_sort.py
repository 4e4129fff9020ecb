"""Sparse suffix sorting using hash-based comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the longest common prefix
(LCP) of two suffixes, and the next byte determines their order. Each mergesort comparison is at most logarithmic,
however repetitive the text is. The result is verified against the raw bytes and recomputed on a hash collision.
"""

import random
from collections.abc import Callable

import numpy as np

# The largest prime for which the difference of two products of residues still fits in 64 bits.
PRIME = 2**31 - 1


def sort_suffixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, prime: int = PRIME
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes, truncated to ``lengths``, and each one's LCP with its predecessor."""
    rng = random.Random(0)
    while True:
        suffixes = _HashedSuffixes(
            data, starts, lengths, rng.randrange(2, prime), prime
        )
        order = _mergesort(len(starts), suffixes.is_less)
        lcp = suffixes.common_extension(order[:-1], order[1:])
        if suffixes.confirms(order[:-1], order[1:], lcp):
            return order, np.concatenate([[0], lcp])[: len(order)]


class _HashedSuffixes:
    """Vectorized pairwise comparisons of suffixes, each identified by its index in ``starts``."""

    def __init__(
        self,
        data: bytes,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        prime: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._prime = prime
        self._bytes = np.frombuffer(data + b"\0", np.uint8)
        powers = np.ones(1, np.int64)
        while len(powers) < len(self._bytes):
            powers = np.concatenate(
                [
                    powers,
                    powers[: len(self._bytes) - len(powers)]
                    * pow(base, len(powers), prime)
                    % prime,
                ]
            )
        self._powers = powers[starts]
        self._prefixes = np.concatenate(
            [[0], np.cumsum(self._bytes * powers % prime) % prime]
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffixes, based on hashes alone."""
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left_start = self._starts[left]
        right_start = self._starts[right]
        left_power = self._powers[left]
        right_power = self._powers[right]
        left_prefix_hash = self._prefixes[left_start]
        right_prefix_hash = self._prefixes[right_start]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            # A substring's hash includes a factor of base**start, so scale each side by the other's factor.
            left_hash = (
                self._prefixes[left_start + candidate_lcp] - left_prefix_hash
            ) * right_power
            right_hash = (
                self._prefixes[right_start + candidate_lcp] - right_prefix_hash
            ) * left_power
            lcp = np.where(
                (left_hash - right_hash) % self._prime == 0, candidate_lcp, lcp
            )
        return lcp

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left suffix of each pair sorts strictly before the right one."""
        lcp = self.common_extension(left, right)
        return self._byte_at(left, lcp) < self._byte_at(right, lcp)

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has exactly the given LCP length."""
        left_byte = self._byte_at(left, lcp)
        right_byte = self._byte_at(right, lcp)
        spans = zip(
            self._starts[left].tolist(),
            self._starts[right].tolist(),
            lcp.tolist(),
            strict=True,
        )
        prefix_matches = (
            self._data[i : i + length] == self._data[j : j + length]
            for i, j, length in spans
        )
        return bool(((left_byte < right_byte) | (left_byte < 0)).all()) and all(
            prefix_matches
        )

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_values = self._bytes[self._starts[suffixes] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], byte_values, -1)


def _mergesort(
    count: int, is_less: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Argsort by vectorized bottom-up mergesort, binary searching each right run for its left run's elements."""
    order, run_length = np.arange(count), 1
    while run_length < count:
        is_left = np.arange(count) // run_length % 2 == 0
        left = np.flatnonzero(is_left)
        middle = np.minimum((left // run_length + 1) * run_length, count)
        low = middle.copy()
        high = np.minimum(middle + run_length, count)
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            probe_is_less = is_less(order[probe], order[left[active]])
            low[active[probe_is_less]], high[active[~probe_is_less]] = (
                probe[probe_is_less] + 1,
                probe[~probe_is_less],
            )
        from_left = np.zeros(count, bool)
        merged = np.empty_like(order)
        # Insertion points only decrease after a hash collision; the running maximum keeps the result a permutation.
        from_left[left + np.maximum.accumulate(low) - middle] = True
        merged[from_left], merged[~from_left] = order[is_left], order[~is_left]
        order, run_length = merged, 2 * run_length
    return order
