"""Per-task suffix array construction and repeat detection using hash-based comparisons.

A binary search over precomputed polynomial prefix hashes finds the longest common prefix (LCP) of
two suffixes, and the next byte determines their order. Merge sort with this O(log n) comparison
builds the suffix array. Hashes can collide, so every result used is verified against the raw bytes,
and a collision restarts the sort with a different base.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PRIME = 2**31 - 1

_BATCH_ROWS = 256


class HashCollision(Exception):
    """Raised when two different strings have the same hash."""


class Suffixes:
    """Suffixes of ``data`` at ``starts``, truncated to ``lengths`` bytes and addressed by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        prime: int,
    ):
        width = int(lengths.max()) + 1
        self.lengths = lengths
        self.symbols = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        powers = np.array(
            [pow(base, exponent, prime) for exponent in range(1, width)], np.uint64
        )
        self.prefix_hashes = np.zeros((len(starts), width), np.uint32)
        for offset in range(0, len(starts), _BATCH_ROWS):
            batch = slice(offset, offset + _BATCH_ROWS)
            self.prefix_hashes[batch, 1:] = (
                np.cumsum(self.symbols[batch, :-1] * powers, 1) % prime
            )

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. A hash collision can only cause an overestimate."""
        limit = np.minimum(self.lengths[a], self.lengths[b])
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.symbols.shape[1].bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            hashes_match = self.prefix_hashes[a, probe] == self.prefix_hashes[b, probe]
            lcp = np.where(hashes_match, probe, lcp)
        return lcp

    def verified_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = self.extension(a, b)
        mismatches = self.symbols[a] != self.symbols[b]
        mismatches[:, -1] = True
        if (mismatches.argmax(axis=1) < lcp).any():
            raise HashCollision
        return lcp

    def sort(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of each bucket and each entry's LCP length with its predecessor.

        ``buckets`` must be sorted ascending. The first entry of each bucket has an LCP of -1.
        """
        order = np.arange(len(buckets))
        positions = order - np.searchsorted(buckets, buckets)
        run_size = 1
        while run_size <= positions.max():
            order = self._merge_runs(order, positions, run_size)
            run_size = 2 * run_size

        non_first = np.flatnonzero(positions)
        lcp = np.full(len(order), -1)
        lcp[non_first] = self.verified_extension(order[non_first - 1], order[non_first])
        if not self._in_order(
            order[non_first - 1], order[non_first], lcp[non_first]
        ).all():
            raise HashCollision
        return order, lcp

    def _merge_runs(
        self, order: np.ndarray, positions: np.ndarray, run_size: int
    ) -> np.ndarray:
        """Merge pairs of sorted runs by binary-searching the left run for each right-run entry."""
        right_idx = np.flatnonzero(positions & run_size)
        left_starts = right_idx - positions[right_idx] % run_size - run_size
        ranks = np.zeros(len(right_idx), np.int64)
        for bit in reversed(range(run_size.bit_length())):
            probe = np.minimum(ranks + (1 << bit), run_size)
            a = order[left_starts + probe - 1]
            b = order[right_idx]
            ranks = np.where(self._in_order(a, b, self.extension(a, b)), probe, ranks)

        targets = right_idx - run_size + ranks
        if (np.diff(targets) <= 0).any():
            raise HashCollision
        return np.insert(
            np.delete(order, right_idx),
            targets - np.arange(len(right_idx)),
            order[right_idx],
        )

    def _in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        is_smaller = self.symbols[a, lcp] < self.symbols[b, lcp]
        return (lcp == self.lengths[a]) | (lcp < self.lengths[b]) & is_smaller


def find_repeat_extents(
    data: np.ndarray,
    bounds: np.ndarray,
    anchor_offsets: np.ndarray,
    buckets: np.ndarray,
    min_length: int,
    prime: int = PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of bytes covered by matches before and after each segment's anchor.

    A match has at least ``min_length`` bytes and spans the anchors of two segments in one bucket.
    A forward suffix array sorts the text after the anchors, and a backward one sorts the reversed
    text before them. Segments that share ``depth`` bytes before the anchor form an interval of the
    backward array. Within that interval, a segment's longest match after the anchor is with an
    adjacent segment in forward order.
    """
    anchors = bounds[:-1] + anchor_offsets
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, prime))
        forward = Suffixes(data, anchors, bounds[1:] - anchors, base, prime)
        backward = Suffixes(
            data[::-1], len(data) - anchors, anchor_offsets, base, prime
        )
        try:
            return _longest_matches(forward, backward, buckets, min_length)
        except HashCollision:
            continue


def _longest_matches(
    forward: Suffixes, backward: Suffixes, buckets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    forward_rank = np.argsort(forward.sort(buckets)[0])
    order, lcp = backward.sort(buckets)
    before, after = np.zeros((2, len(order)), np.int64)
    for depth in np.unique(lcp[lcp >= 0]):
        intervals = np.cumsum(lcp < depth)
        is_branching = np.isin(intervals, intervals[lcp == depth])
        members = order[is_branching]
        intervals = intervals[is_branching]
        members = members[np.lexsort([forward_rank[members], intervals])]
        pairs = np.flatnonzero(intervals[1:] == intervals[:-1])
        forward_lcp = forward.verified_extension(members[pairs], members[pairs + 1])
        is_long = depth + forward_lcp >= min_length
        for segments in (members[pairs[is_long]], members[pairs[is_long] + 1]):
            before[segments] = depth
            after[segments] = np.maximum(after[segments], forward_lcp[is_long])
    return before, after
