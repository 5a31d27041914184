"""Sample a small set of suffixes that is sufficient to find all long repeats in a text.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position, among its
first ``reach``, whose n-gram of ``window - reach + 1`` bytes has the minimum hash, with ties going
to the leftmost (Schleimer et al., "Winnowing", 2003). Identical windows have identical anchors.
Adjacent windows usually share an anchor, and a run of such windows forms a *segment*.
"""

from collections.abc import Iterator

import numpy as np

from trackcast.llm import ragged

# Number of windows processed per chunk, sized so that the arrays fit in the CPU cache.
_SLICE_WINDOWS = 1 << 15


class AnchorFinder:
    def __init__(self, window: int, reach: int, seed: int):
        self.window, self.reach = window, reach
        size = _SLICE_WINDOWS + window
        base = int(np.random.default_rng(seed).integers(2**61)) * 8 + 5
        self._powers = np.cumprod(np.full(size, base, np.uint64))
        self._inverses = (
            np.cumprod(np.full(size, pow(base, -1, 2**64), np.uint64)) * base
        )
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64((1 << size.bit_length()) - 1)

    def segments(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the ``text``, ``start`` and ``length`` of segments that cover each window once.

        ``lead`` is the anchor's byte offset in the segment, and ``key`` is its n-gram hash. A
        periodic run would produce an identical segment per period, so only the first is emitted,
        along with one ``periodic`` row for the bytes already known to repeat.
        """
        for offset in range(0, len(data) - self.window + 1, _SLICE_WINDOWS):
            chunk = data[offset : offset + _SLICE_WINDOWS + self.window - 1]
            hashes, anchors = self._anchors(chunk)
            breaks = (
                bounds[slice(*np.searchsorted(bounds, [offset, offset + len(chunk)]))]
                - offset
            )
            splits = np.r_[
                0, len(anchors), np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            ]
            splits = np.unique(
                np.r_[splits, breaks, breaks - self.window + 1].clip(0, len(anchors))
            )
            starts = splits[:-1]
            lengths = np.diff(splits) + self.window - 1
            text_ids = np.searchsorted(bounds, offset + starts, "right") - 1
            in_bounds = offset + starts + lengths <= bounds[text_ids + 1]
            starts = starts[in_bounds]
            lengths = lengths[in_bounds]
            text_ids = text_ids[in_bounds]
            keys = hashes[anchors[starts]]

            is_repeat = self._echoes(chunk, starts, lengths, np.c_[text_ids, keys])
            run_bounds = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
            heads = run_bounds[0::2] - 1
            tails = run_bounds[1::2] - 1
            rows = np.r_[heads, np.flatnonzero(~is_repeat)]
            yield {
                "text": text_ids[rows],
                "start": (offset + starts - bounds[text_ids])[rows],
                "length": np.r_[
                    starts[tails] + lengths[tails] - starts[heads], lengths[~is_repeat]
                ],
                "lead": (anchors[starts] - starts)[rows],
                "key": keys[rows].view(np.int64),
                "periodic": np.arange(len(rows)) < len(heads),
            }

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the polynomial hash of each n-gram and the anchor position of each window."""
        ngram_size = self.window - self.reach + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        hashes *= self._inverses[: len(hashes)]

        minima = hashes & ~self._position_mask | self._positions[: len(hashes)]
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return hashes, (minima & self._position_mask).view(np.int64)

    def _echoes(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the segments whose ``keys`` and bytes match the previous segment's."""
        periods = lengths - self.window + 1
        is_repeat = np.zeros(len(starts), bool)
        matches_prev = (keys[1:] == keys[:-1]).all(axis=1) & (
            periods[1:] == periods[:-1]
        )
        runs = np.flatnonzero(
            np.diff(matches_prev, prepend=False, append=False)
        ).reshape(-1, 2)
        for head, tail in runs:
            run_bytes = data[starts[head] : starts[tail] + lengths[tail]]
            period = periods[head]
            cum_diffs = ragged.lengths_to_bounds(
                run_bytes[period:] != run_bytes[:-period]
            )
            offsets = starts[head:tail] - starts[head]
            is_repeat[head + 1 : tail + 1] = (
                cum_diffs[offsets + lengths[head]] == cum_diffs[offsets]
            )
        return is_repeat
