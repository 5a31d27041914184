"""Weighted sets of shingles inside a task: making, sampling and comparing them."""

import numpy as np

from trackcast.llm.words import mix64

_TABLE_BITS = 12
_BATCH_SHINGLES = 512


class Shingler:
    """Turns the hashes of a text's words into the hashes of its runs of ``width`` words."""

    def __init__(self, width: int):
        self._factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles in order, and their counts. A shorter text is one shingle."""
        padded = np.zeros(max(len(words), len(self._factors)), np.uint64)
        padded[: len(words)] = words
        return np.unique(mix64(np.correlate(padded, self._factors)), return_counts=True)


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two sets give the same sample with a probability equal to their weighted Jaccard similarity.
    A shingle needs three random numbers per sample. They are drawn once into tables, and three
    separate parts of the shingle's hash choose its rows.
    """

    def __init__(self, samples: int, seed: int):
        random = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, samples)
        self._steps = random.gamma(2, size=shape).astype(np.float32)
        self._log_scales = np.log(random.gamma(2, size=shape)).astype(np.float32)
        self._shifts = random.random(shape, np.float32)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each sample, a hash of the chosen shingle and of the level that its weight is on."""
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        columns = np.arange(self._steps.shape[1])
        least = np.full(len(columns), np.inf)
        samples = np.zeros(len(columns), np.uint64)
        for first in range(0, len(shingles), _BATCH_SHINGLES):
            slab = slice(first, first + _BATCH_SHINGLES)
            levels, log_ranks = self._draw(
                shingles[slab].view(np.int64), log_weights[slab]
            )
            chosen = log_ranks.argmin(axis=0)
            level = levels[chosen, columns].astype(np.int64).view(np.uint64)
            log_rank = log_ranks[chosen, columns]
            samples = np.where(
                log_rank < least, shingles[slab][chosen] + level, samples
            )
            least = np.minimum(least, log_rank)
        return mix64(samples)

    def _draw(
        self, shingles: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """In the paper's terms, ``t = floor(ln S / r + β)`` and ``ln a = ln c - r (t - β + 1)``."""
        mask = (1 << _TABLE_BITS) - 1
        steps = self._steps.take(shingles & mask, axis=0)
        work = self._shifts.take(shingles >> _TABLE_BITS & mask, axis=0)
        levels = log_weights / steps
        levels += work
        np.floor(levels, out=levels)
        work -= levels
        work -= 1
        work *= steps
        work += self._log_scales.take(shingles >> 2 * _TABLE_BITS & mask, axis=0)
        return levels, work


def weighted_jaccard(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]
) -> float:
    """The sum of the smaller weights over that of the larger, for (ordered shingles, weights)."""
    (shingles, weights), (others, other_weights) = a, b
    places = shingles[:-1].searchsorted(others)
    shared = np.minimum(weights[places], other_weights) @ (shingles[places] == others)
    return shared / (weights.sum() + other_weights.sum() - shared)
