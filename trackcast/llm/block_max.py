"""Exact sparse nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011).

Rows are split into blocks, and the index stores each common term's maximum weight per block. The
short posting lists of all other terms are scanned in full. Together they give an upper bound on the
score of any row in a block. A query scores the blocks with the highest upper bounds first, then any
others that could still reach its k-th best score. Queries run these steps in batches, in single
precision. All rows that could be in the top k, allowing for rounding error, are then rescored in
double precision.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from trackcast.llm import ragged

BLOCK_ROWS = 64

# Number of longest posting lists to store as columns. This affects only speed and memory.
_COMMON_TERMS = 1024

# Limits the number of (query, row) scores held in memory at once.
_BATCH_PAIRS = 4 * 1024 * 1024

# More than twice the maximum relative error of a single-precision sum over the common terms.
_ROUNDING_TOLERANCE = 2 * _COMMON_TERMS * float(np.finfo(np.float32).eps)

# Scores are rounded to multiples of 1 / _RESOLUTION so that floating-point error cannot break ties.
_RESOLUTION = 10**9


@dataclass(frozen=True)
class BlockMaxIndex:
    """Common-term weights by block, row and column, plus posting lists for all other terms.

    ``columns`` maps each term to its column, or to -1 if the term has a posting list in ``rows``
    and ``weights`` at the offset given by ``starts``. ``filled`` is a bitmap indexed by block, row
    and column, and ``values`` holds one weight per set bit.
    """

    columns: np.ndarray
    filled: np.ndarray
    values: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_terms: int
    ) -> "BlockMaxIndex":
        """Build an index from vectors concatenated into flat arrays. See :meth:`of_vectors`."""
        return cls.of_vectors(
            [(terms[a:b], weights[a:b]) for a, b in pairwise(bounds)], n_terms
        )

    @classmethod
    def of_vectors(
        cls, vectors: Sequence[tuple[np.ndarray, np.ndarray]], n_terms: int
    ) -> "BlockMaxIndex":
        """Index unit vectors of terms and positive weights. Similar vectors should be adjacent."""
        counts = np.zeros(n_terms, np.int32)
        for terms, _ in vectors:
            np.add.at(counts, terms, np.int32(1))
        common_terms = np.argsort(-counts, kind="stable")[:_COMMON_TERMS].copy()
        dtype = vectors[0][1].dtype if vectors else np.float32
        values = np.empty(counts[common_terms].sum(), dtype)
        n_values = 0
        columns = np.full(n_terms, -1, np.int32)
        columns[common_terms], counts[common_terms] = np.arange(len(common_terms)), 0

        starts = ragged.lengths_to_bounds(counts)
        rows = np.empty(starts[-1], np.min_scalar_type(len(vectors) + 1))
        rare_weights = np.empty(starts[-1], dtype)
        cursors = starts.copy()
        bitmaps = []
        maxima = []
        for offset in range(0, len(vectors) + 1, BLOCK_ROWS):
            block = np.zeros((BLOCK_ROWS, len(common_terms)), dtype)
            for row, (terms, weights) in enumerate(
                vectors[offset : offset + BLOCK_ROWS], offset
            ):
                rare = columns[terms] < 0
                block[row - offset, columns[terms[~rare]]] = weights[~rare]
                idx = cursors[terms[rare]]
                rows[idx], rare_weights[idx], cursors[terms[rare]] = (
                    row,
                    weights[rare],
                    idx + 1,
                )
            bitmaps.append(np.packbits(block != 0, axis=1))
            maxima.append(block.max(axis=0))
            nonzero = block[block != 0]
            values[n_values : n_values + len(nonzero)] = nonzero
            n_values += len(nonzero)
        maxima = np.array(maxima, float).T
        return cls(
            columns,
            np.array(bitmaps),
            values[:n_values],
            maxima,
            starts,
            rows,
            rare_weights,
        )

    @cached_property
    def common(self) -> np.ndarray:
        """Dense weights by block, row and column. Most are 0, so they are unpacked lazily."""
        mask = np.unpackbits(self.filled, axis=2, count=len(self.maxima)).view(bool)
        dense = np.zeros(mask.shape, self.values.dtype)
        dense[mask] = self.values
        return dense

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest rows and their cosine similarities.

        Results are padded with 0 if fewer than ``k`` rows match. Ties go to the lower row index.
        """
        rows = np.empty((len(bounds) - 1, k), np.int64)
        cosines = np.empty((len(bounds) - 1, k))
        batch_size = max(1, _BATCH_PAIRS // (len(self.common) * BLOCK_ROWS))
        for start in range(0, len(rows), batch_size):
            offsets = bounds[start : start + batch_size + 1]
            batch = slice(start, start + batch_size)
            span = slice(offsets[0], offsets[-1])
            rows[batch], cosines[batch] = self._search(
                terms[span], weights[span], offsets - offsets[0], k
            )
        return rows, cosines

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        n_queries, (n_columns, n_blocks) = len(bounds) - 1, self.maxima.shape
        columns = self.columns[terms]
        is_common = columns >= 0
        query_matrix = np.zeros((n_queries, n_columns))
        query_matrix[ragged.parent_indices(bounds)[is_common], columns[is_common]] = (
            weights[is_common]
        )
        rare_scores = self._rare_scores(terms, weights, bounds)
        upper_bounds = query_matrix @ self.maxima + rare_scores.max(axis=2)
        ranks = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)

        matrix_f32 = query_matrix.astype(np.float32)
        approx = np.zeros(rare_scores.shape, np.float32)
        thresholds = np.zeros(n_queries, np.float32)
        for start, end in pairwise((0, 1, 4, n_blocks)):
            should_score = (
                (start <= ranks) & (ranks < end) & (upper_bounds > thresholds[:, None])
            )
            for block in np.flatnonzero(should_score.any(axis=0)):
                queries = np.flatnonzero(should_score[:, block])
                approx[queries, block] = self._block_scores(
                    matrix_f32, rare_scores, block, queries
                )
            if k <= BLOCK_ROWS:
                # Maxima at k distinct in-block offsets come from k distinct rows.
                kth_scores = np.sort(approx.max(axis=1), axis=1)[:, -k]
                thresholds = np.maximum(
                    kth_scores * (1 - _ROUNDING_TOLERANCE) - 1 / _RESOLUTION, 0
                )

        rows = np.zeros((n_queries, k), np.int64)
        cosines = np.zeros((n_queries, k))
        for query, threshold in enumerate(thresholds):
            candidates = np.flatnonzero(approx[query] > threshold)
            idx = np.divmod(candidates, BLOCK_ROWS)
            scores = np.einsum("rc,c->r", self.common[idx], query_matrix[query])
            scores = (
                np.rint((scores + rare_scores[query][idx]) * _RESOLUTION) / _RESOLUTION
            )
            best = np.argsort(-scores, kind="stable")[:k]
            rows[query, : len(best)], cosines[query, : len(best)] = (
                candidates[best],
                scores[best],
            )
        return rows, cosines

    def _rare_scores(
        self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the score contributions of terms with posting lists, by query, block and row."""

        def gather(values: np.ndarray, slices: list[slice]) -> np.ndarray:
            view = memoryview(values)
            return np.frombuffer(b"".join([view[s] for s in slices]), values.dtype)

        scores = np.empty((len(bounds) - 1, len(self.common) * BLOCK_ROWS))
        starts = self.starts[terms]
        ends = self.starts[terms + 1]
        for query, span in enumerate(map(slice, bounds, bounds[1:])):
            slices = list(map(slice, starts[span].tolist(), ends[span].tolist()))
            products = np.repeat(weights[span], ends[span] - starts[span])
            products *= gather(self.weights, slices)
            scores[query] = np.bincount(
                gather(self.rows, slices), products, scores.shape[1]
            )
        return scores.reshape(len(scores), -1, BLOCK_ROWS)

    def _block_scores(
        self,
        query_matrix: np.ndarray,
        rare_scores: np.ndarray,
        block: int,
        queries: np.ndarray,
    ) -> np.ndarray:
        """Return the approximate scores of all rows in one block for each query."""
        return (
            query_matrix[queries] @ self.common[block].T + rare_scores[queries, block]
        )
