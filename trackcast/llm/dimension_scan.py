"""Scan a list of vectors with early abandoning (Gao and Long, "ADSampling", SIGMOD 2023).

After a random rotation, the first d of D coordinates of any difference vector are a random
projection of it. Their fraction of its squared norm follows Beta(d/2, (D-d)/2). After each block of
columns, a hypothesis test on the partial distance can therefore prune distant candidates.
"""

from dataclasses import dataclass

import numpy as np

# Number of candidates scanned between updates of the pruning threshold.
_CHUNK_ROWS = 128


@dataclass(frozen=True)
class DimensionScan:
    """Prunes candidates whose partial distance is ``deviations`` standard deviations too high."""

    rotation: np.ndarray
    block_columns: int
    deviations: float

    def nearest(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        self_idx: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact inner products of each query's top ``k`` rows.

        Self-matches and rows below the query's threshold are excluded, and missing results have a
        score of -inf. Ties go to the lower row index.
        """
        query_blocks = self.blocks(queries)
        top_k = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        for offset in range(0, len(rows), _CHUNK_ROWS):
            chunk = rows[offset : offset + _CHUNK_ROWS]
            thresholds = np.maximum(thresholds, scores[:, -1])
            query, row = self.survivors(query_blocks, self.blocks(chunk), thresholds)
            not_self = offset + row != self_idx[query]
            query, row = query[not_self], row[not_self]

            active, inverse = np.unique(query, return_inverse=True)
            merged = np.c_[scores[active], np.full((len(active), len(chunk)), -np.inf)]
            for idx in np.array_split(
                np.arange(len(row)), len(row) * rows.shape[1] // 2**20 + 1
            ):
                merged[inverse[idx], k + row[idx]] = (
                    queries[query[idx]] * chunk[row[idx]]
                ).sum(1)
            order = np.argsort(-merged, axis=1, kind="stable")[:, :k]
            prev_top_k = np.take_along_axis(
                top_k[active], np.minimum(order, k - 1), axis=1
            )
            top_k[active] = np.where(order < k, prev_top_k, offset + order - k)
            scores[active] = np.take_along_axis(merged, order, axis=1)
        return top_k, scores

    def survivors(
        self, queries: list[np.ndarray], rows: list[np.ndarray], thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs that pass every pruning test. Inputs are column blocks.

        An inner product meets the threshold if and only if the squared distance is at most
        ``|q|^2 + |x|^2 - 2 * threshold``. The last test uses all columns, so it is exact up to
        rounding error.
        """
        query_sq, row_sq = ([(b * b).sum(1) for b in side] for side in (queries, rows))
        radii = (
            np.add.outer(sum(query_sq), sum(row_sq)) * (1 + 1e-9)
            - 2 * thresholds[:, None]
        )
        partial_dist = np.add.outer(query_sq[0], row_sq[0]) - 2 * queries[0] @ rows[0].T
        fractions = self.allowed_shares()
        keep = partial_dist <= radii * fractions[0]
        (query, row), partial_dist, radii = (
            np.nonzero(keep),
            partial_dist[keep],
            radii[keep],
        )
        for query_block, row_block, fraction in zip(
            queries[1:], rows[1:], fractions[1:]
        ):
            diffs = query_block.take(query, axis=0)
            diffs -= row_block.take(row, axis=0)
            partial_dist += np.einsum("pc,pc->p", diffs, diffs)
            keep = np.flatnonzero(partial_dist <= radii * fraction)
            query = query[keep]
            row = row[keep]
            partial_dist = partial_dist[keep]
            radii = radii[keep]
        return query, row

    def allowed_shares(self) -> np.ndarray:
        dim = len(self.rotation)
        mean = np.r_[self.block_columns : dim : self.block_columns, dim] / dim
        return np.minimum(
            mean + self.deviations * np.sqrt(mean * (1 - mean) / (dim / 2 + 1)), 1
        )

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        splits = range(self.block_columns, len(self.rotation), self.block_columns)
        return [vectors @ columns for columns in np.hsplit(self.rotation, splits)]
