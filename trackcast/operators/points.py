"""Cache points as columnar blocks and compute their distances to multiple sets of centroids."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from trackcast.functions.arrays import to_matrix
from trackcast.operators.vectors import MISSING_SENTINEL
from trackcast.workspace import sum_of_partitions

# Scanning a few large blocks is faster than scanning many small ones.
_BATCHES_PER_BLOCK = 8
# Sized so that a chunk and its distances to one set of centroids fit in the CPU cache.
_POINTS_PER_CHUNK = 5_000
# Squared distances below this fraction of a point's squared norm are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


@contextmanager
def point_blocks(points: DataFrame, width: int) -> Iterator[RDD]:
    """Cache the ``point`` column as blocks, in order. An RDD avoids query planning on each scan.

    Points come from ``feature_array``, so the cast to single precision is lossless.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batches in batched(batches, _BATCHES_PER_BLOCK):
            rows = np.vstack(
                [to_matrix(batch["point"], width) for batch in block_batches]
            )
            yield pa.record_batch({"block": [rows.T.tobytes()]})

    packed_df = points.select(points["point"].cast("array<float>")).mapInArrow(
        pack_blocks, "block binary"
    )
    blocks = packed_df.rdd.map(
        lambda row: np.frombuffer(row.block, np.float32).reshape(width, -1)
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def iter_distance_terms(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield a matrix per chunk of points, with rows for 1, each coordinate and the squared norm."""
    for block in blocks:
        for offset in range(0, block.shape[1], _POINTS_PER_CHUNK):
            # Restore ``MISSING_SENTINEL``, which overflows to infinity in single precision.
            chunk = np.minimum(
                block[:, offset : offset + _POINTS_PER_CHUNK].astype(float),
                MISSING_SENTINEL,
            )
            yield np.vstack([np.ones(chunk.shape[1]), chunk, (chunk**2).sum(axis=0)])


def min_squared_distances(centres: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centroid, exactly 0 if they coincide."""
    squared_distances = (_factors(centres) @ terms[:-1]).min(axis=0) + terms[-1]
    squared_distances[squared_distances <= _ROUNDING_TOLERANCE * terms[-1]] = 0
    return squared_distances


def compute_cluster_sums(
    blocks: RDD, centroid_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the point count, coordinate sums and sum of squared norms per run and cluster.

    A point equidistant from several centroids is assigned to the first.
    """
    width = centroid_sets[0].shape[1]
    ends = np.cumsum([len(centroids) for centroids in centroid_sets])
    coefficients_by_run = list(map(_factors, centroid_sets))

    def sum_partition(partition_blocks: Iterable[np.ndarray]) -> np.ndarray:
        totals = np.zeros((ends[-1], width + 2))
        totals_by_run = np.split(totals, ends[:-1])
        for terms in iter_distance_terms(partition_blocks):
            terms_by_point = terms.T.copy()
            for coefficients, run_totals in zip(coefficients_by_run, totals_by_run):
                scores = coefficients @ terms[:-1]
                is_member = scores == scores.min(axis=0)
                if np.count_nonzero(is_member) > len(terms_by_point):
                    is_member &= is_member.cumsum(axis=0) == 1
                np.copyto(scores, is_member)
                run_totals += scores @ terms_by_point
        return totals

    return np.split(sum_of_partitions(sum_partition, blocks), ends[:-1])


def _factors(centres: np.ndarray) -> np.ndarray:
    """Return coefficients mapping ``[1, x]`` to ``|x - c|^2 - |x|^2`` for each centroid ``c``."""
    return np.column_stack([(centres**2).sum(axis=1), -2 * centres])
