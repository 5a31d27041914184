"""The first centres of many k-means starts, by k-means|| in scans that all starts share.

A start takes a random point. In each round, every point then becomes one of its candidates with a
chance in proportion to its squared distance from the earlier ones. The few candidates are weighted
by the points nearest to them, and condensed into centres.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
from pyspark import RDD

from trackcast.operators.points import (
    compute_cluster_sums,
    min_squared_distances,
    iter_distance_terms,
)
from trackcast.workspace import sum_of_partitions

# Sampling rounds, oversampling factor and local Lloyd iterations, matching MLlib's settings.
# A run with fewer than k candidates gets extra rounds.
_ROUNDS = 2
_DRAWS_PER_CENTRE = 2
_CONDENSING_STEPS = 30


def init_centroids(blocks: RDD, starts: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """Return k centroids for each ``(k, seed)`` pair, or all distinct points if there are fewer."""
    starts = [(k, seed % 2**64) for k, seed in starts]
    rngs = list(map(np.random.default_rng, starts))
    candidates = _sample_points(blocks, rngs)
    for round_idx in count():
        active = {
            run_idx: run_candidates
            for run_idx, run_candidates in enumerate(candidates)
            if round_idx < _ROUNDS or len(run_candidates) < starts[run_idx][0]
        }
        costs = (
            sum_of_partitions(partial(_compute_costs, active), blocks) if active else []
        )
        if not any(costs):
            break
        sampled = blocks.mapPartitionsWithIndex(
            partial(_draw, starts, round_idx, active, costs)
        )
        for run_idx, points in sampled.collect():
            candidates[run_idx] = np.unique(
                np.vstack([candidates[run_idx], points]), axis=0
            )
    return [
        _weighted_kmeans_plus_plus(run_candidates, cluster_sums[:, 0], k, rng)
        for run_candidates, cluster_sums, (k, _), rng in zip(
            candidates, compute_cluster_sums(blocks, candidates), starts, rngs
        )
    ]


def _sample_points(
    blocks: RDD, rngs: Sequence[np.random.Generator]
) -> list[np.ndarray]:
    sizes = blocks.mapPartitions(
        lambda partition: [sum(block.shape[1] for block in partition)]
    ).collect()
    offsets = np.cumsum([0, *sizes])
    global_indices = np.array([rng.integers(offsets[-1]) for rng in rngs])

    def select_points(
        part: int, partition: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_indices = global_indices - offsets[part]
        for block in partition:
            for run_idx in np.flatnonzero(
                (local_indices >= 0) & (local_indices < block.shape[1])
            ):
                yield run_idx, block.T[[local_indices[run_idx]]]
            local_indices -= block.shape[1]

    partition_ids = np.unique(
        offsets.searchsorted(global_indices, "right") - 1
    ).tolist()
    sampled = blocks.context.runJob(
        blocks.mapPartitionsWithIndex(select_points), list, partition_ids
    )
    return [point for _, point in sorted(sampled)]


def _compute_costs(
    candidates: dict[int, np.ndarray], blocks: Iterable[np.ndarray]
) -> np.ndarray:
    costs = np.zeros(len(candidates))
    for terms in iter_distance_terms(blocks):
        costs += [
            min_squared_distances(run_candidates, terms).sum()
            for run_candidates in candidates.values()
        ]
    return costs


def _draw(
    starts: Sequence[tuple[int, int]],
    done: int,
    candidates: dict[int, np.ndarray],
    costs: np.ndarray,
    part: int,
    blocks: Iterable[np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Sample new candidates from one partition, yielding ``(run index, points)`` pairs."""
    rngs = [
        np.random.default_rng([*starts[run_idx], done + 1, part])
        for run_idx in candidates
    ]
    for terms in iter_distance_terms(blocks):
        for (run_idx, run_candidates), cost, rng in zip(
            candidates.items(), costs, rngs
        ):
            weights = (
                _DRAWS_PER_CENTRE
                * starts[run_idx][0]
                * min_squared_distances(run_candidates, terms)
            )
            if (is_sampled := cost * rng.random(len(weights)) < weights).any():
                yield run_idx, terms[1:-1, is_sampled].T


def _weighted_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster one run's candidates with weighted k-means++ followed by Lloyd iterations."""
    points, weights = points[weights > 0], weights[weights > 0]
    if len(points) <= k:
        return points

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points - centroids[:, None]) ** 2).sum(axis=-1)

    selected_indices, sampling_weights = [], weights
    for _ in range(k):
        selected_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[selected_indices]).min(
            axis=0
        )
    centroids = points[selected_indices]
    for _ in range(_CONDENSING_STEPS):
        member_weights = weights * (
            squared_distances(centroids).argmin(axis=0) == np.arange(k)[:, None]
        )
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        np.divide(
            member_weights @ points,
            cluster_sizes,
            out=centroids,
            where=cluster_sizes > 0,
        )
    return centroids
