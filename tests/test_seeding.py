"""Tests for k-means initialization with scans shared across restarts, on synthetic data."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests.brute_force import assert_near_optimal_centres, best_kmeans_cost
from tests.support import (
    count_jobs,
    to_indexed_pandas,
    read_valid_songs,
    standardize_pandas,
)
from trackcast.operators import clustering
from trackcast.operators.clustering import Clusters
from trackcast.operators.seeding import init_centroids
from trackcast.plans.clusters import positions
from trackcast.plans.songs import SOUND, SOUND_AND_TEMPO


@pytest.fixture
def only_shared_scans(monkeypatch):
    monkeypatch.setattr(clustering, "_MOST_ROWS_PER_START", 0)
    monkeypatch.delattr(clustering, "_first_centres")


def get_initial_centres(spark, points, init_configs, blocks_per_partition=1):
    halves = np.array_split(np.asarray(points, float), 2)
    partitions = [
        [block.T for block in np.array_split(half, blocks_per_partition)]
        for half in halves
    ]
    blocks_rdd = spark.sparkContext.parallelize([[], *partitions], 3).flatMap(list)
    return init_centroids(blocks_rdd, init_configs)


def test_restarts_share_scans_on_large_table(spark):
    df = spark.sql("SELECT id row_id, sin(id) x, cos(id / 7) y FROM range(210000)")

    def count_fit_jobs(n_init):
        options = {"starts": n_init, "tolerance": np.inf}
        return count_jobs(spark, lambda: Clusters.fit(df, ["x", "y"], 4, **options))

    assert count_fit_jobs(10) <= count_fit_jobs(1) + 2


def test_initialization_selects_rare_points_among_duplicates(spark):
    distinct_points = [(0.1, 0.7), (0.1, 0.7001), (4.3, 5.9), (9.7, 9.1)]
    points = np.repeat(distinct_points, [1000, 1, 1, 1000], axis=0)
    for centroids in get_initial_centres(spark, points, [(4, 1), (4, -2), (9, 3)]):
        assert_array_equal(centroids, distinct_points)


def test_initialization_is_independent_of_other_restarts_and_block_size(spark):
    points = np.random.default_rng(1).normal(size=(3000, 3))
    seed1_centroids, seed2_centroids = get_initial_centres(
        spark, points, [(5, 1), (5, 2)]
    )
    assert seed1_centroids.shape == (5, 3) and not np.allclose(
        seed1_centroids, seed2_centroids
    )
    assert_allclose(get_initial_centres(spark, points, [(5, 2)], 7)[0], seed2_centroids)


def assert_valid_cluster_centres(data_dir, actual):
    """Assert that the centroids are near-optimal and return the songs with their ``cluster_id``."""
    songs = read_valid_songs(data_dir, SOUND_AND_TEMPO)
    centroids = np.stack(actual.groupby("cluster_id")["centre"].first())
    assert len(centroids) == 4
    points = standardize_pandas(songs[list(SOUND_AND_TEMPO)]).values
    return songs.assign(cluster_id=assert_near_optimal_centres(points, centroids))


def assert_near_optimal_clusters(songs, cluster_ids, k):
    """Assert that the cost of the ``k`` clusters is within 5% of the best reference k-means cost."""
    points = standardize_pandas(songs[list(SOUND)])
    assert cluster_ids.index.equals(points.index) and cluster_ids.nunique() == k
    offsets = points - points.groupby(cluster_ids).transform("mean")
    assert (offsets.values**2).sum() <= 1.05 * best_kmeans_cost(points.values, k)


def test_audio_clusters_are_near_optimal_with_shared_scans(
    spark, odd_data, only_shared_scans
):
    actual = to_indexed_pandas(positions.audio_clusters(spark, odd_data))
    assert_near_optimal_clusters(
        read_valid_songs(odd_data, SOUND), actual["cluster_id"], 5
    )
