import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import desc

from tests.brute_force import assert_near_optimal_centres, pairwise_distances
from tests.support import (
    count_jobs,
    to_indexed_pandas,
    collect_sorted_rows,
    read_valid_songs,
    standardize_pandas,
)
from trackcast.operators.clustering import Clusters, centroid_distances, fit_clusterings
from trackcast.operators.vectors import feature_vector, fixed_layout
from trackcast.plans.clusters import positions
from trackcast.plans.songs import SOUND, SOUND_AND_TEMPO, read_named_songs
from trackcast.sources.store import read_table


def make_points_df(spark, points):
    rows = [
        (row_id, *point)
        for row_id, point in enumerate(np.asarray(points, float).tolist())
    ]
    return spark.createDataFrame(rows, "row_id long, x double, y double")


def cluster_sizes(spark, points, k, **options):
    df = make_points_df(spark, points)
    assigned = Clusters.fit(df, ["x", "y"], k, **options).assign(df)
    return sorted(size for _, size in assigned.groupBy("cluster_id").count().collect())


def test_finds_small_cluster_in_imbalanced_data(spark):
    rng = np.random.default_rng(2)
    sizes = {(0, 0): 81_000, (9, 0): 9_000, (0, 90): 10}
    blobs = [rng.normal(centre, 0.3, (size, 2)) for centre, size in sizes.items()]
    assert cluster_sizes(spark, np.vstack(blobs), 3) == [10, 9_000, 81_000]


def test_unique_point_among_duplicates_gets_its_own_cluster(spark):
    points = [(0, 0)] * 1000 + [(9, 9)] * 1000 + [(4, 5)]
    assert cluster_sizes(spark, points, 3) == [1, 1000, 1000]


def test_warns_when_fit_does_not_converge(spark):
    with pytest.warns(RuntimeWarning, match="2 of 2 k-means starts did not settle"):
        cluster_sizes(
            spark, np.random.default_rng(3).random((500, 2)), 6, starts=2, max_steps=2
        )


def test_restarts_share_scans_in_each_iteration(spark):
    df = make_points_df(spark, np.random.default_rng(5).normal(size=(6_000, 2)))

    def count_fit_jobs(n_starts):
        options = {"starts": n_starts, "tolerance": 0, "max_steps": 20}
        with pytest.warns(
            RuntimeWarning, match=f"{n_starts} of {n_starts} k-means starts"
        ):
            return count_jobs(
                spark, lambda: Clusters.fit(df, ["x", "y"], 12, **options)
            )

    assert count_fit_jobs(4) - count_fit_jobs(1) < 3 * 10


def test_batched_restarts_match_independent_kmeans_fits(spark, monkeypatch):
    monkeypatch.setattr("trackcast.operators.vectors._FULL_PARTITION_ROWS", 300)
    df = make_points_df(spark, np.random.default_rng(6).random((900, 2)))
    cols = ["x", "y"]
    clusterings = fit_clusterings(df, cols, [3, 5], starts=2, seed=7)
    scaled_df = clusterings[0].scaler.transform(df)
    points = fixed_layout(
        scaled_df, 900, "row_id", feature_vector(cols).alias("features")
    )
    for k, clusters in zip([3, 5], clusterings):
        reference_models = [
            KMeans(k=k, seed=seed, maxIter=300, tol=0.01).fit(points) for seed in (7, 8)
        ]
        best_model = min(reference_models, key=lambda model: model.summary.trainingCost)
        assert_allclose(
            clusters.centres, sorted(map(list, best_model.clusterCenters())), atol=1e-12
        )


def test_fewer_points_than_clusters(spark):
    assert cluster_sizes(spark, [(1, 1)] * 3 + [(2, 1)], 5) == [1, 3]
    distances = centroid_distances(make_points_df(spark, [(1, 1)]), ["x", "y"], 3, "d")
    assert collect_sorted_rows(distances, "d_0", "d_1", "d_2") == [(0, 0, 0)]


def test_centres_converge_on_full_dataset_regardless_of_partitioning(spark, small_data):
    songs = read_named_songs(spark, small_data, having=SOUND)
    baseline = Clusters.fit(songs, SOUND, 5)
    points = standardize_pandas(read_valid_songs(small_data, SOUND)[list(SOUND)])
    assert_near_optimal_centres(points.values, baseline.centres)
    shuffled = songs.repartition(5).sortWithinPartitions(desc("tempo"))
    assert_allclose(Clusters.fit(shuffled, SOUND, 5).centres, baseline.centres)


def test_audio_clusters(spark, odd_data):
    points = standardize_pandas(read_valid_songs(odd_data, SOUND)[list(SOUND)])
    actual = to_indexed_pandas(positions.audio_clusters(spark, odd_data))
    centres = [
        trilaterate_centre(points.loc[members.index].values, members["distance"].values)
        for _, members in actual.groupby("cluster_id")
    ]
    assert len(centres) == 5
    assert (
        assert_near_optimal_centres(points.values, centres).tolist()
        == actual["cluster_id"].tolist()
    )


def test_audio_profile_distances(spark, odd_data):
    points = standardize_pandas(read_valid_songs(odd_data, SOUND)[list(SOUND)]).values
    actual = to_indexed_pandas(
        positions.audio_profile_distances(spark, odd_data)
    ).values
    assert actual.shape == (len(points), 8)
    assert_near_optimal_centres(
        points, [trilaterate_centre(points, distances) for distances in actual.T]
    )


def trilaterate_centre(points, distances):
    """Solve for the unique centre that lies at the given distances from ``points``."""
    design_matrix = np.column_stack([-2 * points, np.ones(len(points))])
    centre = np.linalg.lstsq(design_matrix, distances**2 - (points**2).sum(axis=1))[
        0
    ][:-1]
    assert_allclose(pairwise_distances(points, [centre])[:, 0], distances, atol=1e-8)
    return centre


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_super_genres(spark, request, data):
    folder = request.getfixturevalue(data)
    songs = read_valid_songs(folder)
    actual = to_indexed_pandas(positions.super_genres(spark, folder))
    genre_means = songs.groupby("track_genre")[list(SOUND_AND_TEMPO)].mean().dropna()
    assert (
        actual["super_genre"]
        .notna()
        .equals(songs["track_genre"].isin(genre_means.index))
    )
    genre_mapping = (
        actual.dropna()
        .drop_duplicates()
        .set_index("track_genre", verify_integrity=True)
    )
    points = standardize_pandas(genre_means)
    assignments = genre_mapping.loc[genre_means.index, "super_genre"]
    centres = points.groupby(assignments).mean().values
    assert len(centres) == 12
    assert (
        assert_near_optimal_centres(points.values, centres, slack=1.15).tolist()
        == assignments.tolist()
    )


def assert_grid(actual, songs, **axes):
    keys = ["cluster_id", *axes]
    expected = songs.assign(**axes).groupby(keys)["popularity"].agg(["size", "mean"])
    cells = to_indexed_pandas(actual, keys)[["n_songs", "mean_popularity"]]
    assert_allclose(cells.reset_index(), expected.reset_index())


@pytest.mark.parametrize("data", ["odd_data", "small_data"])
def test_principal_components(spark, request, data):
    folder = request.getfixturevalue(data)
    points = standardize_pandas(
        read_valid_songs(folder, SOUND_AND_TEMPO)[sorted(SOUND_AND_TEMPO)]
    ).values
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    assert_allclose(
        to_indexed_pandas(positions.pca_projection(spark, folder)),
        points @ axes.T,
        atol=1e-9,
    )
    loadings = to_indexed_pandas(
        positions.pca_loadings(spark, folder), ["component", "feature"]
    )
    assert_allclose(loadings["loading"].unstack(), axes, atol=1e-9)
    assert_allclose(
        loadings["variance_share"],
        (singular_values**2 / (singular_values**2).sum())[:2].repeat(7),
    )
