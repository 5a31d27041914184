"""Song-level clustering and PCA projections based on audio features."""

from pyspark.sql import DataFrame, SparkSession

from trackcast.operators.clustering import cluster_rows
from trackcast.operators.components import PrincipalComponents, pca_project
from trackcast.plans.features.audio import (
    PROFILE_DISTANCES,
    fit_super_genres,
    with_profile_distances,
)
from trackcast.plans.features.market import SOUND_CLUSTERS
from trackcast.plans.songs import GENRE, ID, SOUND, SOUND_AND_TEMPO, read_named_songs
from trackcast.sources.store import create_small_table
from trackcast.sources.tables import Source


def audio_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each song's cluster and centroid distance, using the market model's five clusters."""
    songs = read_named_songs(spark, source, having=SOUND)
    return cluster_rows(songs, SOUND, SOUND_CLUSTERS).select(
        ID, "cluster_id", "distance"
    )


def audio_profile_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each song's distance to all eight audio profiles (soft clustering)."""
    songs = read_named_songs(spark, source, having=SOUND)
    return with_profile_distances(songs).select(ID, *PROFILE_DISTANCES)


def super_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each song to one of twelve super-genres (clusters of genres with similar audio)."""
    songs = read_named_songs(spark, source)
    return fit_super_genres(songs).attach(songs.select(ID, GENRE))


def pca_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each song's audio features onto the first two principal components."""
    songs = read_named_songs(spark, source, having=SOUND_AND_TEMPO)
    return pca_project(songs, SOUND_AND_TEMPO, k=2).select(ID, "pc1", "pc2")


def pca_loadings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loadings and explained variance ratios of the first two principal components."""
    songs = read_named_songs(spark, source, having=SOUND_AND_TEMPO)
    pca = PrincipalComponents.fit(songs, SOUND_AND_TEMPO, k=2)
    rows = [
        (component, feature, loading, share)
        for component, (loadings, share) in enumerate(
            zip(pca.loadings, pca.variance_shares), 1
        )
        for feature, loading in zip(SOUND_AND_TEMPO, loadings)
    ]
    schema = "component int, feature string, loading double, variance_share double"
    return create_small_table(spark, rows, schema)
