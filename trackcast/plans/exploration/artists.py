"""Artist analysis, keyed by the full credit, so a collaboration counts as a separate artist."""

from pyspark.sql import DataFrame, SparkSession

from trackcast.operators.columns import prefix_columns
from trackcast.operators.profiling import extreme_group_contrast
from trackcast.operators.ranking import rank_largest_groups
from trackcast.operators.reputation import STATISTICS, compute_label_stats
from trackcast.plans.songs import ARTIST, LABEL, rename_count_columns, read_named_songs
from trackcast.sources.tables import Source

# Audio features used to compare the most and least popular artists.
CONTRAST_FEATURES = ("loudness", "danceability", "energy", "instrumentalness")


def artist_reputation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute song count, popularity mean and standard deviation, and hit rate per artist."""
    return as_artist_table(
        compute_label_stats(read_named_songs(spark, source), [ARTIST], LABEL)
    )


def as_artist_table(stats: DataFrame) -> DataFrame:
    """Select the per-artist statistics and prefix them to match the model feature names."""
    ordered = stats.select(ARTIST, "count", "mean", "std", "hit_rate")
    return prefix_columns(ordered, STATISTICS, ARTIST)


def prolific_artists(spark: SparkSession, source: Source) -> DataFrame:
    """Compare popularity across the 15 artists with the most songs (minimum 30 songs each)."""
    ranked = rank_largest_groups(
        read_named_songs(spark, source), ARTIST, LABEL, min_rows=30, pool=15, k=3
    )
    return rename_count_columns(ranked).withColumnRenamed("is_leader", "is_top_three")


def extreme_artist_contrast(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the audio features of the 15 most and 15 least popular artists."""
    return extreme_group_contrast(
        read_named_songs(spark, source), ARTIST, LABEL, CONTRAST_FEATURES, k=15
    )
