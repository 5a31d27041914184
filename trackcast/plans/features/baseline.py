"""Baseline model features: eight raw audio features and the label-encoded genre."""

from pyspark.sql import DataFrame, SparkSession

from trackcast.operators.columns import select_features
from trackcast.operators.encoding import label_encode
from trackcast.operators.splits import holdout_split
from trackcast.plans.songs import (
    BASELINE_HOLDOUT,
    GENRE,
    ID,
    LABEL,
    SOUND_AND_TEMPO,
    read_complete_songs,
)
from trackcast.sources.tables import Source

BASELINE_FEATURES = (*SOUND_AND_TEMPO, "duration_ms", "genre_encoded")


def add_baseline_split(songs: DataFrame) -> DataFrame:
    """Add the ``split`` column shared by all baseline models."""
    return holdout_split(songs, ID, BASELINE_HOLDOUT)


def baseline_features(
    songs: DataFrame, keep_cols: list[str], genre_index: DataFrame | None = None
) -> DataFrame:
    """Select ``keep_cols`` and the features, building ``genre_index`` from ``songs`` if omitted."""
    encoded = label_encode(songs, GENRE, "genre_encoded", genre_index)
    return select_features(encoded, BASELINE_FEATURES, keep_cols)


def baseline_feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the nine-feature baseline matrix. The genre encoding is fit across all splits."""
    return baseline_features(
        add_baseline_split(read_complete_songs(spark, source)), [ID, "split", LABEL]
    )
