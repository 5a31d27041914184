"""Song features derived from genre and artist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackcast.operators.encoding import (
    TargetEncoding,
    build_label_index,
    label_encode,
    out_of_fold_encode,
)
from trackcast.operators.groups import add_group_deviations
from trackcast.operators.imputation import mean_impute
from trackcast.operators.reputation import STATISTICS, with_reputation
from trackcast.operators.splits import (
    TEST,
    TRAIN,
    assign_folds,
    holdout_split,
    filter_split,
    three_way_split,
)
from trackcast.plans.songs import (
    ARTIST,
    AUDIO_SPLIT,
    FOLDS,
    GENRE,
    ID,
    LABEL,
    MARKET_HOLDOUT,
    read_named_songs,
)
from trackcast.sources.store import write_table
from trackcast.sources.tables import Source
from trackcast.workspace import resolve_output_dir

# Audio features that are more informative relative to the genre than as absolute values.
GENRE_RELATIVE = ("loudness", "energy", "tempo", "danceability")
RELATIVE_FEATURES = tuple(f"{name}_genre_rel" for name in GENRE_RELATIVE)
REPUTATION_FEATURES = tuple(
    f"{key}_{name}" for key in (ARTIST, GENRE) for name in STATISTICS
)


def genre_relative_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each song's deviation from its genre in loudness, energy, tempo and danceability."""
    songs = add_group_deviations(
        read_named_songs(spark, source), GENRE, GENRE_RELATIVE, "genre_rel"
    )
    return songs.select(ID, *RELATIVE_FEATURES)


def genre_codes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Label-encode genres and write the mapping to ``genre_codes`` for reuse on new data."""
    songs = read_named_songs(spark, source)
    genre_index = write_table(
        build_label_index(songs, GENRE),
        f"{resolve_output_dir(spark, output)}/genre_codes",
    )
    return label_encode(songs.select(ID, GENRE), GENRE, "genre_encoded", genre_index)


def reputation_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return artist and genre popularity statistics per song, fit on the training split only."""
    songs = holdout_split(read_named_songs(spark, source), ID, MARKET_HOLDOUT)
    enriched = with_reputation(
        songs, [ARTIST, GENRE], LABEL, fit_on=filter_split(songs, TRAIN)
    )
    return enriched.select(ID, "split", *REPUTATION_FEATURES)


def with_mean_filled_label(songs: DataFrame) -> DataFrame:
    """Add a three-way split and a ``label`` column with zeros imputed by the training mean.

    Missing labels in the test split are left as null.
    """
    songs = three_way_split(songs, ID, AUDIO_SPLIT).withColumn("label", col(LABEL))
    return mean_impute(
        songs, "label", filter_split(songs, TRAIN), only=col("split") != TEST
    )


def fit_genre_means(songs: DataFrame) -> TargetEncoding:
    """Fit a target encoder that adds ``genre_encoded``, the mean training ``label`` per genre."""
    return TargetEncoding.fit(
        filter_split(songs, TRAIN), GENRE, "label", "genre_encoded"
    )


def with_genre_mean(songs: DataFrame) -> DataFrame:
    """Add ``genre_encoded``, fitting the encoder on the training split of ``songs``."""
    return fit_genre_means(songs).transform(songs)


def genre_target_encoding(spark: SparkSession, source: Source) -> DataFrame:
    """Impute zero labels with the training mean, then target-encode the genre."""
    songs = with_genre_mean(with_mean_filled_label(read_named_songs(spark, source)))
    return songs.select(ID, "split", "label", "imputed", "genre_encoded")


def out_of_fold_encoding(spark: SparkSession, source: Source) -> DataFrame:
    """Encode artist and genre with out-of-fold means to prevent target leakage."""
    songs = assign_folds(read_named_songs(spark, source), ID, FOLDS)
    return out_of_fold_encode(songs, [ARTIST, GENRE], LABEL, FOLDS).select(
        ID,
        "fold",
        "artists_mean",
        "artists_count",
        "track_genre_mean",
        "track_genre_count",
    )
