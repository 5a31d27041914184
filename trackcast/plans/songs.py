"""Column groups, row filters and split settings shared by the song jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackcast.operators.cells import is_pre_aggregated
from trackcast.operators.columns import drop_incomplete, null_non_finite
from trackcast.sources.tables import Source, read_catalogue
from trackcast.workspace import stage

ID = "row_id"
LABEL = "popularity"
LABEL_RANGE = (0, 100)
ARTIST = "artists"
GENRE = "track_genre"

# Required columns. Rows missing any of these are excluded from every analysis.
NAME_COLUMNS = ("artists", "album_name", "track_name")

# Audio features with an expected range of [0, 1].
UNIT_SCORES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# All numeric audio features.
AUDIO = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
)

# Features used for audio similarity, without and with tempo.
SOUND = (
    "danceability",
    "energy",
    "loudness",
    "acousticness",
    "instrumentalness",
    "valence",
)
SOUND_AND_TEMPO = (*SOUND, "tempo")

# Features reported alongside popularity in mood and cluster summaries.
SUMMARY_AUDIO = ("danceability", "energy", "loudness", "acousticness")

# Raw catalogue columns used directly by the audio model and the feature importance report.
PLAIN_INPUTS = (*[name for name in AUDIO if name != "liveness"], "explicit")

# Source columns for all model features.
MODEL_INPUTS = (ARTIST, GENRE, "explicit", *AUDIO)

# Moods by (valence, energy): both high, both low, only energy high, only valence high.
MOODS = ("happy", "sad", "angry", "chill")

# Holdout fractions for the market and baseline studies, and train/validation/test fractions
# for the audio study.
MARKET_HOLDOUT = 0.3
BASELINE_HOLDOUT = 0.2
AUDIO_SPLIT = (0.7, 0.15, 0.15)
FOLDS = 3

# Number of neighbours for KNN imputation of missing popularity.
NEIGHBOURS = 10


def read_named_songs(
    spark: SparkSession, source: Source, having: Sequence[str] = ()
) -> DataFrame:
    """Read songs with all ``NAME_COLUMNS`` and ``having`` populated, nulling non-finite values.

    Pre-aggregated input shared across reports is already filtered and is returned unchanged.
    """
    if isinstance(source, DataFrame) and is_pre_aggregated(source):
        return source
    return null_non_finite(
        drop_incomplete(read_catalogue(spark, source), (*NAME_COLUMNS, *having))
    )


def read_complete_songs(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ID, label and model inputs of catalogue rows with no missing required values.

    The filter reads nearly every column, so the result is staged to avoid repeating it per scan.
    """
    songs = drop_incomplete(
        read_catalogue(spark, source), (*NAME_COLUMNS, *MODEL_INPUTS, LABEL)
    )
    return stage(songs.select(ID, LABEL, *MODEL_INPUTS), ID)


def rename_count_columns(df: DataFrame) -> DataFrame:
    """Rename an operator's generic row count and share columns to their song-specific names."""
    return df.withColumnsRenamed({"n_rows": "n_songs", "row_share": "song_share"})
