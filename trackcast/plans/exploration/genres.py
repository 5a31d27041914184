"""Popularity and audio feature analysis by genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    theta_sketch_estimate,
)

from trackcast.functions.aggregates import score_quantile, share
from trackcast.operators import profiling
from trackcast.operators.cells import Aggregates
from trackcast.operators.groups import group_means
from trackcast.operators.quantiles import box_stats
from trackcast.operators.ranking import top_and_bottom_groups, top_k
from trackcast.operators.sketches import (
    approx_quantiles,
    distinct_sketch,
    merged_sketch,
)
from trackcast.plans.songs import (
    ARTIST,
    AUDIO,
    GENRE,
    LABEL,
    SOUND_AND_TEMPO,
    rename_count_columns,
    read_named_songs,
)
from trackcast.sources.tables import Source
from trackcast.workspace import materialize, tidy

# Audio features used to compare the most and least popular genres.
CONTRASTED = ("loudness", "energy")


def genre_popularity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute song and artist counts and popularity mean, median and share below 25 per genre."""
    songs = read_named_songs(spark, source, having=[GENRE])
    # Count artists separately to avoid shuffling the median's buffer once per (genre, artist).
    artist_counts = songs.groupBy(GENRE).agg(count_distinct(ARTIST).alias("n_artists"))
    popularity_stats = songs.groupBy(GENRE).agg(
        count("*").alias("n_songs"),
        avg(LABEL).alias("mean_popularity"),
        score_quantile(LABEL, 0.5).alias("median_popularity"),
        share(col(LABEL) < 25).alias("share_below_25"),
    )
    return popularity_stats.join(artist_counts, GENRE).select(
        GENRE,
        "n_songs",
        "n_artists",
        "mean_popularity",
        "median_popularity",
        "share_below_25",
    )


def genre_audio_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean audio features per genre, the input to super-genre clustering."""
    return rename_count_columns(
        group_means(read_named_songs(spark, source), GENRE, SOUND_AND_TEMPO)
    )


def genre_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate audio features with popularity per genre, where global trends may not hold."""
    songs = read_named_songs(spark, source, having=[GENRE])
    return profiling.label_correlations(songs, LABEL, AUDIO, keys=[GENRE])


def genre_anova(spark: SparkSession, source: Source) -> DataFrame:
    """Run a one-way ANOVA of popularity by genre, including the variance explained."""
    return rename_count_columns(
        profiling.anova(read_named_songs(spark, source), [GENRE], LABEL)
    ).drop("factor")


def extreme_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most and ten least popular genres with their mean loudness and energy."""
    songs = read_named_songs(spark, source)
    overall_mean = songs.agg(Aggregates(songs).mean(LABEL)).scalar()
    return top_and_bottom_groups(songs, GENRE, LABEL, CONTRASTED, k=10).select(
        "side",
        col("rank").alias("genre_rank"),
        GENRE,
        col("n_rows").alias("n_songs"),
        "mean_popularity",
        "mean_loudness",
        "mean_energy",
        (col("mean_popularity") - overall_mean).alias("gap_to_overall"),
    )


@tidy
def top_genre_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of popularity for the five most popular genres."""
    songs = read_named_songs(spark, source, having=[GENRE, LABEL])
    top_genres = top_k(
        group_means(songs, GENRE, [LABEL]), "popularity_mean", 5, tiebreak=GENRE
    )
    top_genre_songs = songs.join(broadcast(top_genres), GENRE, "left_semi")
    return materialize(box_stats(top_genre_songs, [GENRE], LABEL))


def genre_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the features where each genre deviates most above and below the catalogue mean."""
    profile = profiling.segment_profile(
        read_named_songs(spark, source), GENRE, LABEL, SOUND_AND_TEMPO
    )
    return profile.select(
        GENRE,
        "feature",
        col("segment_mean").alias("genre_mean"),
        "overall_mean",
        "deviation_pct",
        "feature_rank",
    )


def approx_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct artists and albums per genre, and distinct artists overall, in one scan."""
    sketches = materialize(
        read_named_songs(spark, source, having=[GENRE])
        .groupBy(GENRE)
        .agg(
            count("*").alias("n_songs"),
            distinct_sketch(ARTIST).alias("artists"),
            distinct_sketch("album_name").alias("albums"),
        )
    )
    total_artists = sketches.agg(theta_sketch_estimate(merged_sketch("artists")))
    return sketches.select(
        GENRE,
        "n_songs",
        theta_sketch_estimate("artists").alias("n_artists"),
        theta_sketch_estimate("albums").alias("n_albums"),
        total_artists.scalar().alias("all_artists"),
    )


def approx_genre_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles and the 90th percentile per genre, for box plots of large catalogues."""
    quantiles = {"q1": 0.25, "q2": 0.5, "q3": 0.75, "p90": 0.9}
    summaries = approx_quantiles(
        read_named_songs(spark, source, having=[GENRE]),
        keys=[GENRE],
        cols=[LABEL, "loudness", "danceability", "duration_ms"],
        probabilities=list(quantiles.values()),
        rank_error=0.002,
    )
    estimates = [
        col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summaries.select(GENRE, "feature", "n_values", *estimates)
