"""Evaluation and error analysis of the mean-popularity baselines that models should outperform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from trackcast.functions.aggregates import mae, share
from trackcast.functions.scalar import band
from trackcast.learning.evaluation import error_by_segment
from trackcast.operators.profiling import share_of_total
from trackcast.operators.ranking import top_k
from trackcast.operators.reputation import HIT_THRESHOLD, Reputation
from trackcast.operators.splits import TRAIN, VAL, holdout_split, filter_split
from trackcast.plans.songs import (
    ARTIST,
    GENRE,
    ID,
    LABEL,
    MARKET_HOLDOUT,
    read_named_songs,
)
from trackcast.sources.tables import Source
from trackcast.workspace import parallel_map

# Bucket labels and boundaries for an artist's training song count. Each edge starts a new bucket.
HISTORY_BANDS = ("0", "1", "2_to_9", "10_to_29", "30_plus")
HISTORY_EDGES = (1, 2, 10, 30)


def mean_predictor_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the overall, genre and artist mean predictors on the training and validation splits.

    The gap between splits shows the target leakage from including a song in its artist's mean.
    """
    predictors = [
        "overall_mean",
        col("track_genre_mean").alias("genre_mean"),
        col("artists_mean").alias("artist_mean"),
    ]
    songs = _with_training_stats(spark, source, [ARTIST, GENRE])
    predictions = songs.unpivot(["split", LABEL], predictors, "predictor", "prediction")
    scores = error_by_segment(predictions, ["predictor", "split"], LABEL)
    return scores.withColumnRenamed("n_rows", "n_songs").drop("bias")


def error_by_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the validation error of the artist mean predictor for each genre."""
    val_df = filter_split(_with_training_stats(spark, source, [ARTIST]), VAL)
    scores = error_by_segment(
        val_df.dropna(subset=GENRE), [GENRE], LABEL, "artists_mean"
    )
    return scores.withColumnRenamed("n_rows", "n_val")


def error_by_artist_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute validation MAE by the artist's training song count to measure cold-start error."""
    val_df = filter_split(_with_training_stats(spark, source, [ARTIST]), VAL)
    history_bucket = band("artists_count", HISTORY_EDGES, HISTORY_BANDS).alias(
        "history"
    )
    bucket_stats = val_df.groupBy(history_bucket).agg(
        count("*").alias("n_val"),
        count_distinct(ARTIST).alias("n_artists"),
        mae(LABEL, "artists_mean").alias("mae"),
    )
    val_share = share_of_total(col("n_val")).alias("val_share")
    return bucket_stats.select("history", "n_val", "n_artists", val_share, "mae")


def top_artists_holdout_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return validation metrics for the top 20 artists by training mean present in both splits."""
    songs = _split_songs(spark, source)
    training_label = when(col("split") == TRAIN, col(LABEL))
    artist_stats = songs.groupBy(ARTIST).agg(
        count(training_label).alias("n_train"),
        avg(training_label).alias("artists_mean"),
        share(training_label > HIT_THRESHOLD).alias("artists_hit_rate"),
        count_if(col("split") == VAL).alias("n_val"),
    )
    eligible_artists = artist_stats.filter((col("n_train") > 0) & (col("n_val") > 0))
    top_artists = top_k(
        eligible_artists, "artists_mean", 20, tiebreak=ARTIST, rank="artist_rank"
    )
    return (
        filter_split(songs, VAL)
        .join(broadcast(top_artists), ARTIST)
        .groupBy("artist_rank", *artist_stats.columns)
        .agg(avg(LABEL).alias("val_mean"), mae(LABEL, "artists_mean").alias("val_mae"))
    )


def _split_songs(spark: SparkSession, source: Source) -> DataFrame:
    return holdout_split(
        read_named_songs(spark, source, having=[LABEL]), ID, MARKET_HOLDOUT
    )


def _with_training_stats(
    spark: SparkSession, source: Source, keys: Sequence[str]
) -> DataFrame:
    """Add per-key training statistics and ``overall_mean``. Return no rows if that mean is null."""
    songs = _split_songs(spark, source)
    train_df = filter_split(songs, TRAIN)
    reputations = parallel_map(
        spark, lambda key: Reputation.fit(train_df, key, LABEL), keys
    )
    for reputation in reputations:
        songs = reputation.transform(songs)
    overall_mean = lit(reputations[0].overall_mean).cast("double")
    return songs.withColumn("overall_mean", overall_mean).dropna(subset="overall_mean")
