"""Training and holdout splits of the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from trackcast.operators.splits import (
    assign_folds,
    exact_holdout_split,
    exact_three_way_split,
    stable_split,
)
from trackcast.plans.songs import (
    AUDIO_SPLIT,
    BASELINE_HOLDOUT,
    FOLDS,
    ID,
    MARKET_HOLDOUT,
    read_named_songs,
)
from trackcast.sources.store import write_table
from trackcast.sources.tables import Source
from trackcast.workspace import resolve_output_dir


def stable_splits_and_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each song a fold and per-study splits that remain stable as the catalogue grows."""
    splits = read_named_songs(spark, source).select(
        ID,
        stable_split(ID, (1 - MARKET_HOLDOUT, MARKET_HOLDOUT)).alias("market_split"),
        stable_split(ID, (1 - BASELINE_HOLDOUT, BASELINE_HOLDOUT)).alias(
            "baseline_split"
        ),
        stable_split(ID, AUDIO_SPLIT).alias("audio_split"),
    )
    return assign_folds(splits, ID, FOLDS)


def holdout_split(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an exact 80/20 train/test split to ``sets``, partitioned by split."""
    songs = exact_holdout_split(read_named_songs(spark, source), ID, BASELINE_HOLDOUT)
    return _write_splits(songs, output).select(ID, "split")


def three_way_split(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an exact 70/15/15 train/validation/test split to ``sets`` with three training folds."""
    songs = exact_three_way_split(read_named_songs(spark, source), ID, 0.3, 0.5, FOLDS)
    return _write_splits(songs, output).select(ID, "split", "fold")


def _write_splits(songs: DataFrame, output: str | None) -> DataFrame:
    path = f"{resolve_output_dir(songs.sparkSession, output)}/sets"
    return write_table(songs, path, partition_by=["split"])
