"""Standardization and quantile normalization of audio features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trackcast.operators.columns import bool_to_int
from trackcast.operators.scaling import QuantileMap, quantile_normalize, standardize
from trackcast.operators.sketches import approx_quantile_grid
from trackcast.operators.splits import TRAIN, holdout_split, filter_split
from trackcast.plans.songs import (
    AUDIO,
    ID,
    MARKET_HOLDOUT,
    PLAIN_INPUTS,
    read_named_songs,
)
from trackcast.sources.models import load_model, save_model
from trackcast.sources.tables import Source, read_input
from trackcast.workspace import resolve_output_dir


def standardized_audio(spark: SparkSession, source: Source) -> DataFrame:
    """Convert audio features to z-scores using the training mean and standard deviation."""
    songs = holdout_split(read_named_songs(spark, source), ID, MARKET_HOLDOUT)
    scaled = standardize(songs, AUDIO, fit_on=filter_split(songs, TRAIN))
    return scaled.select(ID, "split", *_alias_with_suffix(AUDIO, "z"))


def quantile_normalized_audio(spark: SparkSession, source: Source) -> DataFrame:
    """Convert columns with skew or ties to normal scores using exact training quantiles."""
    songs = holdout_split(
        bool_to_int(read_named_songs(spark, source), "explicit"), ID, MARKET_HOLDOUT
    )
    normalized = quantile_normalize(
        songs, PLAIN_INPUTS, fit_on=filter_split(songs, TRAIN)
    )
    return normalized.select(ID, "split", *_alias_with_suffix(PLAIN_INPUTS, "normal"))


def approx_quantile_landmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 1,000 quantiles per feature needed for normalization, in bounded memory."""
    return approx_quantile_grid(read_named_songs(spark, source), AUDIO).select(
        "feature",
        col("step").alias("landmark"),
        "n_values",
        col("value").alias("landmark_value"),
    )


def normalize_releases(spark: SparkSession, source: str, map_path: str) -> DataFrame:
    """Normalize new releases with a saved quantile map, without reading the catalogue."""
    quantile_map = load_model(spark, QuantileMap, map_path)
    releases = read_input(spark, source, "new_tracks").select(ID, *quantile_map.cols)
    normalized = quantile_map.transform(releases.dropDuplicates([ID]))
    return normalized.select(ID, *_alias_with_suffix(quantile_map.cols, "normal"))


def approx_normalized_new_tracks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit an approximate ``quantile_map`` on the catalogue, save it and normalize new releases."""
    map_path = f"{resolve_output_dir(spark, output)}/quantile_map"
    save_model(
        spark, QuantileMap.sketch(read_named_songs(spark, source), AUDIO), map_path
    )
    return normalize_releases(spark, source, map_path)


def _alias_with_suffix(cols: Sequence[str], suffix: str) -> list[Column]:
    return [col(name).alias(f"{name}_{suffix}") for name in cols]
