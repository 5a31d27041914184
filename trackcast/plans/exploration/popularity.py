"""Popularity analysis: distribution, data quality and correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from trackcast.functions.scalar import bin_index
from trackcast.operators import profiling
from trackcast.operators.columns import quadrant
from trackcast.operators.groups import segment_summary
from trackcast.operators.quantiles import compute_bin_edges
from trackcast.operators.ranking import top_categories_per_group
from trackcast.plans.songs import (
    ARTIST,
    AUDIO,
    GENRE,
    LABEL,
    LABEL_RANGE,
    MOODS,
    SOUND_AND_TEMPO,
    SUMMARY_AUDIO,
    UNIT_SCORES,
    rename_count_columns,
    read_named_songs,
)
from trackcast.sources.schemas import SONG_COLUMNS
from trackcast.sources.store import create_small_table
from trackcast.sources.tables import Source, read_catalogue
from trackcast.workspace import tidy

VALID_RANGES = {LABEL: LABEL_RANGE, **dict.fromkeys(UNIT_SCORES, (0, 1))}
FACTORS = (ARTIST, "album_name", "explicit", "key", "mode", "time_signature")


def catalogue_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing and out-of-range values of each column, before any row is dropped."""
    return profiling.column_quality(
        read_catalogue(spark, source), SONG_COLUMNS, VALID_RANGES
    )


def popularity_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of songs in 20 equal-width popularity bins from 0 to 100."""
    bins = profiling.histogram(
        read_named_songs(spark, source), LABEL, *LABEL_RANGE, bins=20
    )
    int_edges = {edge: col(edge).cast("int") for edge in ("lower_edge", "upper_edge")}
    return rename_count_columns(bins.withColumns(int_edges))


def popularity_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between each audio feature and popularity."""
    return profiling.label_correlations(read_named_songs(spark, source), LABEL, AUDIO)


def factor_anova(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the popularity variance explained by artist, album and other categorical factors."""
    return rename_count_columns(
        profiling.anova(read_named_songs(spark, source), FACTORS, LABEL)
    )


@tidy
def feature_pair_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the popularity variance explained by each feature pair and by its stronger feature.

    Features are binned into deciles. ``eta`` is the share of variance explained (eta squared).
    """
    songs = read_named_songs(spark, source, having=[LABEL, *SOUND_AND_TEMPO])
    bins = {
        name: sum([(col(name) > edge).cast("int") for edge in edges], lit(0))
        for name, edges in compute_bin_edges(songs, SOUND_AND_TEMPO, bands=10).items()
    }
    pairs = {f"{a}_with_{b}": (a, b) for a, b in combinations(sorted(bins), 2)}
    joint_bins = {pair: 10 * col(a) + col(b) for pair, (a, b) in pairs.items()}
    binned = songs.select(LABEL, *bins).withColumns(bins).withColumns(joint_bins)
    anova_df = profiling.anova(binned, [*bins, *pairs], LABEL)
    stats = {row.factor: row for row in anova_df.collect()}

    def compute_effects(pair: str) -> tuple:
        *feature_etas, pair_eta = [
            stats[factor].eta_squared for factor in (*pairs[pair], pair)
        ]
        gain = None if pair_eta is None else max(pair_eta - max(feature_etas), 0.0)
        return *pairs[pair], stats[pair].n_rows, *feature_etas, pair_eta, gain

    return create_small_table(
        spark,
        list(map(compute_effects, pairs)),
        "feature_a string, feature_b string, n_songs long, "
        "eta_a double, eta_b double, eta_pair double, gain double",
    )


def zero_popularity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare zero-popularity songs with the rest. Similar audio suggests zero means missing."""
    return rename_count_columns(
        profiling.sentinel_audit(read_named_songs(spark, source), LABEL, AUDIO)
    )


def duration_popularity_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Compute song count and mean loudness by minute (capped at 10) and 10-point popularity bin."""
    axes = {
        "minute_bin": bin_index(col("duration_ms") / 60_000, bins=11),
        "popularity_bin": bin_index(col(LABEL) / 10, bins=10),
    }
    songs = read_named_songs(spark, source, having=["duration_ms", LABEL])
    return rename_count_columns(profiling.interaction_grid(songs, axes, "loudness"))


def mood_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize popularity, audio features and the top three genres for each mood."""
    songs = read_named_songs(spark, source, having=["valence", "energy"]).withColumn(
        "mood", quadrant("valence", "energy", MOODS)
    )
    ranked_genres = sort_array(collect_list(struct("rank", GENRE)))[GENRE]
    top_genres = (
        top_categories_per_group(songs, "mood", GENRE, k=3)
        .groupBy("mood")
        .agg(ranked_genres.alias("top_genres"))
    )
    return (
        segment_summary(songs, "mood", LABEL, SUMMARY_AUDIO)
        .join(top_genres, "mood", "left")
        .withColumn("top_genres", coalesce("top_genres", array()))
        .drop("n_rows")
    )
