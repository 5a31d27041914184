"""Comparisons between songs in the top popularity decile and the rest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackcast.operators import profiling
from trackcast.operators.columns import melt
from trackcast.operators.quantiles import box_stats
from trackcast.plans.songs import AUDIO, LABEL, rename_count_columns, read_named_songs
from trackcast.sources.tables import Source
from trackcast.workspace import materialize, tidy

# Duration bucket labels and their boundaries in milliseconds.
LENGTH_BANDS = ("under_2", "2_to_3", "3_to_4", "4_to_5", "5_to_6", "6_plus")
LENGTH_EDGES = tuple(minutes * 60_000 for minutes in (2, 3, 4, 5, 6))


def top_decile_contrast(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the mean of each audio feature between the top decile and the rest."""
    return profiling.top_quantile_contrast(
        read_named_songs(spark, source), LABEL, AUDIO
    )


def hit_formula_conditions() -> list[Column]:
    """Return the predicates of the hypothesized hit formula: has vocals, loud and danceable."""
    return [
        col("instrumentalness") < 0.1,
        col("loudness") > -6,
        col("danceability") > 0.6,
    ]


def hit_formula_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the top-decile and other songs that have vocals or match the full hit formula."""
    has_vocals, is_loud, is_danceable = hit_formula_conditions()
    rules = {
        "any": lit(True),
        "vocals": has_vocals,
        "formula": has_vocals & is_loud & is_danceable,
    }
    return rename_count_columns(
        profiling.rule_coverage(read_named_songs(spark, source), LABEL, rules)
    )


def duration_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize popularity and the distribution of top-decile songs by duration bucket."""
    songs = read_named_songs(spark, source)
    return rename_count_columns(
        profiling.bucket_summary(
            songs, "duration_ms", LENGTH_EDGES, LENGTH_BANDS, LABEL
        )
    )


@tidy
def cohort_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute loudness and danceability box plot statistics for the top decile and the rest."""
    songs = profiling.with_cohort(read_named_songs(spark, source), LABEL)
    unpivoted = melt(songs, ["cohort"], ["loudness", "danceability"])
    return materialize(box_stats(unpivoted, ["cohort", "feature"], "value"))
