"""The whole exploration in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnull, struct

from trackcast.functions.scalar import band
from trackcast.operators.cells import pre_aggregate
from trackcast.operators.groups import table_counts
from trackcast.operators.profiling import distribution_summary, with_cohort
from trackcast.plans.exploration import artists, genres, hits, popularity
from trackcast.plans.songs import (
    ARTIST,
    AUDIO,
    GENRE,
    LABEL,
    rename_count_columns,
    read_named_songs,
)
from trackcast.sources.store import write_table
from trackcast.sources.tables import Source, read_catalogue
from trackcast.workspace import parallel_map, resolve_output_dir, tidy, write_scratch

# Each finding, with the summary of the songs that is enough for it.
FINDINGS = {
    popularity.popularity_histogram: "by_traits",
    popularity.popularity_correlations: "by_traits",
    genres.genre_anova: "by_genre",
    genres.extreme_genres: "by_genre",
    hits.top_decile_contrast: "by_cohort",
    hits.hit_formula_coverage: "by_cohort",
    hits.duration_bands: "by_cohort",
    artists.prolific_artists: "by_artist",
    artists.extreme_artist_contrast: "by_artist",
    popularity.zero_popularity_audit: "by_traits",
}


def headline_figures(spark: SparkSession, source: Source) -> DataFrame:
    """One row: the size of the catalogue and the outline of its popularity."""
    catalogue = read_catalogue(spark, source)
    songs = read_named_songs(spark, catalogue)
    return _compute_headline_metrics(catalogue, songs, songs)


@tidy
def exploratory_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the table behind each finding under its name, and return the headline figures.

    The songs are scanned three times, each time into a summary that serves several findings.
    """
    catalogue = read_catalogue(spark, source)
    folder = resolve_output_dir(spark, output)
    songs = read_named_songs(spark, catalogue)
    traits = [
        band("duration_ms", hits.LENGTH_EDGES, hits.LENGTH_BANDS),
        *hits.hit_formula_conditions(),
    ]
    plans = {
        "by_traits": pre_aggregate(songs, [LABEL], AUDIO, traits),
        "by_genre": pre_aggregate(songs, [GENRE, LABEL], genres.CONTRASTED),
        "by_artist": pre_aggregate(
            songs, [ARTIST], [LABEL, *artists.CONTRAST_FEATURES], [isnull(LABEL)]
        ),
    }
    summaries = dict(zip(plans, parallel_map(spark, write_scratch, plans.values())))
    summaries["by_cohort"] = with_cohort(summaries["by_traits"], LABEL)

    def store(job) -> DataFrame:
        return write_table(
            job(spark, summaries[FINDINGS[job]]), f"{folder}/{job.__name__}"
        )

    parallel_map(spark, store, FINDINGS)
    headlines = _compute_headline_metrics(
        catalogue, summaries["by_genre"], summaries["by_artist"]
    )
    return write_table(headlines, f"{folder}/headline_figures")


def _compute_headline_metrics(
    catalogue: DataFrame, with_genres: DataFrame, with_artists: DataFrame
) -> DataFrame:
    sizes = rename_count_columns(table_counts(with_genres, {"n_genres": GENRE}))
    outline = distribution_summary(with_genres, LABEL, below=25)
    return outline.withColumns(
        {
            "n_raw": catalogue.agg(count("*")).scalar(),
            "sizes": sizes.select(struct(*sizes.columns)).scalar(),
            "n_artists": with_artists.agg(count_distinct(ARTIST)).scalar(),
        }
    ).select("n_raw", "sizes.*", "n_artists", *outline.columns)
