"""CSV exports of the cleaned catalogue for analysis in external tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trackcast.operators.columns import drop_sentinel_rows
from trackcast.operators.imputation import knn_impute
from trackcast.plans.songs import (
    ID,
    LABEL,
    NEIGHBOURS,
    SOUND_AND_TEMPO,
    read_named_songs,
)
from trackcast.sources import files
from trackcast.sources.csv import read_written_csv, write_csv
from trackcast.sources.tables import Source
from trackcast.workspace import resolve_output_dir, tidy


@tidy
def export_without_zeros(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export songs with a known, non-zero popularity to ``without_zeros``."""
    return _export(
        drop_sentinel_rows(read_named_songs(spark, source), LABEL),
        output,
        "without_zeros",
    )


@tidy
def export_knn_imputed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all songs to ``knn_imputed``, imputing missing popularity by audio KNN (k=10)."""
    songs = knn_impute(
        read_named_songs(spark, source), LABEL, SOUND_AND_TEMPO, k=NEIGHBOURS
    )
    return _export(songs, output, "knn_imputed").select(ID, LABEL, "imputed")


def _export(songs: DataFrame, output: str | None, name: str) -> DataFrame:
    """Replace the ``name`` directory with a CSV export of ``songs`` and read it back.

    The write is staged and moved into place only once complete. Any previous export is archived
    in ``_other_exports``, which Spark and Hadoop readers skip because of the leading underscore.
    """
    spark = songs.sparkSession
    output_dir = resolve_output_dir(songs.sparkSession, output)
    export_path = f"{output_dir}/{name}"
    version_prefix = f"{output_dir}/_other_exports/{name}-{uuid.uuid4().hex[:12]}"
    write_csv(songs, f"{version_prefix}-unfinished")
    if files.exists(spark, export_path):
        files.move(spark, export_path, f"{version_prefix}-earlier")
    files.move(spark, f"{version_prefix}-unfinished", export_path)
    return read_written_csv(spark, export_path, songs.schema)
