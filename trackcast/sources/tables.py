"""Locate and read job inputs."""

import warnings
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    rint,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from trackcast.operators.joins import join_group_stats
from trackcast.sources import files
from trackcast.sources.csv import read_csv
from trackcast.sources.deliveries import read_delivery_folder
from trackcast.sources.keyed import KeyedTable
from trackcast.sources.schemas import SCHEMAS, SONG_COLUMNS, TRACKS
from trackcast.sources.store import AppendTable, VersionedFolder, write_table
from trackcast.workspace import write_scratch

Source = str | DataFrame

# DataFrames returned by read_catalogue, which need no revalidation when passed between jobs.
_catalogues: WeakSet[DataFrame] = WeakSet()


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``<table>.parquet`` file or folder in ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read raw CSV deliveries from a data folder's ``track_files`` table or a folder of CSVs."""
    if files.exists(spark, input_path(source, "track_files")):
        return read_input(spark, source, "track_files")
    return read_delivery_folder(spark, source)


def read_catalogue(
    spark: SparkSession, source: Source, quarantine_path: str | None = None
) -> DataFrame:
    """Read the song catalogue with the ``TRACKS`` schema and a unique ``row_id``.

    ``source`` is a DataFrame, a data folder with a ``tracks`` table, a CSV file or folder, a table
    written by another job, or a Parquet file or folder. Null and duplicate ids are reassigned.
    Malformed CSV records are dropped with a warning, and written to ``quarantine_path`` if given.
    """
    if isinstance(source, DataFrame) and source in _catalogues:
        return source
    catalogue = _open_catalogue(spark, source, quarantine_path)
    _catalogues.add(catalogue)
    return catalogue


def _open_catalogue(
    spark: SparkSession, source: Source, quarantine_path: str | None
) -> DataFrame:
    if isinstance(source, DataFrame):
        return _conform_to_schema(source)
    if files.exists(spark, input_path(source, "tracks")):
        return read_input(spark, source, "tracks")
    for path in (f"{source}/tracks.csv", source):
        if files.exists(spark, path) and _is_csv(spark, path):
            return _conform_to_schema(_read_csv_catalogue(spark, path, quarantine_path))
    keyed_table = KeyedTable(spark, source, ["row_id"])
    if keyed_table.version() is not None:
        return keyed_table.read().to(TRACKS)
    append_table = AppendTable(spark, source, TRACKS)
    if append_table.exists():
        return _conform_to_schema(append_table.read())
    folder = VersionedFolder(spark, source)
    return _conform_to_schema(
        spark.read.parquet(folder.latest() if folder.versions() else source)
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    has_csv_extension = path.lower().endswith((".csv", ".csv.gz"))
    return has_csv_extension or bool(files.find(spark, path, "*.{csv,csv.gz}"))


def _read_csv_catalogue(
    spark: SparkSession, path: str, quarantine_path: str | None
) -> DataFrame:
    """Parse the CSV once and stage it as Parquet, because jobs scan the catalogue several times.

    Tools that impute or omit values write integers as decimals, so integer song columns are read
    as doubles and rounded.
    """
    int_cols = [
        name for name in SONG_COLUMNS if isinstance(TRACKS[name].dataType, IntegralType)
    ]
    read_fields = [
        StructField(f.name, DoubleType()) if f.name in int_cols else f for f in TRACKS
    ]
    records = read_csv(spark, path, StructType(read_fields))
    rounded = {
        c: rint(c).try_cast(TRACKS[c].dataType)
        for c in int_cols
        if c in records.columns
    }
    records = write_scratch(records.withColumns(rounded))
    malformed_df = records.select("reason", "record").dropna(subset="reason")
    if quarantine_path:
        malformed_df = write_table(malformed_df, quarantine_path)
    if n_malformed := malformed_df.count():
        warnings.warn(f"Left out {n_malformed} damaged records of {path}", stacklevel=2)
    return records.filter(col("reason").isNull())


def _conform_to_schema(songs: DataFrame) -> DataFrame:
    """Cast to ``TRACKS``, fill missing columns with nulls, and reassign null or duplicate ids."""
    songs, row_id = songs.to(TRACKS), col("row_id")
    id_stats = songs.agg(
        count("*") - count_distinct(row_id), F.min(row_id), F.max(row_id)
    )
    n_invalid_ids, min_id, max_id = id_stats.first()
    if not n_invalid_ids:
        return songs

    # Materialize the row index so that generated ids are stable across scans.
    indexed_df = write_scratch(
        songs.withColumn("_place", monotonically_increasing_id() + 1)
    )
    row_index = col("_place")
    first_occurrences = indexed_df.groupBy("row_id").agg(
        when(count("*") > 1, F.min(row_index)).alias("_holder")
    )
    min_id, max_id = min_id or 0, max_id or 0
    new_id = max_id + row_index if max_id < 2**62 else min_id - row_index
    keeps_id = row_id.isNotNull() & (row_index == coalesce("_holder", row_index))
    joined_df = join_group_stats(
        indexed_df, first_occurrences.dropna(), "row_id", "_place"
    )
    return joined_df.withColumn("row_id", when(keeps_id, row_id).otherwise(new_id)).to(
        TRACKS
    )
