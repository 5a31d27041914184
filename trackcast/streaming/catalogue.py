"""Streaming jobs that keep the catalogue and its statistics up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from trackcast.operators.columns import drop_incomplete
from trackcast.operators.reputation import compute_label_stats
from trackcast.plans.songs import ARTIST, GENRE, ID, LABEL, NAME_COLUMNS
from trackcast.plans.upkeep.changes import StoredCatalogue
from trackcast.plans.upkeep.loading import accepted, rejected, song_records
from trackcast.sources.keyed import KeyedTable
from trackcast.sources.store import AppendTable, create_empty_table
from trackcast.sources.tables import read_catalogue
from trackcast.streaming.runner import (
    CATCH_UP,
    Pace,
    read_delivery_feed,
    read_feed,
    run_stream,
)
from trackcast.workspace import delete_intermediates, materialize, resolve_output_dir


def stream_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Ingest CSV deliveries, appending valid rows to ``catalogue`` and the rest to ``quarantine``.

    Redelivered files are deduplicated. The state store holds only the file name and content hash.
    """
    output_dir = resolve_output_dir(spark, output)
    feed = read_delivery_feed(spark, source, pace).withColumn(
        "digest", sha2("csv_text", 256)
    )
    empty_df = song_records(create_empty_table(spark, feed.schema))
    catalogue = AppendTable(
        spark, f"{output_dir}/catalogue", accepted(empty_df, "file_name").schema
    )
    quarantine = AppendTable(
        spark, f"{output_dir}/quarantine", rejected(empty_df).schema
    )

    def ingest_batch(batch_df: DataFrame, version: int) -> None:
        records = materialize(song_records(batch_df))
        quarantine.append(rejected(records), version)
        catalogue.append(accepted(records, "file_name"), version)
        delete_intermediates(records)

    run_stream(
        feed.dropDuplicates(["file_name", "digest"]), ingest_batch, output_dir, pace
    )
    return catalogue.read()


def stream_catalogue_upsert(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert the change feed into the stored ``catalogue`` and return the affected rows."""
    output_dir = resolve_output_dir(spark, output)
    catalogue = StoredCatalogue.open(output_dir, read_catalogue(spark, source))
    changes = read_feed(spark, source, "track_changes", pace)
    run_stream(changes, lambda batch_df, _: catalogue.merge(batch_df), output_dir, pace)
    return (
        catalogue.songs.read()
        .filter(col("change_id").isNotNull())
        .select(ID, "change_id", ARTIST, "track_name", GENRE, LABEL, "is_new")
    )


def stream_reputation(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain artist and genre popularity statistics in ``reputation`` as songs stream in."""
    output_dir = resolve_output_dir(spark, output)
    keys = ["key_type", "key_value"]
    songs = drop_incomplete(read_feed(spark, source, "tracks", pace), NAME_COLUMNS)
    unpivoted_df = songs.unpivot(LABEL, [ARTIST, GENRE], *keys).dropna(subset=keys)
    label_stats = compute_label_stats(unpivoted_df, keys, LABEL).select(
        *keys,
        col("count").alias("n_songs"),
        col("mean").alias("mean_popularity"),
        col("std").alias("std_popularity"),
        "hit_rate",
    )
    table = KeyedTable(spark, f"{output_dir}/reputation", keys)
    table.create(create_empty_table(spark, label_stats.schema))
    run_stream(label_stats, table.commit, output_dir, pace, mode="update")
    return table.read()
