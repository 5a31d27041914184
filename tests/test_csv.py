import csv
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from tests.made_up import EDGE_CASE_TEXTS, make_song, write_tables
from tests.support import collect_column, collect_sorted_rows
from trackcast.plans.exploration.report import headline_figures
from trackcast.plans.upkeep import exports
from trackcast.sources.csv import read_csv
from trackcast.sources.schemas import TRACKS
from trackcast.sources.store import read_table, write_table
from trackcast.sources.tables import read_catalogue

HEADER = "artists,album_name,track_name,popularity,energy,explicit"


def test_export_round_trips_edge_case_text_in_spark_and_python_readers(spark, tmp_path):
    titles = [
        *EDGE_CASE_TEXTS[1:],
        "\\",
        '""',
        "a\rb",
        "a\r\nb",
        "\n",
        "\\N",
        "a\0b",
        "x" * 9000,
    ]
    songs = [
        make_song(index, track_name=text, track_genre=text)
        for index, text in enumerate(titles)
    ]
    folder = write_tables(tmp_path, tracks=songs)
    exported = exports.export_without_zeros(spark, folder, f"{tmp_path}/out")
    assert (
        collect_column(exported, "track_name")
        == collect_column(exported, "track_genre")
        == titles
    )
    (part_path,) = tmp_path.glob("out/without_zeros/*.csv")
    with open(part_path, newline="", encoding="utf-8") as csv_file:
        assert [row["track_genre"] for row in csv.DictReader(csv_file)] == titles


def test_new_export_replaces_previous_export(spark, tmp_path):
    for row_id in (1, 2):
        songs = spark.createDataFrame([make_song(row_id)], TRACKS)
        exports.export_without_zeros(spark, songs, str(tmp_path))
    assert collect_column(
        read_catalogue(spark, f"{tmp_path}/without_zeros"), "row_id"
    ) == [2]
    raw_df = spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
    assert collect_column(raw_df, "row_id") == ["2"]


def test_imputed_export_is_readable_as_catalogue(spark, tmp_path):
    labels = [0, 10, 11, 11]
    songs = [
        make_song(row_id, popularity=label, artists="NA")
        for row_id, label in enumerate(labels)
    ]
    exports.export_knn_imputed(
        spark, spark.createDataFrame(songs, TRACKS), str(tmp_path)
    )
    catalogue = read_catalogue(spark, f"{tmp_path}/knn_imputed")
    assert collect_column(catalogue, "popularity") == [11, 10, 11, 11]
    assert collect_column(catalogue, "artists") == ["NA"] * 4


def test_generates_missing_row_ids_for_csv_catalogue(spark, tmp_path):
    text = f"\ufeff,{HEADER}\r\n0,a,b,c,5,nan,True\r\n1,NA,b,c,6,0.5,False\r\n"
    (tmp_path / "tracks.csv").write_bytes(text.encode())
    songs = read_catalogue(spark, str(tmp_path))
    assert (
        songs.columns == TRACKS.names and len(set(collect_column(songs, "row_id"))) == 2
    )
    assert collect_sorted_rows(
        songs, "popularity", "artists", "explicit", "tempo", "energy"
    ) == [
        (5, "a", True, None, None),
        (6, None, False, None, 0.5),
    ]


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "songs.csv").write_text(
        HEADER + '\n"a, ""b""",12" mix,c,5,0.5,true' * 300_000
    )
    records = read_csv(spark, f"{tmp_path}/songs.csv", TRACKS)
    partition_counts = collect_sorted_rows(
        records.groupBy("artists", "album_name", spark_partition_id()).count()
    )
    assert len(partition_counts) > 1 and {row[:2] for row in partition_counts} == {
        ('a, "b"', '12" mix')
    }
