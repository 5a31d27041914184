"""Streaming results match batch results regardless of arrival order, batch size and restarts."""

from datetime import timedelta

import pytest

from tests.made_up import START, make_song, write_part
from tests.support import collect_sorted_rows
from trackcast.sources.keyed import KeyedTable
from trackcast.streaming import catalogue, readings


def test_forecast_batch_writes_only_affected_days(spark, tmp_path):
    days = [START + timedelta(days=day) for day in range(3)]
    write_part(tmp_path, "tracks", [make_song(99, popularity=40)])
    write_part(
        tmp_path,
        "new_tracks",
        [make_song(n, released_at=day) for n, day in enumerate(days)],
    )
    for part, ids in enumerate([(0, 1, 2), (1,)]):
        defaults = {"read_at": days[2], "popularity": 50}
        rows = [
            {"reading_id": 9 * part + row_id, "row_id": row_id, **defaults}
            for row_id in ids
        ]
        write_part(tmp_path, "popularity_readings", rows, part)
        errors_df = readings.stream_forecast_error(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert [row[1:] for row in collect_sorted_rows(errors_df)] == [
        (1, n, 10, -10) for n in (1, 2, 1)
    ]
    daily_table = KeyedTable(spark, f"{tmp_path}/out/daily_error", ["release_day"])
    assert collect_sorted_rows(daily_table.changed(2), "release_day") == [
        (days[1].date(),)
    ]


def test_csv_ingest_reads_new_files_from_directory(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("a", "b"):
        (input_dir / f"{name}.csv").write_text(
            f"artists,album_name,track_name\nx,y,{name}\n"
        )
        loaded_df = catalogue.stream_csv_ingest(
            spark, str(input_dir), f"{tmp_path}/out"
        )
    assert collect_sorted_rows(loaded_df, "file_name", "track_name") == [
        ("a.csv", "a"),
        ("b.csv", "b"),
    ]
    assert list(
        tmp_path.glob("out/checkpoint/state/**/*.sst")
    ), "state belongs in RocksDB"
