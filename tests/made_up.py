"""Small test tables. All names, values and malformed records are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trackcast.plans.songs import UNIT_SCORES
from trackcast.sources.schemas import SCHEMAS, SONG_COLUMNS, TRACKS

START = datetime(2025, 2, 1)
HOT_ARTIST = "Everybody"

# Near-identical strings, delimiters and Unicode text that must stay distinct and intact. The last
# two sort in the opposite order in UTF-16.
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "NA",
        "None",
        "a,b",
        "a, b,",
        "a;b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
    ),
    *(
        "caf\u00e9",
        "cafe\u0301",
        "Caf\u00e9",
        "caf\u00e9 ",
        "#tag\t",
        "\uff5e",
        "\U0001f3b5",
    ),
)
EDGE_CASE_VALUES = {
    **dict.fromkeys(
        ("artists", "album_name", "track_name", "track_genre"), EDGE_CASE_TEXTS
    ),
    **dict.fromkeys(
        UNIT_SCORES, (0.0, -0.0, 0.1, 0.5, 0.6, 1.0, 1.02, -1e-6, math.nan, -math.inf)
    ),
    "popularity": (-1, 25, 70, 71, 100, 101),
    "duration_ms": (0, 120_000, 179_999, 180_000, 240_000, 240_001, 7_000_000),
    "loudness": (-6.0, 0.0, math.nan, math.inf),
    "tempo": (0.0, math.nan),
}


def make_song(row_id: int, **overrides) -> dict:
    """Build a complete catalogue row from default values and ``overrides``."""
    defaults = {
        "row_id": row_id,
        "artists": "Someone",
        "album_name": "An Album",
        "track_name": "A Song",
        "popularity": 50,
        "duration_ms": 200_000,
        "explicit": False,
        **dict.fromkeys(UNIT_SCORES, 0.3),
        "key": 1,
        "loudness": -8.0,
        "mode": 1,
        "tempo": 120.0,
        "time_signature": 4,
        "track_genre": "rock",
    }
    return {**defaults, **overrides}


def make_edge_case_song(row_id: int, rng: random.Random) -> dict:
    """Generate a song whose popularity depends on its genre, artist and energy.

    An edge-case value and a null may each be injected at random.
    """
    genre = rng.randrange(16)
    artist = max(0, rng.randrange(-40, 80))
    scores = {name: round(rng.betavariate(1 + genre % 4, 2), 2) for name in UNIT_SCORES}
    base_popularity = (
        2 * genre + artist * 7 % 40 + 20 * scores["energy"] + rng.uniform(1, 8)
    )
    row = make_song(
        row_id,
        artists=f"Artist {artist}" if artist else HOT_ARTIST,
        album_name=f"Album {artist}.{rng.randrange(3)}",
        track_genre=f"genre {genre}",
        popularity=0 if rng.random() < 0.12 else int(base_popularity),
        duration_ms=rng.randrange(60_000, 420_000),
        explicit=rng.random() < 0.2,
        key=rng.randrange(12),
        mode=rng.randrange(2),
        time_signature=3 + row_id % 3,
        loudness=round(-20 + 15 * scores["energy"] + rng.uniform(0, 4), 3),
        tempo=round(rng.uniform(60, 180), 3),
        **scores,
    )
    if rng.random() < 0.3:
        name = rng.choice(list(EDGE_CASE_VALUES))
        row[name] = rng.choice(EDGE_CASE_VALUES[name])
    if rng.random() < 0.2:
        row[rng.choice(SONG_COLUMNS)] = None
    return row


def make_edge_case_tables(n_songs: int = 900) -> dict[str, list[dict]]:
    """Generate all five tables with skewed artist and song keys, duplicates, ties and late rows."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        return START + timedelta(hours=24 * rng.randrange(12))

    def simulate_redelivery(rows: list[dict]) -> list[dict]:
        rows = [{**row, "sent_at": random_timestamp()} for row in rows]
        rows += rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    tracks = [make_edge_case_song(7 * index - 50, rng) for index in range(n_songs)]
    tracks += [
        make_song(10**12 + index, popularity=rng.randrange(3) * 30)
        for index in range(60)
    ]
    releases = [
        {**make_edge_case_song(10**9 + index, rng), "released_at": random_timestamp()}
        for index in range(120)
    ]
    ids = [row["row_id"] for row in tracks[:60] + releases[:40]] + [
        releases[0]["row_id"]
    ] * 50
    changes = [
        {
            **make_edge_case_song(rng.choice(ids), rng),
            "change_id": index,
            "changed_at": random_timestamp(),
        }
        for index in range(240)
    ]
    readings = [
        {
            "reading_id": index,
            "row_id": rng.choice(ids),
            "read_at": random_timestamp(),
            "popularity": rng.choice([None, 0, *range(20, 90, 7)]),
        }
        for index in range(600)
    ]
    texts = [csv_text(tracks[start : start + 40], rng) for start in range(0, 240, 40)]
    files = [
        {
            "file_id": index,
            "file_name": f"{index % 6}.csv",
            "sent_at": random_timestamp(),
            "csv_text": text,
        }
        for index, text in enumerate(
            [*texts, texts[0], texts[2], None, "", "row_id,artists"]
        )
    ]
    return {
        "tracks": tracks,
        "track_files": files,
        "new_tracks": simulate_redelivery(releases),
        "track_changes": simulate_redelivery(changes),
        "popularity_readings": simulate_redelivery(readings),
    }


def csv_text(songs: list[dict], rng: random.Random) -> str:
    """Render songs as CSV with random column order and line endings, and some malformed records."""
    header = [
        name for name in [*TRACKS.names, "note"] if name != rng.choice(["key", "note"])
    ]
    rng.shuffle(header)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header)
    for row in songs:
        record = {**row, "duration_ms": "3:41"} if rng.random() < 0.05 else row
        fields = [record.get(name) for name in header]
        writer.writerow(
            rng.choices([fields, fields[1:], [*fields, ""], []], [30, 1, 1, 1])[0]
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def write_part(
    folder: Path, table_name: str, rows: list[dict], part_index: int = 0
) -> None:
    """Write one Parquet part file to a table in ``folder``."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, path / f"part-{part_index}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_part(folder, table_name, tables.get(table_name, []))
    return str(folder)
