"""Explicit schemas for the catalogue and its feeds. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SONG_FIELDS = {
    "artists": StringType(),
    "album_name": StringType(),
    "track_name": StringType(),
    "popularity": IntegerType(),
    "duration_ms": LongType(),
    "explicit": BooleanType(),
    "danceability": DoubleType(),
    "energy": DoubleType(),
    "key": IntegerType(),
    "loudness": DoubleType(),
    "mode": IntegerType(),
    "speechiness": DoubleType(),
    "acousticness": DoubleType(),
    "instrumentalness": DoubleType(),
    "liveness": DoubleType(),
    "valence": DoubleType(),
    "tempo": DoubleType(),
    "time_signature": IntegerType(),
    "track_genre": StringType(),
}
_UNLABELLED_SONG_FIELDS = {
    name: dtype for name, dtype in _SONG_FIELDS.items() if name != "popularity"
}
_ID, _TIME = LongType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SONG_COLUMNS = tuple(_SONG_FIELDS)

TRACKS = _build_schema(row_id=_ID, **_SONG_FIELDS)

SCHEMAS = {
    "tracks": TRACKS,
    "track_files": _build_schema(
        file_id=_ID, file_name=StringType(), sent_at=_TIME, csv_text=StringType()
    ),
    "new_tracks": _build_schema(
        row_id=_ID, released_at=_TIME, sent_at=_TIME, **_UNLABELLED_SONG_FIELDS
    ),
    "track_changes": _build_schema(
        change_id=_ID, row_id=_ID, changed_at=_TIME, sent_at=_TIME, **_SONG_FIELDS
    ),
    "popularity_readings": _build_schema(
        reading_id=_ID,
        row_id=_ID,
        read_at=_TIME,
        sent_at=_TIME,
        popularity=IntegerType(),
    ),
}
