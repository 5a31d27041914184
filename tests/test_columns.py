import math

import pytest

from tests.support import collect_column, physical_plan, collect_sorted_rows
from trackcast.operators import columns
from trackcast.operators.encoding import build_label_index, label_encode, one_hot
from trackcast.operators.groups import add_group_deviations
from trackcast.operators.imputation import mean_impute
from trackcast.operators.reputation import (
    finalize_label_stats,
    sum_additive_stats,
    to_additive_stats,
    with_reputation,
)
from trackcast.operators.splits import TRAIN, filter_split
from trackcast.plans.exploration.artists import artist_reputation
from trackcast.plans.features.encodings import with_genre_mean
from trackcast.plans.songs import MOODS


@pytest.fixture(scope="module")
def songs(spark):
    """Return seven songs with boundary values, after dropping two incomplete rows."""
    rows = [
        (1, "train", "A", "rock", 80, 0.9, 0.9, 0.0, 180_000),
        (2, "train", "A", "rock", 70, 0.5, 0.5, -20.0, 240_000),
        (3, "train", "A", "pop", 0, 0.6, 0.5, -10.0, 179_999),
        (4, "train", "B,C", "pop", 36, 0.5, 0.6, -40.0, 240_001),
        (5, "val", "A", "rock", 60, 0.2, 0.2, -10.0, 200_000),
        (6, "val", "D;E", "jazz", 0, 0.8, 0.1, -6.0, 200_000),
        (7, "val", "F,", "pop", 30, 0.7, None, -10.0, None),
        (8, "train", None, "pop", 99, 0.1, 0.1, -5.0, 200_000),
        (9, "train", "G", "pop", 99, math.nan, 0.1, -5.0, 200_000),
    ]
    col_names = "row_id split artists track_genre label energy valence loudness duration_ms".split()
    return columns.drop_incomplete(
        spark.createDataFrame(rows, col_names), ["artists", "energy"]
    )


def test_range_flag_bounds_are_inclusive(songs):
    flagged = columns.range_flag(songs, "duration_ms", 180_000, 240_000, "fits")
    assert collect_column(flagged, "fits") == [1, 1, 0, 0, 1, 1, 0]


def test_threshold_values_fall_in_lower_quadrants(songs):
    moods = songs.withColumn("mood", columns.quadrant("valence", "energy", MOODS))
    assert collect_column(moods, "mood") == [
        "happy",
        "sad",
        "angry",
        "chill",
        "sad",
        "angry",
        None,
    ]
    flags = columns.quadrant_flags(songs, "valence", "energy", MOODS)
    assert collect_column(flags, "angry") == [0, 0, 1, 0, 0, 1, 0]


def test_select_features_rejects_label_as_feature(songs):
    with pytest.raises(ValueError, match="label"):
        columns.select_features(songs, ["energy", "label"], keep=["row_id", "label"])


def test_deviations_are_relative_to_group_mean(songs):
    deviations = add_group_deviations(songs, "track_genre", ["loudness"])
    assert collect_column(deviations, "loudness_rel") == [10, -10, 10, -20, 0, 0, 10]


def test_one_hot_has_a_column_for_every_category(songs):
    encoded = one_hot(
        songs.select("row_id", "track_genre"), "track_genre", "is", ["jazz", "folk"]
    )
    assert encoded.columns == ["row_id", "is_jazz", "is_folk"]
    assert collect_sorted_rows(encoded)[4:6] == [(5, 0, 0), (6, 1, 0)]


def test_label_index_applies_to_unseen_data(songs):
    label_index = build_label_index(filter_split(songs, TRAIN), "track_genre")
    encoded = label_encode(songs, "track_genre", "code", label_index)
    assert collect_column(encoded, "code") == [1, 1, 0, 0, 1, None, 0]


def test_hit_threshold_is_exclusive_and_unseen_keys_get_training_mean(songs):
    reputation_df = with_reputation(
        songs, ["artists"], "label", filter_split(songs, TRAIN)
    )
    stats = [
        row[1:]
        for row in collect_sorted_rows(
            reputation_df, "row_id", *reputation_df.columns[-4:]
        )
    ]
    assert stats[4] == pytest.approx((50, 3, 43.588989, 1 / 3))
    assert stats[3] == (36, 1, 0, 0)
    assert stats[5] == (46.5, 0, 0, 0)


def test_zeros_are_imputed_before_genres_are_encoded(songs):
    imputed = mean_impute(songs, "label", filter_split(songs, TRAIN))
    assert collect_column(imputed, "label") == [80, 70, 62, 36, 60, 62, 30]
    assert collect_column(with_genre_mean(imputed), "genre_encoded") == [
        75,
        75,
        49,
        49,
        75,
        62,
        49,
    ]


def test_retracted_row_cancels_out_of_additive_stats(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", 2**31 - 1)], "key string, y int"
    )
    deltas = to_additive_stats(df, "key", "y").union(
        to_additive_stats(df.filter("y > 5"), "key", "y", sign=-1)
    )
    assert collect_sorted_rows(
        finalize_label_stats(sum_additive_stats(deltas, "key"), "key")
    ) == [("a", 5, 2, 0, 0)]


def test_filters_and_projections_are_pushed_down(spark, small_data):
    scan = physical_plan(artist_reputation(spark, small_data)).split("FileScan")[1]
    assert "PushedFilters: [IsNotNull(artists)" in scan
    assert "danceability" not in scan
