import math
from statistics import NormalDist

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit, theta_sketch_estimate

from tests.brute_force import split_buckets, normal_scores
from tests.made_up import make_edge_case_tables, write_part
from tests.support import (
    assert_same_rows,
    collect_column,
    to_indexed_pandas,
    collect_sorted_rows,
    read_valid_songs,
)
from trackcast.operators.quantiles import evenly_spaced_quantiles, rank_values
from trackcast.operators.scaling import quantile_normalize, standardize
from trackcast.operators.sketches import distinct_sketch
from trackcast.plans.exploration import genres
from trackcast.plans.features import scales
from trackcast.plans.songs import AUDIO, PLAIN_INPUTS

MAX_NORMAL_SCORE = NormalDist().inv_cdf(1 - 1e-7)


def make_numeric_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "row_id long, x double")


def assert_within_rank_error(values, estimate, p, relative_error):
    assert (values < estimate).sum() <= (p + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - relative_error) * len(values) - 1


@pytest.mark.parametrize("steps", [1, 4, 37, 999])
def test_exact_quantiles_across_range_partitions(spark, as_if_large, steps):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.normal(size=700),
        "tied": np.append(np.zeros(300), rng.integers(5, size=100)),
        "single": np.array([3.0]),
        None: np.array([1.0, 2.0]),
    }
    rows = [
        (key, x) for key, values in groups.items() for x in [*values.tolist(), None]
    ]
    ranked = rank_values(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    actual = collect_sorted_rows(
        evenly_spaced_quantiles(ranked, ["key"], "x", lit(steps)), "key", "step", "x"
    )
    for key, values in groups.items():
        expected = np.quantile(values, np.linspace(0, 1, steps + 1))
        assert_allclose(
            [x for group, _, x in actual if group == key], expected, atol=1e-12
        )


def test_standardize_uses_population_stddev(spark):
    z_scores = collect_column(
        standardize(make_numeric_df(spark, [1.0, 2.0, 3.0, None]), ["x"]), "x"
    )
    assert z_scores == pytest.approx([-math.sqrt(1.5), 0, math.sqrt(1.5), None])


@pytest.mark.parametrize(
    "fitted, expected", [([0.1] * 70, [0, 1]), ([None], [None, None])]
)
def test_standardize_handles_constant_and_all_null_columns(spark, fitted, expected):
    scaled_df = standardize(
        make_numeric_df(spark, [0.1, 1.1]), ["x"], fit_on=make_numeric_df(spark, fitted)
    )
    assert collect_column(scaled_df, "x") == pytest.approx(expected)


@pytest.mark.parametrize(
    "fitted, values, expected",
    [
        (
            [0.0, 0.0, 1.0],
            [-5.0, 0.0, 1.0, 7.0],
            [-MAX_NORMAL_SCORE, -MAX_NORMAL_SCORE, MAX_NORMAL_SCORE, MAX_NORMAL_SCORE],
        ),
        ([1.0, 2.0, 2.0, 2.0, 3.0], [2.0, 1.5], [0, NormalDist().inv_cdf(0.125)]),
        (
            [4.0, 4.0],
            [4.0, 4.1, None, math.nan, math.inf],
            [-MAX_NORMAL_SCORE, MAX_NORMAL_SCORE, None, None, None],
        ),
        ([4.0, None], [4.0], [None]),
    ],
)
def test_quantile_normalize_edge_cases(spark, fitted, values, expected):
    normalized_df = quantile_normalize(
        make_numeric_df(spark, values), ["x"], fit_on=make_numeric_df(spark, fitted)
    )
    assert collect_column(normalized_df, "x") == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_quantile_normalized_audio(spark, request, as_if_large, data):
    data_dir = request.getfixturevalue(data)
    songs = read_valid_songs(data_dir)
    actual = to_indexed_pandas(scales.quantile_normalized_audio(spark, data_dir))
    for name in PLAIN_INPUTS:
        values = songs[name].astype(float)
        expected = normal_scores(values, values[split_buckets(songs) < 7000])
        assert_allclose(actual[f"{name}_normal"], expected, rtol=0, atol=1e-9)


def test_approx_quantile_landmarks_are_within_rank_error(spark, medium_data):
    songs = read_valid_songs(medium_data)
    actual = to_indexed_pandas(
        scales.approx_quantile_landmarks(spark, medium_data), ["feature", "landmark"]
    )
    for name in AUDIO:
        values = songs[name].dropna().to_numpy()
        landmarks = actual.loc[name, "landmark_value"]
        assert set(actual.loc[name, "n_values"]) == {len(values)}
        assert (landmarks[0], landmarks[999]) == (values.min(), values.max())
        assert landmarks.is_monotonic_increasing
        for step in range(1000):
            assert_within_rank_error(values, landmarks[step], step / 999, 0.001)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_genre_quantiles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = to_indexed_pandas(
        genres.approx_genre_quantiles(spark, data_dir), ["track_genre", "feature"]
    )
    features = ["popularity", "loudness", "danceability", "duration_ms"]
    unpivoted_pdf = read_valid_songs(data_dir).melt("track_genre", features).dropna()
    assert len(actual) == unpivoted_pdf.groupby(["track_genre", "variable"]).ngroups
    for key, values in unpivoted_pdf.groupby(["track_genre", "variable"])["value"]:
        assert actual.loc[key, "n_values"] == len(values)
        for name, p in {"q1": 0.25, "q2": 0.5, "q3": 0.75, "p90": 0.9}.items():
            assert_within_rank_error(values, actual.loc[key, name], p, 0.01)


def test_releases_are_normalized_using_only_saved_quantile_map(
    spark, odd_data, tmp_path
):
    result_df = scales.approx_normalized_new_tracks(spark, odd_data, str(tmp_path))
    releases = make_edge_case_tables()["new_tracks"]
    actual = to_indexed_pandas(result_df)
    songs = read_valid_songs(odd_data)
    assert set(actual.index) == {release["row_id"] for release in releases}
    for name in AUDIO:
        reference_values = songs[name].dropna()
        for release in releases:
            x = release[name]
            score = actual.loc[release["row_id"], f"{name}_normal"]
            if x is None or not math.isfinite(x):
                assert math.isnan(score)
            else:
                low = (reference_values < x).mean()
                high = (reference_values <= x).mean()
                assert low - 0.005 <= NormalDist().cdf(score) <= high + 0.005

    write_part(tmp_path / "releases_only", "new_tracks", releases)
    map_path = f"{tmp_path}/quantile_map"
    from_saved_map_df = scales.normalize_releases(
        spark, f"{tmp_path}/releases_only", map_path
    )
    assert_same_rows(from_saved_map_df, result_df)


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_data):
    songs = read_valid_songs(odd_data, ["track_genre"])
    actual = to_indexed_pandas(
        genres.approx_distinct_counts(spark, odd_data), "track_genre"
    )
    by_genre = songs.groupby("track_genre")
    assert actual["n_songs"].to_dict() == by_genre.size().to_dict()
    assert actual["n_artists"].to_dict() == by_genre["artists"].nunique().to_dict()
    assert actual["n_albums"].to_dict() == by_genre["album_name"].nunique().to_dict()
    assert set(actual["all_artists"]) == {songs["artists"].nunique()}


def test_distinct_sketch_ignores_duplicates_at_high_cardinality(spark):
    unique_df = spark.range(100_000, numPartitions=1)
    tripled_df = spark.range(300_000)
    estimate_expr = theta_sketch_estimate(distinct_sketch("id"))
    unique_estimate, tripled_estimate = [
        df.select((col("id") % 100_000).alias("id")).agg(estimate_expr).first()[0]
        for df in (unique_df, tripled_df)
    ]
    assert unique_estimate == tripled_estimate == pytest.approx(100_000, rel=0.03)
