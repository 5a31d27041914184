import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.made_up import write_tables
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    collect_sorted_rows,
    read_valid_songs,
)
from trackcast.operators import profiling
from trackcast.operators.cells import pre_aggregate
from trackcast.operators.profiling import anova
from trackcast.operators.quantiles import box_stats
from trackcast.operators.ranking import top_and_bottom_groups, rank_largest_groups
from trackcast.plans.exploration import genres, hits, popularity, report
from trackcast.plans.songs import AUDIO, SOUND_AND_TEMPO
from trackcast.sources.store import read_table


def f_tail_by_integration(f_stat, df_between, df_within):
    """Return the F upper-tail probability, integrating over sqrt(x) to avoid the singularity at 0."""
    a, b = df_between / 2, df_within / 2
    step = math.sqrt(f_stat) / 200_000
    sqrt_x = (np.arange(200_000) + 0.5) * step
    scaled = sqrt_x**2 * a / b
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    density = (
        np.exp(a * np.log(scaled) - (a + b) * np.log1p(scaled) - log_beta) * 2 / sqrt_x
    )
    return 1 - density.sum() * step


def expected_anova(songs, factor):
    complete_cases = songs.dropna(subset=[factor, "popularity"])
    labels = complete_cases["popularity"]
    means = complete_cases.groupby(factor)["popularity"].transform("mean")
    n = len(complete_cases)
    k = complete_cases[factor].nunique()
    ss_between = ((means - labels.mean()) ** 2).sum()
    ss_within = ((labels - means) ** 2).sum()
    f_stat = ss_between / (k - 1) / (ss_within / (n - k))
    p_value = f_tail_by_integration(f_stat, k - 1, n - k)
    eta_squared = ss_between / (ss_between + ss_within)
    return pytest.approx(
        [n, k, ss_between, ss_within, eta_squared, f_stat, p_value], abs=1e-7
    )


@pytest.mark.parametrize("data", ["odd_data", "small_data"])
def test_anova_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    songs = read_valid_songs(data_dir)
    by_factor = to_indexed_pandas(popularity.factor_anova(spark, data_dir), "factor")
    assert list(genres.genre_anova(spark, data_dir).first()) == expected_anova(
        songs, "track_genre"
    )
    for factor in popularity.FACTORS:
        assert by_factor.loc[factor].tolist() == expected_anova(songs, factor)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, 0, 0, 0, None, None, None)),
        ([("a", 1), ("a", 3)], (2, 1, 0, 2, 0, None, None)),
        ([("a", 1), ("b", 3)], (2, 2, 2, 0, 1, None, None)),
        ([(key, 49) for key in "ab" * 49], (98, 2, 0, 0, None, None, None)),
        ([("a", 1)] * 49 + [("b", 3)] * 49, (98, 2, 98, 0, 1, None, None)),
    ],
)
def test_anova_returns_null_on_division_by_zero(spark, rows, expected):
    df = spark.createDataFrame(rows, "key string, y int")
    assert collect_sorted_rows(anova(df, ["key"], "y")) == [("key", *expected)]


@pytest.mark.parametrize("data", ["odd_data", "small_data"])
def test_feature_pair_effects_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    songs = read_valid_songs(data_dir, ["popularity", *SOUND_AND_TEMPO])
    labels = songs["popularity"]
    decile_indices = np.arange(1, 10) * (len(songs) - 1) // 10

    def compute_eta_squared(*features):
        bins = [
            np.sort(songs[name])[decile_indices].searchsorted(songs[name])
            for name in features
        ]
        return labels.groupby(bins).transform("mean").var() / labels.var()

    actual = to_indexed_pandas(
        popularity.feature_pair_effects(spark, data_dir), ["feature_a", "feature_b"]
    )
    assert len(actual) == 21
    for (a, b), row in actual.iterrows():
        effect_sizes = [
            compute_eta_squared(a),
            compute_eta_squared(b),
            compute_eta_squared(a, b),
        ]
        assert a < b
        assert list(row) == pytest.approx(
            [len(songs), *effect_sizes, effect_sizes[2] - max(effect_sizes[:2])]
        )


@pytest.fixture(params=["rows", "cells"])
def by_hand(spark, request):
    """Return a factory for (key, label y, measure x) DataFrames, raw or pre-aggregated by key and y."""

    def make_df(*rows):
        raw_df = spark.createDataFrame(
            list(rows), "key string, y int, x double"
        ).coalesce(1)
        aggregated_df = pre_aggregate(raw_df, ["key", "y"], ["x"], [col("x") > 2])
        return raw_df if request.param == "rows" else aggregated_df

    return make_df


def test_top_cohort_includes_ties_at_threshold(by_hand):
    songs = by_hand(*[("a", 1, 1.0)] * 7, ("a", 9, 2.0), ("b", 9, 4.0), ("b", 9, None))
    contrast = profiling.top_quantile_contrast(songs, "y", ["x"])
    assert collect_sorted_rows(contrast) == [("x", 9, 3, 7, 3, 1, 200)]
    assert collect_sorted_rows(
        profiling.rule_coverage(songs, "y", {"high": col("x") > 2})
    ) == [
        ("rest", "high", 0, 0, None),
        ("top", "high", 1, 1 / 3, 9),
    ]
    buckets = collect_sorted_rows(
        profiling.bucket_summary(songs, "x", [2.5], ["low", "more"], "y")
    )
    assert buckets == [("low", 8, 2, 2 - 3.4, 1 / 3), ("more", 1, 9, 9 - 3.4, 1 / 3)]


def test_rest_cohort_is_empty_for_constant_label(by_hand):
    songs = by_hand(("a", 5, 1.0), ("b", 5, 3.0), ("b", None, 8.0))
    contrast = profiling.top_quantile_contrast(songs, "y", ["x"])
    assert collect_sorted_rows(contrast) == [("x", 5, 2, 0, 2, None, None)]
    coverage = profiling.rule_coverage(songs, "y", {"any": lit(True)})
    assert collect_sorted_rows(coverage) == [
        ("rest", "any", 0, None, None),
        ("top", "any", 2, 1, 5),
    ]
    box_plot_stats = box_stats(profiling.with_cohort(songs, "y"), ["cohort"], "x")
    assert collect_sorted_rows(box_plot_stats) == [("top", 2, 1.5, 2, 2.5, 1, 3, 0)]
    audit = profiling.sentinel_audit(songs, "y", ["x"])
    assert collect_sorted_rows(audit) == [
        ("rated", 2, 2 / 3, 2),
        ("unknown", 1, 1 / 3, 8),
    ]
    assert collect_sorted_rows(profiling.label_correlations(songs, "y", ["x"])) == [
        ("x", 2, None)
    ]


def test_tied_groups_are_ranked_by_name(by_hand):
    songs = by_hand(
        ("d", 2, 8.0), ("c", 2, 4.0), ("b", 7, 9.0), ("a", 6, 1.0), ("a", 8, 3.0)
    )
    extremes = top_and_bottom_groups(songs, "key", "y", [], k=1)
    assert collect_sorted_rows(extremes, "side", "key") == [
        ("bottom", "c"),
        ("top", "a"),
    ]
    contrast = profiling.extreme_group_contrast(songs, "key", "y", ["x"], k=1)
    assert collect_sorted_rows(contrast) == [("x", 2, 4, -50)]
    ranked_groups = rank_largest_groups(songs, "key", "y", min_rows=1, pool=2, k=1)
    assert collect_sorted_rows(ranked_groups) == [
        ("a", 2, 7, 1, 1, True),
        ("b", 1, 7, 2, 2, False),
    ]
    assert collect_sorted_rows(rank_largest_groups(songs, "key", "y", min_rows=3)) == []


def test_exploratory_report_writes_every_job_result(spark, odd_data, tmp_path):
    report.exploratory_report(spark, odd_data, str(tmp_path))
    for job in report.FINDINGS:
        stored_df = read_table(spark, f"{tmp_path}/{job.__name__}")
        assert_same_rows(stored_df, job(spark, odd_data))


def test_reports_return_placeholder_rows_for_empty_catalogue(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path)
    figures = report.headline_figures(spark, empty_data_dir)
    assert collect_sorted_rows(figures) == [
        (0, 0, 0, 0, None, None, None, 0, None, None)
    ]
    correlations = popularity.popularity_correlations(spark, empty_data_dir)
    assert collect_sorted_rows(correlations) == [
        (name, 0, None) for name in sorted(AUDIO)
    ]
    assert (
        collect_sorted_rows(
            popularity.popularity_histogram(spark, empty_data_dir), "song_share"
        )
        == [(None,)] * 20
    )
    assert (
        collect_sorted_rows(
            popularity.catalogue_quality_report(spark, empty_data_dir), "n_rows"
        )
        == [(0,)] * 19
    )
    assert (
        collect_sorted_rows(
            hits.hit_formula_coverage(spark, empty_data_dir), "cohort_share"
        )
        == [(None,)] * 6
    )
    assert (
        collect_sorted_rows(hits.top_decile_contrast(spark, empty_data_dir), "n_top")
        == [(0,)] * 10
    )
    effects = popularity.feature_pair_effects(spark, empty_data_dir)
    assert (
        collect_sorted_rows(effects, "n_songs", "eta_a", "gain")
        == [(0, None, None)] * 21
    )
