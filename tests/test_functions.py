import math
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.brute_force import id_hash
from tests.support import collect_sorted_rows
from trackcast.functions import scalar
from trackcast.functions.aggregates import correlation, mae, r2
from trackcast.functions.distributions import f_upper_tail, normal_quantile
from trackcast.functions.hashing import hash_fraction, portable_hash
from trackcast.functions.sql_text import number, quoted


def evaluate(spark, expression, values, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_finite_or_null_replaces_nan_and_infinity(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, scalar.finite_or_null("x"), values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_db_to_linear_returns_amplitude_ratios(spark):
    ratios = evaluate(spark, scalar.db_to_linear("x"), [0.0, -20.0, -40.0])
    assert ratios == pytest.approx([1, 0.1, 0.01])


@pytest.mark.parametrize(
    "sep, counts", [(",", [1, 2, 2, 1, 1, None]), ("|", [1, 1, 1, 2, 1, None])]
)
def test_count_delimited_includes_empty_tokens(spark, sep, counts):
    credits = ["A", "B,C", "F,", "D|E", "", None]
    assert (
        evaluate(spark, scalar.count_delimited("x", sep), credits, "string") == counts
    )


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.135, 1.015, -2.675, 33.0]
    assert (
        evaluate(spark, scalar.round_half_even("x"), values)
        == np.round(values, 2).tolist()
    )


def test_percent_change_handles_negative_and_zero_baselines(spark):
    assert evaluate(spark, scalar.percent_change(lit(-6.0), "x"), [-8.0, 0.0]) == [
        25.0,
        None,
    ]


def test_bands_and_bins_include_lower_bound(spark):
    values = [-1.0, 1.0, 1.9, 2.0, 9.0, None]
    bands = evaluate(spark, scalar.band("x", [1, 2], ["low", "mid", "high"]), values)
    assert bands == ["low", "mid", "mid", "high", "high", None]
    assert evaluate(spark, scalar.bin_index(col("x"), 3), values) == [
        0,
        1,
        1,
        2,
        2,
        None,
    ]


def test_portable_hash_matches_python_reference(spark):
    ids = [0, -3, 2**62]
    expected = [id_hash("salt", row_id) for row_id in ids]
    assert evaluate(spark, portable_hash("x", "salt"), ids, "long") == expected


def test_hash_fractions_are_uniform_and_independent(spark):
    samples = np.array(
        collect_sorted_rows(
            spark.range(5000).select(*[hash_fraction(salt, "id") for salt in "ab"])
        )
    )
    assert np.abs(np.sort(samples[:, 0]) - np.linspace(0, 1, 5000)).max() < 0.03
    assert abs(np.corrcoef(samples.T)[0, 1]) < 0.05


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(60, 50.0), (0, 46.5), (30, 46.5)], (24.333333, -0.408056)),
        ([(5, 5.0), (5, 5.0)], (0, 1)),
        ([(5, 5.0), (5, 7.0)], (1, 0)),
        ([], (None, None)),
    ],
)
def test_mae_and_r2(spark, pairs, expected):
    metrics_df = spark.createDataFrame(pairs, "y int, p double").agg(
        mae("y", "p"), r2("y", "p")
    )
    assert tuple(metrics_df.first()) == pytest.approx(expected, abs=1e-6)


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    rows = [(0.1, y) for y in range(50)] + [(0.7, None)]
    df = spark.createDataFrame(rows, "x double, y int")
    assert df.agg(correlation("x", "y")).first()[0] is None


@given(st.floats(1e-10, 1 - 1e-10))
def test_normal_quantile(probability):
    expected = NormalDist().inv_cdf(probability)
    assert normal_quantile(np.array([probability]))[0] == pytest.approx(
        expected, abs=1e-13
    )


def test_f_upper_tail_matches_closed_form_for_two_degrees_of_freedom(spark):
    p_values = evaluate(
        spark, f_upper_tail(col("x"), lit(2), lit(30)), [0.0, 0.7, 9.0, None]
    )
    assert p_values == pytest.approx(
        [*[(1 + f / 15) ** -15 for f in (0, 0.7, 9)], None]
    )


def test_sql_identifiers_and_numeric_literals_round_trip(spark):
    name = "odd `name`.x"
    values = [0.1 + 0.2, -5e-324, math.inf, None]
    result_df = spark.range(1).toDF(name).selectExpr(quoted(name), *map(number, values))
    assert list(result_df.first()) == [0, *values]
