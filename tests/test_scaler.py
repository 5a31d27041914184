"""Tests for Scaler means and standard deviations on a wide synthetic DataFrame."""

import numpy as np
from numpy.testing import assert_allclose

from tests.support import physical_plan
from trackcast.operators.scaling import Scaler


def test_fit_aggregates_wide_dataframe_without_unpivoting(spark, monkeypatch):
    df = spark.range(100).selectExpr(*[f"id % {n} AS x{n}" for n in range(1, 32)])
    plans, original_collect = [], type(df).collect

    def collect_spy(query_df):
        plans.append(physical_plan(query_df))
        return original_collect(query_df)

    monkeypatch.setattr(type(df), "collect", collect_spy)
    scaler = Scaler.fit(df, df.columns)
    values = np.arange(100)[:, None] % np.arange(1, 32)
    assert plans and not any("Expand" in plan for plan in plans)
    assert scaler.n_rows == 100
    assert_allclose(scaler.means, values.mean(axis=0))
    assert_allclose(scaler.scales, [1, *values.std(axis=0)[1:]])
    assert Scaler.fit(df.limit(0), ["x2"]) == Scaler(["x2"], [None], [1.0], 0)
