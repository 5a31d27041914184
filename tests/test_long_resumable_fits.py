"""Tests for long-running resumable training on synthetic data."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import count_jobs, collect_sorted_rows
from trackcast.learning import large_boosting
from trackcast.learning.resumable import ResumableBoosting

FEATURES = ["a", "b"]
LEARNER = ResumableBoosting(6, 2, 0.3)


@pytest.fixture
def train(spark, monkeypatch):
    monkeypatch.setattr(large_boosting, "_MOST_ROW_ROUNDS", 0)
    columns = "id row_id, sin(id) a, id % 7 b, a * b + cos(id * id) y"
    return spark.sql(f"SELECT {columns} FROM range(12000)")


def test_large_fit_prepares_data_once_and_matches_per_tree_error_curve(
    spark, train, monkeypatch
):
    models = []

    def fit():
        models.append(LEARNER.fit(train, FEATURES, "y"))

    assert count_jobs(spark, fit) <= LEARNER.trees * LEARNER.depth + 12
    monkeypatch.setattr(large_boosting, "_MOST_ROW_ROUNDS", np.inf)
    fit()
    assert_allclose(
        *[
            collect_sorted_rows(model.error_curve(train, "y", every=2))
            for model in models
        ]
    )
