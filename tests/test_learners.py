"""Tests for the learners on a synthetic regression problem with a known target function."""

import re
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit, rint

from tests.brute_force import exact_tree_predictions
from tests.support import to_indexed_pandas, collect_sorted_rows
from trackcast.learning.boosting import (
    BoostedTrees,
    HistogramBoosting,
    LeafLimitedBoosting,
)
from trackcast.learning.forest import RandomForest, RandomizedForest
from trackcast.learning.interface import Model
from trackcast.learning.mllib import with_predictions
from trackcast.learning.resumable import ResumableBoosting
from trackcast.operators.splits import TRAIN, holdout_split, filter_split

FEATURES = ["wave", "slope", "level", "noise", "constant"]


def make_regression_dataset(spark, n_rows):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.random((n_rows, 3)).round(2), columns=["wave", "slope", "noise"]
    )
    pdf = pdf.assign(
        row_id=np.arange(n_rows), level=rng.integers(6, size=n_rows), constant=0.1
    )
    signal = 10 * np.sin(6 * pdf["wave"]) + 8 * pdf["slope"] * (pdf["level"] % 2)
    df = spark.createDataFrame(pdf.assign(y=signal + rng.normal(size=n_rows)))
    return holdout_split(df, "row_id", 0.25).checkpoint()


@pytest.fixture(scope="module")
def matrix(spark):
    return make_regression_dataset(spark, 4000)


@pytest.fixture(scope="module")
def train(matrix):
    return filter_split(matrix, TRAIN)


def collect_predictions(model, df):
    return to_indexed_pandas(model.predict(df))["prediction"]


def get_trees(forest):
    return [tree for part in forest.parts for tree in part.trees]


@pytest.mark.parametrize(
    "learner", [BoostedTrees(3, 3, 0.3), ResumableBoosting(3, 3, 0.3)]
)
def test_each_boosting_round_fits_exact_tree_to_all_residuals(train, learner):
    discretized_df = train.withColumns(
        {name: rint(col(name) * 20) for name in FEATURES}
    )
    pdf = to_indexed_pandas(
        learner.fit(discretized_df, FEATURES, "y").predict(discretized_df)
    )
    features = pdf[FEATURES].values.T
    y = pdf["y"].values
    expected = np.full(len(y), y.mean())
    for learning_rate in (1.0 if isinstance(learner, BoostedTrees) else 0.3, 0.3, 0.3):
        expected += learning_rate * exact_tree_predictions(
            features, y - expected, depth=3
        )
    assert_allclose(pdf["prediction"], expected, atol=1e-9)


def test_forest_trees_use_distinct_bootstrap_samples(matrix, train):
    model = RandomForest(12, 1).fit(train, FEATURES, "y")
    tree_predictions = np.stack(
        to_indexed_pandas(with_predictions(matrix, FEATURES, get_trees(model), "all"))[
            "all"
        ]
    )
    assert len(np.unique(tree_predictions[0])) == 12
    assert_allclose(collect_predictions(model, matrix), tree_predictions.mean(axis=1))


def test_randomized_trees_use_distinct_thresholds_and_all_rows(train):
    trees = get_trees(RandomizedForest(8, 1).fit(train, FEATURES, "y"))
    assert len({re.search(r"<= (.*)\)", tree.toDebugString)[1] for tree in trees}) == 8
    pdf = to_indexed_pandas(with_predictions(train, FEATURES, trees, "all"))
    for tree_predictions in np.stack(pdf["all"]).T:
        assert_allclose(
            tree_predictions, pdf["y"].groupby(tree_predictions).transform("mean")
        )


@pytest.fixture(scope="class")
def model(train, learner):
    return learner.fit(train, FEATURES, "y")


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(4, 5),
        RandomizedForest(4, 5),
        BoostedTrees(5, 3, 0.2, subsample=0.7),
    ],
    ids=["forest", "randomized", "boosted"],
    scope="class",
)
class TestEveryLearner:
    def test_partitioning_does_not_affect_predictions(
        self, matrix, train, learner, model
    ):
        repartitioned_model = learner.fit(
            train.repartition(3).sortWithinPartitions("noise"), FEATURES, "y"
        )
        assert_allclose(
            collect_predictions(repartitioned_model, matrix.repartition(5)),
            collect_predictions(model, matrix),
        )

    def test_duplicate_ids_do_not_affect_predictions(self, matrix, model):
        duplicate_ids_df = matrix.union(matrix).withColumn("row_id", lit(7))
        expected = sorted(collect_sorted_rows(model.predict(matrix), "prediction") * 2)
        assert (
            collect_sorted_rows(model.predict(duplicate_ids_df), "prediction")
            == expected
        )


def test_tree_can_isolate_one_value_of_high_cardinality_feature(spark):
    df = spark.sql(
        "SELECT id AS row_id, id % 120 AS code, int(code = 77) AS y FROM range(1200)"
    )
    actual = to_indexed_pandas(
        BoostedTrees(1, 2, 0.1).fit(df, ["code"], "y").predict(df)
    )
    assert_allclose(actual["prediction"], actual["y"], atol=1e-12)


def test_training_includes_rows_with_null_features(spark):
    df = spark.sql(
        "SELECT id row_id, nullif(id % 3, 0) x, int(x IS NULL) y FROM range(30)"
    )
    for learner in (BoostedTrees(1, 1, 0.1), RandomizedForest(1, 1)):
        actual = to_indexed_pandas(learner.fit(df, ["x"], "y").predict(df))
        assert_allclose(actual["prediction"], actual["y"], atol=1e-12)


def test_boosting_respects_max_leaves_and_min_leaf_size(train):
    trees = LeafLimitedBoosting(4, 8, 0.1).fit(train, FEATURES, "y").booster.trees
    for tree_predictions in np.stack(
        to_indexed_pandas(with_predictions(train, FEATURES, trees, "all"))["all"]
    ).T:
        leaf_sizes = np.unique_counts(tree_predictions).counts
        assert 8 < len(leaf_sizes) <= 31 and leaf_sizes.min() >= 20


def test_boosting_stops_early_only_above_ten_thousand_rows(spark, train):
    learner = HistogramBoosting(12, 2, 0.5)
    assert learner.fit(train, ["noise"], "y").booster.getNumTrees == 12
    assert (
        learner.fit(
            make_regression_dataset(spark, 10_500), ["noise"], "y"
        ).booster.getNumTrees
        < 12
    )


class TestResuming:
    learner = ResumableBoosting(8, 2, 0.1)

    def test_does_not_resume_when_training_data_changes(self, train, tmp_path):
        learner = replace(self.learner, trees=1)
        first_model = learner.fit(train, FEATURES, "y", save_to=str(tmp_path))
        shifted_df = train.withColumn("y", col("y") + 5)
        second_model = learner.fit(shifted_df, FEATURES, "y", save_to=str(tmp_path))
        assert second_model.base == pytest.approx(first_model.base + 5)


@dataclass
class MemorizingLearner(Model):
    """Stub learner that predicts 1.0 for rows in its training set and 0.0 otherwise."""

    seen: tuple = ()

    def fit(self, train, features, label, id_col):
        return MemorizingLearner(tuple(to_indexed_pandas(train).index.tolist()))

    def predict(self, df, out="prediction"):
        return df.withColumn(out, col("row_id").isin(*self.seen).cast("double"))
