"""Tests for table-backed forests, with size limits lowered to distribute small synthetic data."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from tests.brute_force import exact_tree_predictions
from tests.support import count_jobs, to_indexed_pandas, collect_sorted_rows
from trackcast.learning import forest, large_forest
from trackcast.learning.branches import NODE, grow_subtree, find_leaf_indices
from trackcast.learning.forest import RandomForest, RandomizedForest

FEATURES = ["wave", "level", "noise", "constant"]


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(rng.integers(12, size=(1500, 3)), columns=FEATURES[:3])
    y = 10 * np.sin(pdf["wave"] / 2) + pdf["level"] % 2 + rng.normal(size=len(pdf))
    return spark.createDataFrame(
        pdf.assign(row_id=pdf.index, constant=0.1, y=y)
    ).checkpoint()


@pytest.fixture
def small_bounds(monkeypatch):
    monkeypatch.setattr(forest, "_MOST_NODES", 0)
    monkeypatch.setattr(large_forest, "_BRANCH_ROWS", 500)
    monkeypatch.setattr(large_forest, "_BLOCK_VALUES", 5000)
    monkeypatch.setattr(large_forest, "_HANDFUL_TREES", 2)
    monkeypatch.setattr("trackcast.operators.vectors._FULL_PARTITION_ROWS", 500)


def collect_trees(model):
    return [
        np.frombuffer(nodes, NODE)
        for _, nodes in collect_sorted_rows(model.stored.table, "tree", "nodes")
    ]


def test_deep_forest_is_stored_as_table_with_bounded_job_count(spark):
    df = spark.sql("SELECT id row_id, id % 97 a, id % 101 b, a * b y FROM range(51000)")
    models, learner = [], RandomForest(40, 20)
    assert (
        count_jobs(spark, lambda: models.append(learner.fit(df, ["a", "b"], "y"))) < 40
    )
    assert models[0].parts == [] and models[0].stored.table.count() == 40


def test_sample_weights_are_equivalent_to_repeated_rows():
    rng = np.random.default_rng(9)
    bins = rng.integers(9, size=(3, 300), dtype=np.uint8)
    labels = rng.normal(size=300)
    weights = rng.integers(1, 4, size=300)
    nodes, gains = grow_subtree(bins, weights.astype(float), labels, 6, 1e-12)
    bins = bins.repeat(weights, axis=1)
    labels = labels.repeat(weights)
    predictions = nodes["value"][find_leaf_indices(nodes, bins)]
    assert_allclose(predictions, exact_tree_predictions(bins, labels, 6))
    assert gains.sum() == pytest.approx(predictions.var() * len(predictions))


def test_tree_without_bootstrap_matches_exact_reference(
    train, small_bounds, monkeypatch
):
    def grow_without_bootstrap(data, cuts, depth, seed):
        return large_forest.grow_forest(data, cuts, depth, None)

    monkeypatch.setattr(forest, "grow_forest", grow_without_bootstrap)
    pdf = to_indexed_pandas(RandomForest(1, 6).fit(train, FEATURES, "y").predict(train))
    expected = exact_tree_predictions(pdf[FEATURES].values.T, pdf["y"].values, depth=6)
    assert_allclose(pdf["prediction"], expected, atol=1e-9)


def test_stored_randomized_trees_use_distinct_thresholds_and_all_rows(
    train, small_bounds
):
    train = train.withColumn("wave", col("wave") + col("noise") / 16)
    trees = collect_trees(RandomizedForest(4, 2).fit(train, FEATURES, "y"))
    pdf = to_indexed_pandas(train)
    assert len({nodes["value"][0] for nodes in trees}) == 4
    for nodes in trees:
        leaves = find_leaf_indices(nodes, pdf[FEATURES].values.T)
        assert_allclose(
            nodes["value"][leaves], pdf["y"].groupby(leaves).transform("mean")
        )


@pytest.mark.parametrize("learner", [RandomForest(1, 3), RandomizedForest(1, 3)])
def test_handles_null_features_and_oversized_leaves(spark, small_bounds, learner):
    columns = "id row_id, nullif(id % 3, 0) / 4 x, double(NULL) never, int(x IS NULL) y"
    df = spark.sql(f"SELECT {columns} FROM range(0, 2400, 1, 1)")
    actual = to_indexed_pandas(learner.fit(df, ["never", "x"], "y").predict(df))
    assert_allclose(actual["prediction"], actual["y"], atol=1e-12)


def test_scan_of_few_blocks_uses_all_cores_without_changing_trees(
    spark, train, small_bounds, monkeypatch
):
    partition_counts = []
    original_grow_branches = large_forest._grow_branches

    def grow_branches_spy(blocks, *args):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return original_grow_branches(blocks, *args)

    monkeypatch.setattr(large_forest, "_grow_branches", grow_branches_spy)
    all_core_trees = collect_trees(RandomizedForest(5, 3).fit(train, FEATURES, "y"))
    assert partition_counts[0] >= 3 * min(spark.sparkContext.defaultParallelism, 5)
    monkeypatch.setattr(large_forest, "_SCANS_PER_CORE", 1e-6)
    per_block_trees = collect_trees(RandomizedForest(5, 3).fit(train, FEATURES, "y"))
    assert partition_counts[1] == 3
    assert [tree.tobytes() for tree in all_core_trees] == [
        tree.tobytes() for tree in per_block_trees
    ]
