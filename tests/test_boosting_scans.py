"""Tests for the scan cost of long gradient boosting fits, using synthetic data."""

from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests.support import count_jobs, to_indexed_pandas
from trackcast import workspace
from trackcast.learning import large_boosting
from trackcast.learning.boosting import BoostedTrees

BIN_COUNTS = [32, 2, 2, 1, 32, 5, 2, 114, 2, 32]


def compute_scan_and_reference_sums(node_slots, holdout_fraction):
    """Return the scan's histogram sums and a row-by-row reference, after a split on feature 0."""
    rng = np.random.default_rng(1)
    bins = np.array([rng.integers(n_bins, size=900) for n_bins in BIN_COUNTS], np.uint8)
    residuals = rng.normal(size=900)
    holdout_mask = rng.random(900) < holdout_fraction
    expected = np.zeros(
        (len(BIN_COUNTS), max(node_slots) + 1, max(BIN_COUNTS)), complex
    )
    for row, residual in zip(bins.T[~holdout_mask], residuals[~holdout_mask]):
        if (slot := node_slots[int(row[0] > 27)]) >= 0:
            expected[range(len(BIN_COUNTS)), slot, row] += 1 + 1j * residual
    partial_tree = np.array([0, 0]), np.uint8([0, 27]), np.array(node_slots)
    actual = large_boosting._build_partition_histograms(
        partial_tree, BIN_COUNTS, 1.0, (1,), [((0, 0), bins, residuals, holdout_mask)]
    )
    return actual[2:].reshape(expected.shape), expected


@pytest.mark.parametrize("most_cells, passes", [(1, 10), (200, 5), (5000, 3)])
def test_features_with_few_bins_share_a_pass(most_cells, passes, monkeypatch):
    monkeypatch.setattr(large_boosting, "_MOST_JOINT_CELLS", most_cells)
    assert len(large_boosting._bundle_features(BIN_COUNTS, most_cells)) == passes
    assert_allclose(*compute_scan_and_reference_sums([1, 0], 0))
    assert_allclose(*compute_scan_and_reference_sums([-1, 0], 0.1))


@pytest.mark.parametrize("places", [[0, 1], [0, -1]])
def test_histograms_ignore_excluded_rows_with_or_without_prefiltering(
    places, monkeypatch
):
    unfiltered_sums, expected = compute_scan_and_reference_sums(places, 0.1)
    assert_allclose(unfiltered_sums, expected)
    monkeypatch.setattr(large_boosting, "_MOST_PICKED_SHARE", 1)
    assert_array_equal(unfiltered_sums, compute_scan_and_reference_sums(places, 0.1)[0])


@pytest.fixture
def train(spark, monkeypatch):
    monkeypatch.setattr(large_boosting, "_MOST_ROW_ROUNDS", 0)
    columns = "id row_id, sin(id) a, id % 7 b, a * b + cos(id * id) y"
    return spark.sql(f"SELECT {columns} FROM range(0, 3000, 1, 1)")


def test_small_trees_share_a_cache_update_without_changing_the_model(
    spark, train, monkeypatch
):
    updates = []
    original_change = workspace.IterativeRDD.change

    def record_update(blocks, update_fn):
        updates.append(update_fn)
        original_change(blocks, update_fn)

    def get_cached_rdds_and_checkpoints():
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        return {*cached_rdds, *Path(workspace.get_shared_dir(spark)).glob("*/rdd-*")}

    monkeypatch.setattr(workspace.IterativeRDD, "change", record_update)
    monkeypatch.setattr(workspace, "_CHANGES_PER_CHECKPOINT", 2)
    learner = BoostedTrees(5, 4, 0.3, subsample=0.8)
    persisted_before = get_cached_rdds_and_checkpoints()
    batched_model = learner.fit(train, ["a", "b"], "y")
    assert len(updates) == 1
    monkeypatch.setattr(large_boosting, "_MOST_PENDING_LEAVES", 0)
    unbatched_model = learner.fit(train, ["a", "b"], "y")
    assert len(updates) == 6 and get_cached_rdds_and_checkpoints() <= persisted_before
    assert to_indexed_pandas(batched_model.predict(train)).equals(
        to_indexed_pandas(unbatched_model.predict(train))
    )


def test_speculative_splits_save_scans_and_mispredictions_do_not_change_trees(
    spark, train, monkeypatch
):
    learner, models = BoostedTrees(10, 3, 0.02), []

    def fit():
        models.append(learner.fit(train, ["a", "b"], "y"))

    n_jobs_with_speculation = count_jobs(spark, fit)
    mispredicted_splits = np.array([0, 0, 1, 1]), np.uint8([0, 31, 0, 0])
    monkeypatch.setattr(
        large_boosting.Residuals, "likely_top", lambda *_: mispredicted_splits
    )
    assert n_jobs_with_speculation <= count_jobs(spark, fit) - 8
    for actual, expected in zip(
        *[model.booster.trees for model in models], strict=True
    ):
        assert_array_equal(actual.features, expected.features)
        assert_array_equal(actual.thresholds, expected.thresholds)
        assert_allclose(actual.values, expected.values, atol=1e-10)
