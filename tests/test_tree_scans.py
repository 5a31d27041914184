"""Tests for the per-task routines behind large forests and boosting fits, on synthetic data."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests.brute_force import exact_tree_predictions
from trackcast.learning import branches, large_boosting, large_forest
from trackcast.learning.branches import NODE, grow_subtree, find_leaf_indices


@pytest.mark.parametrize("bits", [9, 17, 25])
def test_radix_sort_matches_stable_argsort(bits):
    cells = np.tile(np.random.default_rng(bits).integers(2**bits, size=500), 3)
    assert_array_equal(
        branches._stable_order(cells, bits), cells.argsort(kind="stable")
    )


def test_batched_leaf_lookup_matches_recursive_traversal(monkeypatch):
    monkeypatch.setattr(branches, "_ROWS_AT_ONCE", 70)
    rng = np.random.default_rng(1)
    bins = rng.integers(200, size=(3, 300), dtype=np.uint8)
    nodes, _ = grow_subtree(bins, np.ones(300), rng.normal(size=300), 14, 1e-12)

    def traverse(row, node=0):
        feature, child, value = nodes[node]
        return traverse(row, child + (row[feature] > value)) if child else node

    assert_array_equal(find_leaf_indices(nodes, bins), list(map(traverse, bins.T)))


def test_bootstrap_counts_include_poisson_tail():
    uniform_draws = np.random.default_rng(2).random(100_000)
    counts = large_forest._bootstrap_counts(uniform_draws)
    assert counts.max() > 5
    assert_array_equal(counts, large_forest._POISSON_CDF.searchsorted(uniform_draws))


@pytest.mark.parametrize(
    "n_cuts, step", [(200, 1), (600, 3)], ids=["all cuts", "own cuts"]
)
def test_rows_at_returns_only_rows_in_requested_nodes(n_cuts, step):
    values = np.random.default_rng(3).random((2, 1000))
    all_cuts = np.linspace(0, 1, n_cuts)
    config = large_forest._ForestConfig(
        [[all_cuts[::step]] * 2], [all_cuts] * 2, None, 0
    )
    fine_bins = all_cuts.searchsorted(values)
    bins = all_cuts[::step].searchsorted(values)
    block = {
        "bins": fine_bins.astype(config.bin_type).tobytes(),
        "labels": values[0].tobytes(),
    }
    top_nodes = np.zeros(7, NODE)
    top_nodes[:3] = [(0, 1, 80), (1, 3, 50), (1, 5, 120)]
    node_rows = config.rows_at(0, top_nodes, [4, 3], block)
    for node, (node_bins, weights, labels) in zip([4, 3], node_rows, strict=True):
        in_node = find_leaf_indices(top_nodes, bins) == node
        assert_array_equal(node_bins, bins[:, in_node])
        assert_array_equal(weights * labels, values[0, in_node])


@pytest.mark.parametrize("kind", [np.uint8, np.uint16, float])
@pytest.mark.parametrize("depth", [0, 1, 5, 9])
def test_column_comparison_and_lookup_find_same_leaves(kind, depth, monkeypatch):
    rng, n_leaves = np.random.default_rng(4), 2**depth
    columns = rng.integers(256, size=(12, 2000)).astype(kind)
    thresholds = rng.integers(256, size=n_leaves).astype(kind)
    tree = large_boosting.Tree(
        rng.integers(12, size=n_leaves), thresholds, np.arange(n_leaves)
    )
    comparison_outputs = tree.outputs(columns)
    monkeypatch.setattr(large_boosting, "_MOST_COMPARED_BYTES", 0)
    assert_array_equal(comparison_outputs, tree.outputs(columns))


def test_low_cardinality_features_skip_sort_in_deep_trees(monkeypatch):
    monkeypatch.setattr(
        branches, "_stable_order", lambda *_: pytest.fail("Cells were sorted.")
    )
    rng = np.random.default_rng(5)
    bins = np.array(
        [rng.integers(n_bins, size=2000) for n_bins in (1, 2, 8, 20)], np.uint8
    )
    labels = bins.sum(axis=0) + rng.normal(size=2000)
    nodes, _ = grow_subtree(bins, np.ones(2000), labels, 7, 1e-12)
    assert_allclose(
        nodes["value"][find_leaf_indices(nodes, bins)],
        exact_tree_predictions(bins, labels, 7),
    )


def test_rows_stay_grouped_by_node_at_every_level(monkeypatch):
    sorted_flags, best_cuts = [], branches.best_cuts

    def best_cuts_spy(cells, amounts, bin_bits):
        sorted_flags.append((np.diff(cells >> bin_bits) >= 0).all())
        return best_cuts(cells, amounts, bin_bits)

    monkeypatch.setattr(branches, "best_cuts", best_cuts_spy)
    rng = np.random.default_rng(6)
    bins = rng.integers(200, size=(3, 500), dtype=np.uint8)
    labels = rng.normal(size=500)
    nodes, _ = grow_subtree(bins, np.ones(500), labels, 9, 1e-12)
    assert all(sorted_flags)
    assert_allclose(
        nodes["value"][find_leaf_indices(nodes, bins)],
        exact_tree_predictions(bins, labels, 9),
    )


def test_radix_sort_handles_cells_presorted_by_node():
    rng = np.random.default_rng(7)
    cells = (np.sort(rng.integers(3000, size=20_000)) << 8) + rng.integers(
        9, size=20_000
    )
    assert_array_equal(branches._stable_order(cells, 20), cells.argsort(kind="stable"))
