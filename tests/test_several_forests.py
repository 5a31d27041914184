"""Tests for fitting multiple forests concurrently on synthetic data."""

from threading import Barrier

from trackcast.learning import forest
from trackcast.learning.forest import RandomForest
from trackcast.workspace import parallel_map


def test_forests_prepare_data_concurrently_and_train_under_lock(spark, monkeypatch):
    df = spark.sql("SELECT id row_id, id % 7 x, id % 5 y FROM range(0, 100, 1, 1)")
    preparation_barrier = Barrier(2, timeout=60)
    lock_states = []
    original_quantile_cuts = forest._quantile_cuts
    original_grow_forest = forest.grow_forest

    def compute_cuts_and_wait(data):
        cuts = original_quantile_cuts(data)
        preparation_barrier.wait()
        return cuts

    def grow_forest_spy(*args):
        lock_states.append(forest._forest_fit_lock.locked())
        return original_grow_forest(*args)

    monkeypatch.setattr(forest, "_MOST_NODES", 0)
    monkeypatch.setattr(forest, "_quantile_cuts", compute_cuts_and_wait)
    monkeypatch.setattr(forest, "grow_forest", grow_forest_spy)
    models = parallel_map(
        spark, lambda n_trees: RandomForest(n_trees, 2).fit(df, ["x"], "y"), [1, 2]
    )
    assert lock_states == [True, True]
    assert [model.stored.table.count() for model in models] == [1, 2]
