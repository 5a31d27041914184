"""Tests for task and result serialization when summing cached blocks of synthetic data."""

import subprocess
import sys
from contextlib import closing

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark import RDD, cloudpickle

from trackcast import workspace
from trackcast.learning.large_boosting import Residuals
from trackcast.learning.mllib import training_set


@pytest.fixture
def residuals(spark):
    columns = "id row_id, sin(id) a, id % 2 b, IF(b = 1, 9 + a * a, 0) y"
    df = spark.sql(f"SELECT {columns} FROM range(0, 2000, 1, 2)")
    with (
        training_set(df, ["a", "b"], "y", "row_id") as data,
        closing(Residuals(data, data.rows, 32, 1)) as cached_residuals,
    ):
        yield cached_residuals


def test_scan_closure_has_no_pickled_classes_or_package_dependency(
    residuals, monkeypatch, tmp_path
):
    pickled_closures = []
    original_collect = RDD.collect

    def collect_spy(rdd):
        pickled_closures.append(cloudpickle.dumps(rdd.func))
        return original_collect(rdd)

    monkeypatch.setattr(RDD, "collect", collect_spy)
    residuals.fit_tree(2)
    assert (
        len(pickled_closures) == 2
        and b"_make_skeleton_class" not in pickled_closures[-1]
    )
    unpickle_script = "import pickle, sys; sys.modules['trackcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_closures[-1],
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize("at_once", [2, 8])
def test_partition_sums_use_sparse_serialization(spark, at_once):
    def sum_partition(numbers):
        sums = np.zeros((50, 1001), complex, order="F")
        for number in numbers:
            sums[number, 3 * number] += 1 + 0.5j * number
            sums[-1, -1] -= 2j
        return sums

    numbers_rdd = spark.sparkContext.parallelize(range(3), 5)
    assert_array_equal(
        workspace.sum_of_partitions(sum_partition, numbers_rdd, at_once),
        sum_partition(range(3)),
    )
    assert (
        len(cloudpickle.dumps(workspace._pack_partition_sums(sum_partition, 0, [1])))
        < sum_partition([1]).nbytes / 100
    )
