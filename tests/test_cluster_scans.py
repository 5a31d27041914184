"""Tests for the scan and storage cost of clustering and its reports, using synthetic data."""

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from tests.support import collect_sorted_rows
from trackcast.operators import clustering, points, seeding, vectors
from trackcast.operators.clustering import Clusters
from trackcast.operators.profiling import segment_profile


def test_large_table_gives_same_centres_without_materializing(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MOST_ROWS_PER_START", 0)
    monkeypatch.setattr(vectors, "_FULL_PARTITION_ROWS", 300)
    df = spark.sql(
        "SELECT id row_id, sin(id) x, cos(id / 7) y FROM range(0, 900, 1, 2)"
    )
    options = {"starts": 2, "tolerance": np.inf}
    with monkeypatch.context() as patch:
        patch.delattr(vectors, "materialize")
        actual = Clusters.fit(df.repartition(4), ["x", "y"], 3, **options)
    monkeypatch.setattr(clustering, "laid_out", vectors.fixed_layout)
    assert_allclose(actual.centres, Clusters.fit(df, ["x", "y"], 3, **options).centres)


def test_profile_reads_each_row_once_and_counts_null_keys(spark):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        n_rows_read.add(1)
        return row

    rows = [
        (1, 10, 2.0, None),
        (1, 20, None, None),
        (2, 30, 4.0, None),
        (None, 40, 6.0, None),
    ]
    source_rdd = spark.sparkContext.parallelize(rows, 2).map(count_row)
    df = spark.createDataFrame(source_rdd, "k int, y int, x double, never double")
    profile = segment_profile(df, "k", "y", ["x", "never"])
    actual = collect_sorted_rows(
        profile, "k", "feature", "row_share", "mean_y", "overall_mean", "deviation_pct"
    )
    assert actual == [(1, "x", 0.5, 15, 4, -50), (2, "x", 0.25, 30, 4, 0)]
    assert n_rows_read.value == len(rows)
    assert segment_profile(df.limit(0), "k", "y", ["x"]).collect() == []


def test_cached_points_use_single_precision_and_preserve_values(spark):
    df = spark.sql("SELECT sin(id) x, nullif(id, 3) / 7 y FROM range(0, 50, 1, 1)")
    points_df = df.select(vectors.feature_array(["x", "y"]).alias("point"))
    with points.point_blocks(points_df, 2) as blocks:
        (block,) = blocks.collect()
    (terms,) = points.iter_distance_terms([block])
    assert block.nbytes == 50 * 2 * 4
    assert_array_equal(terms[1:-1].T, [row.point for row in points_df.collect()])


def test_initial_centres_are_fetched_only_from_their_partitions(spark):
    n_partitions_read = spark.sparkContext.accumulator(0)

    def read_blocks(partition_id):
        n_partitions_read.add(1)
        return [np.array([[partition_id]])] * (partition_id % 2)

    blocks = spark.sparkContext.parallelize(range(6), 6).flatMap(read_blocks)
    actual = seeding._sample_points(blocks, list(map(np.random.default_rng, range(4))))
    expected = [2 * np.random.default_rng(seed).integers(3) + 1 for seed in range(4)]
    assert_array_equal(np.ravel(actual), expected)
    assert n_partitions_read.value == 6 + len(set(expected))


def test_point_batches_are_concatenated_into_one_block_in_order(spark):
    points_df = spark.sql(
        "SELECT array(double(id), 1D) point FROM range(0, 25000, 1, 1)"
    )
    with points.point_blocks(points_df, 2) as blocks:
        (block,) = blocks.collect()
    assert_array_equal(block, [np.arange(25_000), np.ones(25_000)])
