import numpy as np
import pytest
from tests.support import collect_sorted_rows
from trackcast.operators.imputation import knn_estimates, knn_impute
from trackcast.plans.upkeep.exports import export_knn_imputed


def smooth(rng, n_points):
    return rng.normal(size=(n_points, 3)) * (1, 5, 0.2)


def tied(rng, n_points):
    return rng.integers(12, size=(n_points, 3)).astype(float)


def make_duplicates_and_outliers(rng, n_points):
    points = rng.standard_cauchy((n_points, 3))
    points[::3] = (0.5, 0.5, 0.5)
    points[1::3, :2] = 0
    return points


def make_points_df(spark, points):
    rows = [
        (row_id, row_id % 7, *point) for row_id, point in enumerate(points.tolist())
    ]
    return spark.createDataFrame(
        rows, "row_id long, value int, x double, y double, z double"
    )


@pytest.mark.parametrize(
    "donors, donor_ids, label",
    [
        ([(7, 0.2, 10), (5, 0.4, 20), (9, 0.3, 60), (2, 0.9, 99)], [9, 5], 40.0),
        ([(7, 0.2, 10), (8, None, 90)], [7], 10.0),
        ([], [], None),
    ],
    ids=["a tie goes to the lower id", "too few donors", "no donors"],
)
def test_knn_imputation_with_few_donors(spark, donors, donor_ids, label):
    rows_to_impute = [(0, 0.3, 0), (1, None, 0)]
    df = spark.createDataFrame(rows_to_impute + donors, "row_id long, x double, y int")
    assert collect_sorted_rows(knn_estimates(df, "y", ["x"], k=2)) == [
        (0, donor_ids, label)
    ]
    actual = collect_sorted_rows(
        knn_impute(df, "y", ["x"], k=2), "row_id", "y", "imputed"
    )
    unchanged_rows = [(row_id, y, False) for row_id, _, y in sorted(donors)]
    assert actual == [(0, label, label is not None), (1, None, False), *unchanged_rows]
