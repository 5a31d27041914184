"""Imputation of labels that are null or equal to a missing-value sentinel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from trackcast.operators.columns import drop_incomplete, sentinel_to_null
from trackcast.operators.groups import global_mean
from trackcast.operators.joins import join_by_row_id
from trackcast.operators.neighbours import nearest_neighbours
from trackcast.operators.scaling import Scaler


def mean_impute(
    df: DataFrame,
    col: str,
    train_df: DataFrame,
    sentinel: float = 0,
    only: Column | None = None,
) -> DataFrame:
    """Fill missing values in ``col`` with its mean in ``train_df`` and flag them as ``imputed``.

    If ``only`` is given, missing values in rows that do not match it become null instead.
    """
    mean = lit(global_mean(sentinel_to_null(train_df, col, sentinel), col)).cast(
        "double"
    )
    return _fill(df, col, sentinel, mean if only is None else when(only, mean))


def knn_estimates(
    df: DataFrame,
    col: str,
    feature_cols: Sequence[str],
    id_col: str = "row_id",
    k: int = 10,
    sentinel: float = 0,
    donor_filter: Column | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """Return ``donor_ids`` and an ``estimate`` for rows with complete features but missing ``col``.

    Donors are the ``k`` nearest rows that have a value and match ``donor_filter``, nearest first.
    The estimate is their mean. Distances use the features, standardized over all rows where they
    are complete. For ``reach``, see :func:`trackcast.operators.neighbours.nearest_neighbours`.
    """
    complete_df = sentinel_to_null(drop_incomplete(df, feature_cols), col, sentinel)
    missing_df = complete_df.filter(F.col(col).isNull())
    donors_df = complete_df.filter(F.col(col).isNotNull())
    if donor_filter is not None:
        donors_df = donors_df.filter(donor_filter)
    if donors_df.isEmpty():
        empty_donor_ids = (
            array().cast(ArrayType(df.schema[id_col].dataType)).alias("donor_ids")
        )
        return missing_df.select(
            id_col, empty_donor_ids, lit(None).cast("double").alias("estimate")
        )

    scaled_features = Scaler.fit(complete_df, feature_cols).scaled()
    ranked_donors = sort_array(collect_list(struct("neighbour_rank", "donor_id")))
    return (
        nearest_neighbours(
            missing_df, donors_df, scaled_features, col, k, id_col, reach
        )
        .groupBy(id_col)
        .agg(
            ranked_donors["donor_id"].alias("donor_ids"),
            avg("donor_value").alias("estimate"),
        )
    )


def knn_impute(
    df: DataFrame,
    col: str,
    feature_cols: Sequence[str],
    id_col: str = "row_id",
    k: int = 10,
    sentinel: float = 0,
    donor_filter: Column | None = None,
) -> DataFrame:
    """Fill missing values in ``col`` using :func:`knn_estimates` and flag them as ``imputed``.

    Values that cannot be imputed become null. Imputed rows are never used as donors.
    """
    estimates_df = knn_estimates(
        df, col, feature_cols, id_col, k, sentinel, donor_filter
    )
    fill_df = estimates_df.select(id_col, F.col("estimate").alias("_fill"))
    return _fill(
        join_by_row_id(df, fill_df, id_col), col, sentinel, F.col("_fill")
    ).drop("_fill")


def _fill(df: DataFrame, col: str, sentinel: float, fill_value: Column) -> DataFrame:
    return sentinel_to_null(df, col, sentinel).withColumns(
        {
            col: coalesce(col, fill_value),
            "imputed": F.col(col).isNull() & fill_value.isNotNull(),
        }
    )
