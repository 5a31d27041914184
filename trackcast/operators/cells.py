"""Pre-aggregation of rows into cells, so that multiple reports can share a single scan.

A cell summarizes the rows that share the same grouping keys. :class:`Aggregates` returns the same
results on cells as on raw rows, provided that a report's filters and groupings depend only on
those keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    lit,
    percentile,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from trackcast.functions.aggregates import correlation, score_quantile, is_non_constant

_CELL_COUNT_COL = "_cell_rows"


def pre_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    group_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``keys`` and ``group_exprs`` into cells with summary statistics for ``cols``.

    Each column in ``cols`` keeps its name and holds the group minimum. A single-column grouping
    expression, such as a bin or a threshold, therefore evaluates the same on a cell as on its rows.
    """
    agg_exprs = [
        agg_expr
        for name in cols
        for agg_expr in (
            F.min(name).alias(name),
            F.max(name).alias(f"_max_{name}"),
            F.count(name).alias(f"_count_{name}"),
            F.sum(F.col(name).cast("double")).alias(f"_sum_{name}"),
            var_pop(name).alias(f"_variance_{name}"),
        )
    ]
    derived_keys = {
        f"_mark{index}": group_expr for index, group_expr in enumerate(group_exprs)
    }
    cells = (
        df.withColumns(derived_keys)
        .groupBy(*keys, *derived_keys)
        .agg(F.count("*").alias(_CELL_COUNT_COL), *agg_exprs)
    )
    return cells.drop(*derived_keys)


def is_pre_aggregated(df: DataFrame) -> bool:
    return _CELL_COUNT_COL in df.columns


class Aggregates:
    """Builds aggregate expressions for a DataFrame of either raw rows or pre-aggregated cells."""

    def __init__(self, df: DataFrame):
        self._columns = df.columns
        self._condensed = is_pre_aggregated(df)

    def count(self, where: Column | bool = True) -> Column:
        if not self._condensed:
            return count_if(lit(where))
        return coalesce(F.sum(when(lit(where), F.col(_CELL_COUNT_COL))), lit(0))

    def count_values(self, col: str, where: Column | bool = True) -> Column:
        return coalesce(F.sum(self._weight(col, where)), lit(0))

    def total(self, col: str, where: Column | bool = True) -> Column:
        if f"_sum_{col}" in self._columns:
            return F.sum(when(lit(where), F.col(f"_sum_{col}")))
        return F.sum(F.col(col).cast("double") * self._weight(col, where))

    def mean(self, col: str, where: Column | bool = True) -> Column:
        return self.total(col, where) / F.sum(self._weight(col, where))

    def share(self, condition: Column) -> Column:
        """Return the fraction of rows that satisfy ``condition``, ignoring rows where it is null."""
        return try_divide(self.count(condition), self.count(condition.isNotNull()))

    def quantile(self, key: str, probability: float) -> Column:
        if not self._condensed:
            return score_quantile(key, probability)
        return percentile(key, probability, F.col(_CELL_COUNT_COL))

    def variance(self, key: str) -> Column:
        if not self._condensed:
            return var_pop(key)
        return _covariance(F.col(key), F.col(key), self._weight(key, True))

    def correlation(self, col: str, key: str) -> Column:
        """Return Pearson's r over non-null pairs, or null if either column is constant over them."""
        if not self._condensed:
            return correlation(col, key)
        weight = self._weight(col, F.col(key).isNotNull())
        has_pairs = weight > 0
        x = F.col(f"_sum_{col}") / weight
        y = F.col(key)
        within_var = F.sum(weight * F.col(f"_variance_{col}")) / F.sum(weight)
        std_product = sqrt(
            (_covariance(x, x, weight) + within_var) * _covariance(y, y, weight)
        )
        x_varies = F.min(when(has_pairs, F.col(col))) < F.max(
            when(has_pairs, F.col(f"_max_{col}"))
        )
        r = try_divide(_covariance(x, y, weight), std_product)
        return when(x_varies & is_non_constant(when(has_pairs, y)), r)

    def _weight(self, col: str, where: Column | bool) -> Column:
        """Return the number of non-null ``col`` values in a row or cell, or null if none qualify."""
        count_col = (
            f"_count_{col}" if f"_count_{col}" in self._columns else _CELL_COUNT_COL
        )
        return when(
            lit(where) & F.col(col).isNotNull(),
            F.col(count_col) if self._condensed else 1,
        )


def _covariance(x: Column, y: Column, weight: Column) -> Column:
    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    x, y = x.cast("double"), y.cast("double")
    return weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)
