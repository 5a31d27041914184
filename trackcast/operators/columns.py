"""Projections and filters that do not require a shuffle."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from trackcast.functions.scalar import flag
from trackcast.functions.sql_text import cast_exprs, number, quoted


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN or infinity."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    cleaned_cols = {
        name: expr(f"IF({_is_finite_sql(name)}, {quoted(name)}, NULL)")
        for name in floating_columns(df)
    }
    return df.withColumns(cleaned_cols)


def is_complete(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return a predicate, never null, that checks ``cols`` have no null, NaN or infinite values."""
    conditions = [f"{quoted(name)} IS NOT NULL" for name in cols]
    conditions += [
        _is_finite_sql(name) for name in floating_columns(df) if name in cols
    ]
    return expr(" AND ".join(conditions))


def _is_finite_sql(name: str) -> str:
    return (
        f"{quoted(name)} > {number(-math.inf)} AND {quoted(name)} < {number(math.inf)}"
    )


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in ``cols``. Supports predicate pushdown."""
    return df.filter(is_complete(df, cols))


def select_features(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns (ids, split and label), then the features cast to double."""
    leaked_cols = set(feature_cols) & set(keep)
    if leaked_cols:
        raise ValueError(f"Not allowed as features: {sorted(leaked_cols)}")
    return df.selectExpr(*map(quoted, keep), *cast_exprs(feature_cols, "double"))


def bool_to_int(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, F.col(col).cast("int"))


def range_flag(
    df: DataFrame, col: str, lower: float, upper: float, out: str
) -> DataFrame:
    """Add a flag that is 1 if ``lower <= col <= upper`` and 0 otherwise or if missing."""
    return df.withColumn(out, flag(F.col(col).between(lower, upper)))


def quadrant(x: str, y: str, names: Sequence[str], threshold: float = 0.5) -> Column:
    """Return the quadrant name of the point (x, y), or null if either coordinate is null.

    ``names`` are ordered as: both above the threshold, neither, only ``y``, only ``x``.
    """
    return coalesce(*map(when, _quadrant_conditions(x, y, threshold), names))


def quadrant_flags(
    df: DataFrame, x: str, y: str, names: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Add a 0/1 indicator column for each :func:`quadrant`."""
    return df.withColumns(
        dict(zip(names, map(flag, _quadrant_conditions(x, y, threshold)), strict=True))
    )


def _quadrant_conditions(x: str, y: str, threshold: float) -> list[Column]:
    right = F.col(x) > threshold
    top = F.col(y) > threshold
    return [right & top, ~right & ~top, ~right & top, right & ~top]


def add_interactions(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add the product of each column pair, named by its key in ``pairs``."""
    return df.withColumns({out: F.col(a) * F.col(b) for out, (a, b) in pairs.items()})


def sentinel_to_null(df: DataFrame, col: str, sentinel: float = 0) -> DataFrame:
    """Replace the missing-value sentinel in ``col`` with null."""
    return df.withColumn(col, when(F.col(col) != sentinel, F.col(col)))


def drop_sentinel_rows(df: DataFrame, col: str, sentinel: float = 0) -> DataFrame:
    """Drop rows where ``col`` is null or equals the sentinel."""
    return df.filter(F.col(col) != sentinel)


def fill_missing(df: DataFrame, defaults: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with per-column defaults. A float default widens an integer column."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def prefix_columns(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in cols})


def melt(
    df: DataFrame, keep: Sequence[str], cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Unpivot ``cols`` to long format, with columns ``keep``, ``feature`` and ``value_col``."""
    double_cols = list(map(expr, cast_exprs(cols, "double")))
    return df.unpivot(list(keep), double_cols, "feature", value_col)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
