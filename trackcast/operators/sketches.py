"""Single-pass, bounded-memory approximations for tables where exact results are too expensive."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    theta_sketch_agg,
    theta_union_agg,
    when,
    xxhash64,
)

from trackcast.functions.sql_text import quoted

# 2^14 retained hashes: exact up to that many distinct values, and about 0.8% standard error beyond.
_LG_RETAINED_HASHES = 14


def distinct_sketch(col: str) -> Column:
    """Return an aggregate that builds a mergeable theta sketch of a column's non-null values.

    The result is unaffected by row order and duplicates. Values are hashed first because the sketch
    would otherwise ignore empty strings.
    """
    hashed = when(F.col(col).isNotNull(), xxhash64(col))
    return theta_sketch_agg(hashed, _LG_RETAINED_HASHES)


def merged_sketch(sketch_col: str) -> Column:
    """Return an aggregate that unions a column of theta sketches."""
    return theta_union_agg(sketch_col, _LG_RETAINED_HASHES)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute an array of ``quantiles`` per group and non-empty ``feature``, each within
    ``rank_error`` of its rank, plus the exact ``n_values``, ``least`` and ``greatest``.
    """
    # A single string literal keeps the query plan small, even with a thousand probabilities.
    probabilities_sql = (
        f"CAST(split('{','.join(map(str, probabilities))}', ',') AS ARRAY<DOUBLE>)"
    )
    summaries = [
        f"struct(count({x}) AS n_values, min({x}) AS least, max({x}) AS greatest,"
        f" percentile_approx({x}, {probabilities_sql}, {round(1 / rank_error)}) AS quantiles)"
        for x in (f"CAST({quoted(name)} AS DOUBLE)" for name in cols)
    ]
    summary_map = map_from_arrays(
        lit(list(cols)), expr(f"array({', '.join(summaries)})")
    )
    return (
        df.groupBy(*keys)
        .agg(summary_map.alias("summaries"))
        .select(*keys, explode("summaries").alias("feature", "summary"))
        .select(*keys, "feature", "summary.*")
        .filter(F.col("n_values") > 0)
    )


def approx_quantile_grid(
    df: DataFrame,
    cols: Sequence[str],
    n_quantiles: int = 1000,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate evenly spaced quantiles, one per ``feature`` and ``step``, with exact min and max."""
    summaries = approx_quantiles(
        df, [], cols, np.linspace(0, 1, n_quantiles), rank_error
    )
    value = (
        when(F.col("step") == 0, F.col("least"))
        .when(F.col("step") == n_quantiles - 1, F.col("greatest"))
        .otherwise(F.col("estimate"))
    )
    exploded = summaries.select("*", posexplode("quantiles").alias("step", "estimate"))
    return exploded.select("feature", "n_values", "step", value.alias("value"))
