"""Exact ranks and quantiles for columns of any cardinality.

Spark's ``percentile`` collects all distinct values of a group in one task. Here duplicates are
counted map-side, the distinct values are range-partitioned and sorted, and each partition is ranked
independently, offset by the number of preceding rows.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from trackcast.operators.columns import melt
from trackcast.operators.joins import join_group_stats
from trackcast.workspace import materialize

# Whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point rounding from flagging a value exactly on a Tukey fence as an outlier.
_FENCE_TOLERANCE = 1e-9


def rank_values(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rank the distinct non-null values of ``col``, returning one row per group and value.

    ``copies`` is the value's frequency, ``below`` is the number of rows in the group with a smaller
    value, and ``n_values`` is the group's non-null count.
    """
    counts = (
        df.filter(F.col(col).isNotNull())
        .groupBy(*keys, col)
        .agg(count("*").alias("copies"))
    )
    # Materialize to fix the range boundaries, which Spark resamples on every evaluation.
    partitioned = materialize(
        counts.repartitionByRange(*keys, col)
        .sortWithinPartitions(*keys, col)
        .mapInArrow(_add_cumulative_counts, f"{counts.schema.toDDL()}, _earlier long")
        .withColumn("_slice", spark_partition_id())
    )

    # A segment is one group's rows within one partition. The struct makes the join key null-safe.
    segment_key = struct("_slice", *keys).alias("_run")
    group_window = Window.partitionBy(*keys)
    n_preceding = F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")
    segment_offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(F.sum("copies").alias("size"), F.min("_earlier").alias("start"))
        .select(
            segment_key,
            (n_preceding - F.col("start")).alias("_offset"),
            F.sum("size").over(group_window).alias("n_values"),
        )
    )
    ranked = join_group_stats(
        partitioned.select("*", segment_key), segment_offsets, "_run", id_col=col
    )
    n_below = F.col("_offset") + F.col("_earlier")
    return ranked.select(*keys, col, "copies", n_below.alias("below"), "n_values")


def evenly_spaced_quantiles(
    ranked: DataFrame, keys: Sequence[str], col: str, steps: Column
) -> DataFrame:
    """Compute quantiles 0, 1/steps, ... 1 from :func:`rank_values`, one row per group and ``step``.

    Quantile p is interpolated at the zero-based position p * (n - 1). Positions use integer
    arithmetic in units of 1/steps, so a quantile that falls among tied values is exact.
    """
    last_pos = F.col("n_values") - 1
    # A value contributes to every position less than 1 away from the positions it occupies.
    lower = (F.col("below") - 1) * steps
    upper = (F.col("below") + F.col("copies")) * steps
    first_step = when(lower < 0, 0).otherwise(_safe_int_divide(lower, last_pos) + 1)
    last_step = when(upper > last_pos * steps, steps).otherwise(
        _safe_int_divide(upper - 1, last_pos)
    )
    fraction = (F.col("step") * last_pos % steps) / steps
    return (
        ranked.withColumn(
            "step",
            explode(when(first_step <= last_step, sequence(first_step, last_step))),
        )
        .groupBy(*keys, "n_values", "step")
        .agg((F.min(col) + (F.max(col) - F.min(col)) * fraction).alias(col))
    )


def compute_bin_edges(
    df: DataFrame, cols: Sequence[str], bands: int
) -> dict[str, list[float]]:
    """Return the edges that split each column into ``bands`` equal-frequency bins.

    Edge k is the value at the zero-based position floor(k * (n - 1) / bands), not interpolated.
    """
    ranked = rank_values(melt(df, [], cols), ["feature"], "value")
    positions = [
        _safe_int_divide(k * (F.col("n_values") - 1), lit(bands))
        for k in range(1, bands)
    ]
    first_pos = F.col("below")
    last_pos = F.col("below") + F.col("copies") - 1
    matched_positions = F.filter(
        array(*positions), lambda pos: pos.between(first_pos, last_pos)
    )
    edge_rows = sorted(
        ranked.select("feature", "value", explode(matched_positions)).collect()
    )
    return {
        name: [value for feature, value, _ in edge_rows if feature == name]
        for name in cols
    }


def box_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Compute box plot stats per group: ``n_values``, quartiles, whiskers and ``n_outliers``."""
    values = df.withColumn(col, F.col(col).cast("double"))
    ranked = rank_values(values, keys, col).withColumn("_box", struct(*keys))
    quartiles = (
        evenly_spaced_quantiles(ranked, ["_box"], col, lit(4))
        .groupBy("_box")
        .agg(
            *[
                F.max(when(F.col("step") == i, F.col(col))).alias(f"q{i}")
                for i in (1, 2, 3)
            ]
        )
    )
    fence_offset = (
        WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    )
    is_inlier = F.col(col).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        join_group_stats(ranked, quartiles, "_box", id_col=col)
        .groupBy(*keys, "n_values", "q1", "q2", "q3")
        .agg(
            F.min(when(is_inlier, F.col(col))).alias("whisker_low"),
            F.max(when(is_inlier, F.col(col))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(F.col("copies"))).alias("n_outliers"),
        )
    )


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, greatest(divisor, lit(1)))


def _add_cumulative_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add an exclusive running total per partition, avoiding a window's extra shuffle and sort."""
    running_total = 0
    for batch in batches:
        counts = batch["copies"].to_numpy()
        yield batch.append_column(
            "_earlier", pa.array(running_total + counts.cumsum() - counts)
        )
        running_total += counts.sum()
