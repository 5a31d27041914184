"""Top-k reports. Ties are broken by ascending key, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from trackcast.operators.cells import Aggregates


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    tiebreak: str,
    rank: str = "rank",
    ascending: bool = False,
) -> DataFrame:
    """Return the ``k`` rows with the highest ``by`` (lowest if ``ascending``), ranked from 1.

    Each task keeps only its local top ``k``, and the ranking window sees at most ``k`` rows.
    """
    order = [asc_nulls_last(by) if ascending else desc_nulls_last(by), asc(tiebreak)]
    return (
        df.orderBy(order)
        .limit(k)
        .withColumn(rank, row_number().over(Window.orderBy(order)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_cols``.

    Superseded rows are pruned map-side, before the shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    ranked = df.withColumn("_place", row_number().over(rank_window))
    return ranked.filter(col("_place") == 1).drop("_place")


def top_categories_per_group(
    df: DataFrame, group: str, category: str, k: int = 3
) -> DataFrame:
    """Return each group's ``k`` most frequent non-null categories, with ``n_rows`` and ``rank``."""
    rank_window = Window.partitionBy(group).orderBy(desc("n_rows"), category)
    return (
        df.filter(col(category).isNotNull())
        .groupBy(group, category)
        .agg(count("*").alias("n_rows"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )


def top_and_bottom_groups(
    df: DataFrame, key: str, label: str, cols: Sequence[str], k: int, min_rows: int = 1
) -> DataFrame:
    """Return the top and bottom ``k`` groups by mean label, with ``side`` 'top' or 'bottom'.

    Each row has ``rank``, ``n_rows`` and the means of the label and ``cols``. Spark pushes the
    rank limit down to every task, so a task emits at most ``k`` groups per side.
    """
    mean_label = col(f"mean_{label}")
    aggs = Aggregates(df)
    group_stats = (
        df.filter(col(key).isNotNull() & col(label).isNotNull())
        .groupBy(key)
        .agg(
            aggs.count().alias("n_rows"),
            *[aggs.mean(name).alias(f"mean_{name}") for name in (label, *cols)],
        )
        .filter(col("n_rows") >= min_rows)
    )
    sort_key = when(col("side") == "top", -mean_label).otherwise(mean_label)
    return (
        group_stats.withColumn("side", explode(lit(["top", "bottom"])))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("side").orderBy(sort_key, key))
        )
        .filter(col("rank") <= k)
    )


def rank_largest_groups(
    df: DataFrame, key: str, label: str, min_rows: int = 30, pool: int = 15, k: int = 3
) -> DataFrame:
    """Rank the ``pool`` largest groups that have at least ``min_rows`` rows.

    ``is_leader`` flags the ``k`` with the highest mean label.
    """
    aggs = Aggregates(df)
    group_stats = (
        df.groupBy(key)
        .agg(aggs.count().alias("n_rows"), aggs.mean(label).alias(f"mean_{label}"))
        .filter(col("n_rows") >= min_rows)
    )
    largest = top_k(group_stats, "n_rows", pool, key, rank="size_rank")
    ranked = top_k(largest, f"mean_{label}", pool, key, rank=f"{label}_rank")
    return ranked.withColumn("is_leader", col(f"{label}_rank") <= k)
