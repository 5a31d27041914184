"""Table-level and per-group statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, try_divide

from trackcast.functions.aggregates import score_quantile
from trackcast.functions.scalar import round_half_even
from trackcast.operators.cells import Aggregates
from trackcast.operators.joins import Dimension


def table_counts(df: DataFrame, cols_by_alias: Mapping[str, str]) -> DataFrame:
    """Return one row with ``n_rows`` and the exact distinct count of each given column."""
    counts = [count_distinct(col).alias(alias) for alias, col in cols_by_alias.items()]
    return df.agg(Aggregates(df).count().alias("n_rows"), *counts)


def global_mean(df: DataFrame, col: str) -> float | None:
    """Return the mean of a column's non-null values, or ``None`` if there are none."""
    return df.agg(avg(col)).first()[0]


def pooled_mean(stats_df: DataFrame, mean_col: str, count_col: str) -> float | None:
    """Compute the global mean from group means and counts, without rescanning the source rows."""
    return stats_df.agg(
        try_divide(F.sum(F.col(mean_col) * F.col(count_col)), F.sum(count_col))
    ).first()[0]


def group_means(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and a ``<col>_mean`` per column for each non-null key."""
    means = [avg(name).alias(f"{name}_mean") for name in cols]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_rows"), *means)
    )


def segment_summary(
    df: DataFrame, key: str, label: str, cols: Sequence[str]
) -> DataFrame:
    """Return each segment's row count, label count, mean and median, and means of ``cols``.

    Means and medians are rounded to two decimals.
    """
    return df.groupBy(key).agg(
        count("*").alias("n_rows"),
        count(label).alias(f"{label}_count"),
        round_half_even(avg(label)).alias(f"{label}_mean"),
        round_half_even(score_quantile(label, 0.5)).alias(f"{label}_median"),
        *[round_half_even(avg(name)).alias(f"{name}_mean") for name in cols],
    )


@dataclass(frozen=True)
class GroupCentres:
    """Per-group column means, used to compute any row's deviation from its group.

    With few groups, joining the means back avoids a shuffle, whereas a window function would send
    all rows of a group to a single task.
    """

    means: Dimension
    cols: list[str]
    suffix: str

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, cols: Sequence[str], suffix: str
    ) -> "GroupCentres":
        means_df = df.groupBy(key).agg(
            *[avg(name).alias(f"{name}_{suffix}") for name in cols]
        )
        return cls(Dimension.of(means_df, key), list(cols), suffix)

    @property
    def outputs(self) -> list[str]:
        return [f"{name}_{self.suffix}" for name in self.cols]

    def transform(self, df: DataFrame, id_col: str = "row_id") -> DataFrame:
        """Add ``<col>_<suffix>``: the value minus its group mean, or null for an unseen group."""
        deviations: dict[str, Column] = {
            out: F.col(name) - F.col(out) for name, out in zip(self.cols, self.outputs)
        }
        return self.means.attach(df, id_col).withColumns(deviations)


def add_group_deviations(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    suffix: str = "rel",
    id_col: str = "row_id",
) -> DataFrame:
    """Add each value's deviation from its group mean as ``<col>_<suffix>``."""
    return GroupCentres.fit(df, key, cols, suffix).transform(df, id_col)
