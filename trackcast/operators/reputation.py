"""Target encoding: the mean, count, standard deviation and hit rate of a label per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, stddev_samp, try_divide

from trackcast.functions.aggregates import share
from trackcast.operators.columns import fill_missing, prefix_columns
from trackcast.operators.groups import pooled_mean
from trackcast.operators.joins import Dimension
from trackcast.workspace import parallel_map

# A label strictly above this threshold counts as a hit.
HIT_THRESHOLD = 70

STATISTICS = ("mean", "count", "std", "hit_rate")
ADDITIVE_STATS = ("count", "total", "squares", "hits")


def group_moments(label: str) -> list[Column]:
    """Return aggregates for the mean, count and sample standard deviation (0 for a single row)."""
    return [
        avg(label).alias("mean"),
        F.count(label).alias("count"),
        coalesce(stddev_samp(label), lit(0.0)).alias("std"),
    ]


def hit_rate(label: str, threshold: float = HIT_THRESHOLD) -> Column:
    """Return an aggregate for the fraction of labels strictly above the threshold."""
    return share(col(label) > threshold).alias("hit_rate")


def compute_label_stats(
    df: DataFrame, keys: Sequence[str], label: str, threshold: float = HIT_THRESHOLD
) -> DataFrame:
    """Compute ``STATISTICS`` per key over labelled rows in one aggregation. Supports streaming."""
    labelled = df.filter(col(label).isNotNull())
    return labelled.groupBy(*keys).agg(
        *group_moments(label), hit_rate(label, threshold)
    )


@dataclass(frozen=True)
class Reputation:
    """Target encoder that fits per-key label statistics on one DataFrame and joins them to others."""

    records: Dimension
    overall_mean: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, label: str, threshold: float = HIT_THRESHOLD
    ) -> "Reputation":
        stats = prefix_columns(
            compute_label_stats(df, [key], label, threshold), STATISTICS, key
        )
        dimension = Dimension.of(stats, key)
        return cls(
            dimension, pooled_mean(dimension.table, f"{key}_mean", f"{key}_count")
        )

    @property
    def outputs(self) -> list[str]:
        return [f"{self.records.key}_{name}" for name in STATISTICS]

    def transform(self, df: DataFrame, id_col: str = "row_id") -> DataFrame:
        """Add the ``outputs`` columns. Null or unseen keys get the overall mean and 0 elsewhere."""
        defaults = dict(zip(self.outputs, (self.overall_mean, 0, 0.0, 0.0)))
        return fill_missing(self.records.attach(df, id_col), defaults)


def with_reputation(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    fit_on: DataFrame,
    threshold: float = HIT_THRESHOLD,
    id_col: str = "row_id",
) -> DataFrame:
    """Add label statistics for each column in ``keys``, fitted on ``fit_on``."""
    fit = partial(Reputation.fit, fit_on, label=label, threshold=threshold)
    for encoder in parallel_map(df.sparkSession, fit, keys):
        df = encoder.transform(df, id_col)
    return df


def to_additive_stats(
    df: DataFrame, key: str, label: str, sign: int = 1, threshold: float = HIT_THRESHOLD
) -> DataFrame:
    """Convert each row with an integer label into a signed delta to its key's ``ADDITIVE_STATS``.

    The arithmetic is exact, so rows can be added and retracted in any order without rounding drift.
    """
    value = col(label).cast("decimal(10,0)")
    return df.filter(value.isNotNull()).select(
        key,
        lit(sign).cast("long").alias("count"),
        (sign * value).cast("decimal(38,0)").alias("total"),
        (sign * value * value).cast("decimal(38,0)").alias("squares"),
        (sign * (value > threshold).cast("long")).alias("hits"),
    )


def sum_additive_stats(additive_stats: DataFrame, key: str) -> DataFrame:
    return additive_stats.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in ADDITIVE_STATS]
    )


def finalize_label_stats(additive_stats: DataFrame, key: str) -> DataFrame:
    """Derive ``STATISTICS`` from summed ``ADDITIVE_STATS``."""
    count, total, sum_squares, hits = map(col, ADDITIVE_STATS)
    variance_numerator = (count * sum_squares - total * total).cast("double")
    variance = try_divide(variance_numerator, count * (count - 1.0))
    return additive_stats.select(
        key,
        (total.cast("double") / count).alias("mean"),
        count,
        coalesce(sqrt(variance), lit(0.0)).alias("std"),
        (hits / count).alias("hit_rate"),
    )
