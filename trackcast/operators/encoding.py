"""One-hot, label and target encoding of categorical columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from trackcast.functions.scalar import flag
from trackcast.operators.columns import fill_missing
from trackcast.operators.groups import pooled_mean
from trackcast.operators.joins import Dimension, join_group_stats, lookup
from trackcast.workspace import materialize


def one_hot(df: DataFrame, col: str, prefix: str, categories: Iterable) -> DataFrame:
    """Replace ``col`` with a 0/1 column ``<prefix>_<category>`` for each category.

    Categories are passed explicitly so that the schema never depends on the data.
    """
    flags = {
        f"{prefix}_{category}": flag(F.col(col) == category) for category in categories
    }
    return df.withColumns(flags).drop(col)


def build_label_index(df: DataFrame, col: str) -> DataFrame:
    """Assign each distinct non-null value of ``col`` a zero-based ``code`` in sorted order."""
    # Materialize the sorted partitions so each value's partition id and position stay stable.
    values_df = materialize(
        df.select(col)
        .dropna()
        .distinct()
        .repartitionByRange(col)
        .sortWithinPartitions(col)
        .withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(Window.orderBy("slice")) - F.col("size")
    offsets_df = (
        values_df.groupBy("slice")
        .agg(count("*").alias("size"), F.min("place").alias("first"))
        .select("slice", (preceding_count - F.col("first")).alias("offset"))
    )
    code = (F.col("offset") + F.col("place")).cast("int")
    return values_df.join(broadcast(offsets_df), "slice").select(
        col, code.alias("code")
    )


def label_encode(
    df: DataFrame,
    col: str,
    out: str,
    index_df: DataFrame | None = None,
    id_col: str = "row_id",
) -> DataFrame:
    """Add each value's code from ``index_df``, or null for unseen values.

    By default, the index is built from ``df`` with :func:`build_label_index`.
    """
    return lookup(df, index_df or build_label_index(df, col), col, out, id_col=id_col)


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes each key as its mean label, falling back to the ``overall`` mean."""

    means: Dimension
    out: str
    overall: float | None

    @classmethod
    def fit(cls, df: DataFrame, key: str, label: str, out: str) -> "TargetEncoding":
        stats_df = df.groupBy(key).agg(
            avg(label).alias(out), count(label).alias("_count")
        )
        means = Dimension.of(stats_df, key)
        return cls(means, out, pooled_mean(means.table, out, "_count"))

    def transform(self, df: DataFrame, id_col: str = "row_id") -> DataFrame:
        return fill_missing(
            self.means.attach(df, id_col).drop("_count"), {self.out: self.overall}
        )


def target_encode(
    df: DataFrame,
    key: str,
    label: str,
    train_df: DataFrame,
    out: str,
    id_col: str = "row_id",
) -> DataFrame:
    """Add each key's mean label in ``train_df``, falling back to that table's global mean."""
    return TargetEncoding.fit(train_df, key, label, out).transform(df, id_col)


def target_encode_in_sample(
    df: DataFrame, keys: Sequence[str], label: str, id_col: str = "row_id"
) -> DataFrame:
    """Add ``<key>_mean``, the mean label per key over the whole table.

    The mean includes the row's own label, which suits descriptive analysis but causes target
    leakage in a model. Use :func:`out_of_fold_encode` to avoid this.
    """
    encoded_df = df
    for key in keys:
        encoded_df = target_encode(encoded_df, key, label, df, f"{key}_mean", id_col)
    return encoded_df


def out_of_fold_encode(
    df: DataFrame, keys: Sequence[str], label: str, n_folds: int, id_col: str = "row_id"
) -> DataFrame:
    """Add ``<key>_mean`` and ``<key>_count`` of the labels outside the row's own ``fold``.

    Keys with no out-of-fold labels get a count of 0 and the global out-of-fold mean.
    """
    oof_labels = [when(F.col("fold") != fold, F.col(label)) for fold in range(n_folds)]
    global_means = lit(list(df.agg(*map(avg, oof_labels)).first())).cast(
        "array<double>"
    )
    encoded_df = df
    for key in keys:
        mean_col = f"{key}_mean"
        count_col = f"{key}_count"
        fold_stats_df = df.groupBy(key).agg(
            array(*map(avg, oof_labels)).alias(mean_col),
            array(*map(count, oof_labels)).alias(count_col),
        )
        encoded_df = join_group_stats(
            encoded_df, fold_stats_df, key, id_col
        ).withColumns(
            {
                mean_col: coalesce(get(mean_col, "fold"), get(global_means, "fold")),
                count_col: coalesce(get(count_col, "fold"), lit(0)),
            }
        )
    return encoded_df
