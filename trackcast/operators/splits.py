"""Train, validation and test splits. No split shuffles the table or depends on its partitioning.

Stable splits hash only the row's id, so assignments do not change as the table grows, but split
sizes are approximate. Exact splits produce exact row counts, so they depend on the full set of ids.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from trackcast.functions.hashing import portable_hash
from trackcast.functions.scalar import band

SEED = 42
TRAIN, VAL, TEST = "train", "val", "test"

_BUCKETS = 10_000


def stable_split(id_col: str, weights: Sequence[float], seed: int = SEED) -> Column:
    """Assign 'train', 'val' or (given a third weight) 'test', roughly in proportion to weights."""
    edges = np.rint(np.cumsum(weights) / sum(weights) * _BUCKETS).astype(int).tolist()
    bucket = portable_hash(id_col, f"split{seed}") % _BUCKETS
    return band(bucket, edges[:-1], (TRAIN, VAL, TEST)[: len(weights)])


def holdout_split(
    df: DataFrame, id_col: str, test_size: float, seed: int = SEED
) -> DataFrame:
    """Add a stable ``split``: 'val' for about ``test_size`` of the rows, otherwise 'train'."""
    return df.withColumn(
        "split", stable_split(id_col, (1 - test_size, test_size), seed)
    )


def three_way_split(
    df: DataFrame, id_col: str, weights: tuple[float, float, float], seed: int = SEED
) -> DataFrame:
    """Add a stable ``split`` of 'train', 'val' and 'test'."""
    return df.withColumn("split", stable_split(id_col, weights, seed))


def assign_folds(df: DataFrame, id_col: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """Add a stable ``fold`` from 0 to k - 1, independent of the split."""
    return df.withColumn("fold", (portable_hash(id_col, f"fold{seed}") % k).cast("int"))


def filter_split(df: DataFrame, name: str) -> DataFrame:
    return df.filter(col("split") == name)


def exact_holdout_split(
    df: DataFrame, id_col: str, test_size: float, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_size`` of the rows, rounded up, else 'train'."""
    order = _ShuffledOrder.of(df, id_col, seed)
    n_train = order.n_rows - _part(order.n_rows, test_size)
    return df.withColumn(
        "split", band(order.key, order.keys_at([n_train]), (TRAIN, TEST))
    )


def exact_three_way_split(
    df: DataFrame,
    id_col: str,
    holdout_fraction: float = 0.3,
    test_fraction: float = 0.5,
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and, for training rows, a ``fold``. Fold sizes differ by at most one row.

    Exactly ``holdout_fraction`` of the rows, rounded up, are held out from 'train'. Of these,
    ``test_fraction``, rounded up, are 'test' and the rest are 'val'.
    """
    order = _ShuffledOrder.of(df, id_col, seed)
    n_holdout = _part(order.n_rows, holdout_fraction)
    n_train = order.n_rows - n_holdout
    fold_ends = [n_train * fold // n_folds for fold in range(1, n_folds + 1)]
    edges = order.keys_at([*fold_ends, order.n_rows - _part(n_holdout, test_fraction)])
    return df.withColumns(
        {
            "split": band(order.key, edges[-2:], (TRAIN, VAL, TEST)),
            "fold": band(order.key, edges[:-1], (*range(n_folds), None)),
        }
    )


def _part(n_rows: int, fraction: float) -> int:
    if not 0 < fraction < 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")
    return math.ceil(n_rows * Fraction(str(fraction)))


@dataclass(frozen=True)
class _ShuffledOrder:
    """An ordering of rows by the hash of their unique ids that avoids a global sort.

    Row counts for 65,536 equal-width hash buckets identify the bucket that contains a given
    position. Only that bucket is sorted to find the row.
    """

    key: Column
    rows: DataFrame
    ranges: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, id_col: str, seed: int) -> "_ShuffledOrder":
        id_hash = xxhash64(lit(seed), id_col)
        key = struct(id_hash.alias("draw"), col(id_col).alias("id"))
        bucketed = df.select(shiftright(id_hash, 48).alias("range"), key.alias("key"))
        counts = bucketed.groupBy("range").count().toArrow().sort_by("range")
        return cls(
            key,
            bucketed,
            counts["range"].to_numpy(),
            counts["count"].to_numpy().cumsum(),
        )

    @property
    def n_rows(self) -> int:
        return int(self.ends.max(initial=0))

    def keys_at(self, positions: Sequence[int]) -> list[Column]:
        """Return the sort keys of the rows at the given zero-based positions, as literals."""
        if not self.n_rows:
            return [self.key for _ in positions]
        bucket_idx = np.searchsorted(self.ends, positions, side="right")
        locations = list(
            zip(
                self.ranges[bucket_idx].tolist(),
                (self.ends[bucket_idx] - positions).tolist(),
            )
        )
        buckets, reverse_ranks = zip(*locations)
        rank_window = Window.partitionBy("range").orderBy(desc("key"))
        candidates = (
            self.rows.filter(col("range").isin(*buckets))
            .select("range", row_number().over(rank_window).alias("step"), "key.*")
            .filter(col("step").isin(*reverse_ranks))
        )
        keys_by_location = {
            (bucket, rank): struct(lit(id_hash).alias("draw"), lit(row_id).alias("id"))
            for bucket, rank, id_hash, row_id in candidates.collect()
        }
        return [keys_by_location[location] for location in locations]
