"""Many-to-one joins that handle skewed join keys.

Adaptive query execution does not split a skewed join whose other side is an aggregate on the join
key, and only detects that the aggregate is small after shuffling the large side. The dimension
table is therefore materialized and sized first. It is broadcast if small, and otherwise joined
with the hot keys salted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from trackcast.functions.hashing import hash_bucket
from trackcast.operators.columns import fill_missing
from trackcast.workspace import materialize

SALT_COL = "_salt"

BROADCAST_BYTES_SETTING = "spark.trackcast.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.trackcast.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 64 * 1024 * 1024, HOT_KEY_ROWS_SETTING: 1_000_000}

# Caps the broadcast list of hot keys at a few megabytes. Any key beyond the cap has less than
# 1/250,000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 250_000
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Dimension:
    """A materialized dimension table with one or a few rows per key, and its estimated size."""

    table: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Dimension":
        """Materialize ``df`` and estimate its size. Rows with a null join key never match."""
        materialized_df = materialize(df)
        return cls(materialized_df, key, estimate_size_bytes(materialized_df))

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def attach(self, df: DataFrame, id_col: str = "row_id") -> DataFrame:
        """Left-join the dimension's columns onto ``df``; they are null for unmatched keys.

        ``id_col`` is used for salting and can be any column that distinguishes rows within a key.
        """
        columns = df.columns + [name for name in self.table.columns if name != self.key]
        if self.size_bytes <= _get_int_setting(df, BROADCAST_BYTES_SETTING):
            return df.join(broadcast(self.table), self.key, "left").select(columns)
        limit = _get_int_setting(df, HOT_KEY_ROWS_SETTING)
        left_df, right_df = salt_hot_keys(df, self.table, self.key, id_col, limit)
        return left_df.join(
            right_df.hint("merge"), [self.key, SALT_COL], "left"
        ).select(columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the memory ``df`` needs as the build side of a hash join."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def salt_hot_keys(
    left_df: DataFrame, right_df: DataFrame, key: str, id_col: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COL`` to both sides so each (key, salt) has at most about ``limit`` left rows.

    Left rows with a hot key, including null, are distributed across salts by hashing their id.
    Right rows with that key are replicated for each salt, so no matches are lost.
    """
    key_hash = xxhash64(col(key).cast("string"))
    hot_keys_df = (
        left_df.groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(count("*") / limit).cast("int").alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(materialize(hot_keys_df))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return joined_df.select(*df.columns, salt.alias(SALT_COL))

    return (
        add_salt(left_df, hash_bucket(n_salts, "salt", id_col)),
        add_salt(right_df, explode(sequence(lit(0), n_salts - 1))),
    )


def bounded_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    id_col: str,
    n_ids: int,
    limit: int,
) -> PandasCogroupedOps:
    """Cogroup both sides by key, with at most about ``limit`` left rows per group.

    Each of the ``n_ids`` ids appears at most once per key, so ``n_ids <= limit`` needs no salting.
    """
    if n_ids <= limit:
        return left_df.groupBy(key).cogroup(right_df.groupBy(key))
    left_df, right_df = salt_hot_keys(left_df, right_df, key, id_col, limit)
    return left_df.groupBy(key, SALT_COL).cogroup(right_df.groupBy(key, SALT_COL))


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, key: str, id_col: str = "row_id"
) -> DataFrame:
    """Left-join a table with one row per key, preserving each row of ``df`` exactly once."""
    return Dimension.of(stats_df, key).attach(df, id_col)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    out: str,
    default: float | None = None,
    id_col: str = "row_id",
) -> DataFrame:
    """Add each key's value from the two-column ``lookup_df``, falling back to ``default``."""
    (value_col,) = [name for name in lookup_df.columns if name != key]
    joined_df = join_group_stats(
        df, lookup_df.withColumnRenamed(value_col, out), key, id_col
    )
    return fill_missing(joined_df, {out: default})


def join_by_row_id(
    df: DataFrame, other_df: DataFrame, id_col: str = "row_id"
) -> DataFrame:
    """Left-join on an id that is unique on both sides, so there is no key skew to handle."""
    return df.join(other_df, id_col, "left")


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
