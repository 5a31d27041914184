"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from trackcast.functions.hashing import hash_bucket
from trackcast.functions.sql_text import quoted
from trackcast.sources.store import create_small_table
from trackcast.workspace import write_scratch

TILE_KEYS = ["cell", "query_block", "row_block"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def materialize(df: DataFrame, narrow: bool = False) -> DataFrame:
    """Checkpoint ``df`` as a Parquet table in shared storage, so it survives executor loss.

    A ``narrow`` table (one of ids and counts) is coalesced into fewer files. Upstream shuffle files
    are cleaned up immediately.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(df) // 16
    )
    output_df = df.coalesce(n_partitions) if narrow else df
    with _temporary_conf(spark, _SHUFFLE_CLEANUP, "true"):
        return write_scratch(
            output_df, compression="zstd", **{"parquet.block.size": _ROW_GROUP_BYTES}
        )


def sanitize_text(text_col: str) -> Column:
    """Convert the text to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def attach(
    docs: DataFrame, annotations: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``annotations`` to ``docs``.

    ``join_keys`` maps column names in ``annotations`` to expressions on ``docs``. Non-key columns
    are added, replacing any existing columns of the same name.
    """
    new_cols = [name for name in annotations.columns if name not in join_keys]
    doc_cols = [quoted(name) for name in docs.columns if name.lower() not in new_cols]
    tmp_col = unused_column_name(docs)
    packed = annotations.select(struct("*").alias(tmp_col))
    on = [key == col(tmp_col)[name] for name, key in join_keys.items()]
    return docs.join(packed, on, "left").select(
        *doc_cols, *[f"{tmp_col}.{name}" for name in new_cols]
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    tmp_col = unused_column_name(docs)
    df = docs.withColumn(tmp_col, struct_col)
    fields = df.schema[tmp_col].dataType.names
    return df.withColumns({field: col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def unused_column_name(df: DataFrame) -> str:
    name = "_found"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value: str
) -> tuple[DataFrame, int]:
    """Add ``through``, the running total of ``value`` including ties; also return the grand total.

    Rows are range-partitioned and the partitions are summed in parallel. Only one subtotal per
    partition is collected to the driver.
    """
    spark = df.sparkSession
    ranges = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    offsets, total = [], 0
    for partition_id, subtotal in sorted(
        ranges.groupBy("range").agg(F.sum(value)).collect()
    ):
        offsets.append((partition_id, total))
        total += subtotal
    offsets_df = broadcast(
        create_small_table(spark, offsets, "range int, earlier long")
    )
    cumsum = col("earlier") + F.sum(value).over(
        Window.partitionBy("range").orderBy(*order_by)
    )
    return (
        ranges.join(offsets_df, "range").select(*df.columns, cumsum.alias("through")),
        total,
    )


def build_tiles(
    queries: DataFrame,
    rows: DataFrame,
    id_col: str,
    queries_per_block: int,
    rows_per_block: int,
    cost: Column | int = 1,
) -> DataFrame:
    """Co-locate each query with all rows in its ``cell``, in tiles of bounded size.

    Both sides of a cell are hashed into blocks of roughly the given sizes, regardless of cell size.
    Each row is weighted by ``cost``. The ``TILE_KEYS`` columns identify a pair of blocks, and
    ``is_query`` distinguishes the two sides.
    """
    combined = queries.withColumn("is_query", lit(True)).unionByName(
        rows.withColumn("is_query", lit(False)), allowMissingColumns=True
    )
    is_query = col("is_query")
    block_counts = combined.groupBy("cell").agg(
        ceil(F.sum(when(is_query, cost)) / queries_per_block)
        .cast("int")
        .alias("query_blocks"),
        ceil(F.sum(when(~is_query, cost)) / rows_per_block)
        .cast("int")
        .alias("row_blocks"),
    )
    block_counts = materialize(
        block_counts.filter("query_blocks > 0 AND row_blocks > 0"), narrow=True
    )

    def select_by_side(query_col: str, row_col: str) -> Column:
        return when(is_query, col(query_col)).otherwise(col(row_col))

    opposite_blocks = sequence(lit(0), select_by_side("row_blocks", "query_blocks") - 1)
    return (
        combined.join(block_counts, "cell")
        .withColumn(
            "own",
            hash_bucket(select_by_side("query_blocks", "row_blocks"), "tile", id_col),
        )
        .withColumn("other", explode(opposite_blocks))
        .select(
            *combined.columns,
            select_by_side("own", "other").alias("query_block"),
            select_by_side("other", "own").alias("row_block"),
        )
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups; group i starts at ``bounds[i]``.

    This avoids per-group call overhead when there are many small groups. Keys must be integers, and
    the caller must ensure that no group is large.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.r_[0, np.flatnonzero(key_changed) + 1, len(batch)]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = find_group_bounds(batch)[:-1]
            pending = [batch.slice(bounds[-1])]
            if bounds[-1]:
                yield from func(batch.slice(0, bounds[-1]), bounds)
        for batch in pending:
            yield from func(batch, find_group_bounds(batch))

    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    grouped = df.repartition(shuffle_partitions(df), *keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(process_partition, schema)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
