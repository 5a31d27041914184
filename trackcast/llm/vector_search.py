"""Shared helpers for approximate and exact top-k vector search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, row_number

HITS_SCHEMA_TEMPLATE = "query_id long, vec_id long, score {}"


def deduplicate_vectors(df: DataFrame, id_col: str, vector: Column) -> DataFrame:
    """Return one row per ``vec_id``, keeping the maximum ``vector`` and dropping nulls."""
    vectors = df.select(
        col(id_col).cast("long").alias("vec_id"), vector.alias("vector")
    )
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")).dropna()


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm in double precision, or null if any component is null."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def split_tile(
    tile: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    """Return a tile's queries, its candidates sorted by id, and each query's self-match index.

    The index is -1 if the query is not among the candidates.
    """
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    return (
        queries,
        candidates,
        pc.index_in(queries["vec_id"], candidates["vec_id"]).fill_null(-1).to_numpy(),
    )


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``, pruning others before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", *hits.drop("query_id").columns)
