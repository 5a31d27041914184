"""Connected components of an edge list, computed using only joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from trackcast.llm.frames import materialize
from trackcast.workspace import delete_intermediates


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's minimum id.

    Roots have no output row. In each iteration, a node takes its smallest neighbour as its parent
    and is relinked to its grandparent, and every other edge is relinked to the parents of its
    endpoints (Liu and Tarjan, 2019). This halves long paths and converges once every component is a
    star. A large component is never collected in one place: its edges are aggregated map-side and
    joined as ordinary rows.
    """
    edges = materialize(
        _build_edges(edges, *map(col, edges.columns), lit(True)), narrow=True
    )
    while edges.filter("moved").count():
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent")), narrow=True
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        moved = ~is_parent_edge | col("above").isNotNull()
        next_edges = materialize(
            _build_edges(joined, src, coalesce("above", "root"), moved), narrow=True
        )
        delete_intermediates(edges, parents)
        edges = next_edges
    return edges.drop("moved")


def _build_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return df.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
