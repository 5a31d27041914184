"""K-means on standardized columns, keeping the best of several runs on the full dataset.

All runs iterate together: one scan computes the per-cluster sums for every run, so adding runs does
not add scans or cached data. MLlib initializes the centroids for small tables. For large tables,
the runs also share the initialization scans (see ``seeding``).
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, cycle, product

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exists, get, least, lit

from trackcast.functions.sql_text import number
from trackcast.operators.columns import drop_incomplete
from trackcast.operators.groups import group_means
from trackcast.operators.joins import Dimension
from trackcast.operators.points import compute_cluster_sums, point_blocks
from trackcast.operators.scaling import Scaler
from trackcast.operators.seeding import init_centroids
from trackcast.operators.splits import SEED
from trackcast.operators.vectors import (
    feature_array,
    max_concurrent_fits,
    fixed_layout,
    laid_out,
)
from trackcast.workspace import delete_intermediates, parallel_map, materialize

N_INIT = 10
MAX_ITERATIONS = 300
# A run has converged when no centroid moves further than this in one iteration.
TOLERANCE = 0.01

# Up to this row count, separate initialization scans for each run are cheap enough.
_MOST_ROWS_PER_START = 200_000


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model with sorted centroids in standardized space.

    It has fewer than ``k`` centroids only if the data had fewer than ``k`` distinct points.
    """

    scaler: Scaler
    centres: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], k: int, **options) -> "Clusters":
        """Fit ``k`` centroids; see :func:`fit_clusterings`."""
        return fit_clusterings(df, cols, [k], **options)[0]

    def measure(self, df: DataFrame, distance_cols: Sequence[str]) -> DataFrame:
        """Add the distance to each centroid as ``distance_cols``. Null features produce NaN.

        Computing the z-scores once, as non-nullable columns, keeps the generated code small enough
        for the JVM to compile.
        """
        nan = lit(math.nan)
        z_scores = {
            f"_z{i}": coalesce(z, nan) for i, z in enumerate(self.scaler.scaled())
        }
        squared_distances = [
            " + ".join(
                f"({z} - {c}) * ({z} - {c})"
                for z, c in zip(z_scores, map(number, centroid))
            )
            for centroid in self.centres
        ]
        distances = [F.expr(f"sqrt({expr})") for expr in squared_distances] or [nan]
        return (
            df.withColumns(z_scores)
            .withColumns(dict(zip(distance_cols, cycle(distances))))
            .drop(*z_scores)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid and the ``distance`` to it."""
        distance_cols = [
            f"_distance{cluster}" for cluster in range(max(len(self.centres), 2))
        ]
        when_clauses = [
            f"WHEN {name} THEN {cluster}" for cluster, name in enumerate(distance_cols)
        ]
        return (
            self.measure(df, distance_cols)
            .withColumn("distance", least(*distance_cols))
            .withColumn(
                "cluster_id", F.expr(f"CASE distance {' '.join(when_clauses)} END")
            )
            .drop(*distance_cols)
        )

    def centre(self) -> Column:
        """Return the centroid coordinates for each row's ``cluster_id``."""
        centroids = array(*map(lit, self.centres)).cast("array<array<double>>")
        return get(centroids, "cluster_id").alias("centre")


def cluster_rows(df: DataFrame, cols: Sequence[str], k: int, **options) -> DataFrame:
    """Add each row's ``cluster_id`` and its ``distance`` to that cluster's centroid."""
    return Clusters.fit(df, cols, k, **options).assign(df)


def centroid_distances(
    df: DataFrame, cols: Sequence[str], k: int, prefix: str, **options
) -> DataFrame:
    """Add the distances to all ``k`` centroids as ``<prefix>_0`` to ``<prefix>_<k-1>``.

    Centroids repeat if there are fewer than ``k`` distinct points.
    """
    distance_cols = [f"{prefix}_{cluster}" for cluster in range(k)]
    return Clusters.fit(df, cols, k, **options).measure(df, distance_cols)


def cluster_groups(
    df: DataFrame, key: str, cols: Sequence[str], k: int, out: str
) -> Dimension:
    """Cluster groups by their means and return a dimension mapping ``key`` to cluster id ``out``.

    Groups are weighted equally. Null keys and groups with a missing mean are excluded.
    """
    mean_cols = [f"{name}_mean" for name in cols]
    means_df = materialize(drop_incomplete(group_means(df, key, cols), mean_cols))
    clustered_df = cluster_rows(means_df, mean_cols, k, id_col=key, tolerance=1e-9)
    return Dimension.of(clustered_df.select(key, col("cluster_id").alias(out)), key)


def fit_clusterings(
    df: DataFrame,
    cols: Sequence[str],
    k_values: Sequence[int],
    starts: int = N_INIT,
    seed: int = SEED,
    id_col: str = "row_id",
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_ITERATIONS,
) -> list[Clusters]:
    """Fit one k-means model for each of ``k_values``. ``cols`` must have no missing values.

    Every run iterates to convergence on all rows before the lowest-cost one is selected. Warns if
    any run reaches ``max_steps``.
    """
    scaler = Scaler.fit(df, cols)
    scaled_df = scaler.transform(df)
    if scaled_df.filter(exists(feature_array(cols), lambda z: z != 0)).isEmpty():
        # MLlib requires at least two distinct points.
        return [
            Clusters(scaler, [[0.0] * len(cols)] if scaler.n_rows else [])
            for _ in k_values
        ]
    is_large = scaler.n_rows > _MOST_ROWS_PER_START
    # A large table's points are only read to build the blocks, so skip materializing them.
    layout_fn = laid_out if is_large else fixed_layout
    points_df = layout_fn(
        scaled_df, scaler.n_rows, id_col, feature_array(cols).alias("point")
    )
    run_params = list(product(k_values, range(seed, seed + starts)))
    with point_blocks(points_df, len(cols)) as blocks:
        initial_centroids = (
            init_centroids(blocks, run_params)
            if is_large
            else _first_centres(points_df, run_params)
        )
        runs = _run_lloyd_iterations(blocks, initial_centroids, tolerance, max_steps)
    delete_intermediates(points_df)
    if n_unconverged := sum(n_iter >= max_steps for _, _, n_iter in runs):
        message = f"{n_unconverged} of {len(runs)} k-means starts did not settle in {max_steps} steps"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return [
        Clusters(scaler, min(runs_for_k)[1]) for runs_for_k in batched(runs, starts)
    ]


def _first_centres(
    points_df: DataFrame, starts: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Initialize centroids with k-means|| on all rows for each ``(k, seed)`` pair.

    Uses MLlib's RDD API so that the runs can share one cache. The DataFrame API either caches a
    copy of the table per run or deserializes and validates every vector on every pass.
    """
    spark = points_df.sparkSession
    vectors_df = MLUtils.convertVectorColumnsFromML(
        points_df.select(array_to_vector("point").alias("v"))
    )
    vectors_rdd = callMLlibFunc("createRowMatrix", vectors_df, 0, 0).rows().cache()

    def initialize_run(params: tuple[int, int]) -> np.ndarray:
        k, seed = params
        k_means = spark._jvm.org.apache.spark.mllib.clustering.KMeans()
        model = k_means.setK(k).setSeed(seed).setMaxIterations(0).run(vectors_rdd)
        return np.array(
            [list(centroid.toArray()) for centroid in model.clusterCenters()]
        )

    try:
        return parallel_map(
            spark, initialize_run, starts, max_concurrent_fits(points_df)
        )
    finally:
        vectors_rdd.unpersist(False)


def _run_lloyd_iterations(
    blocks: RDD, first: Sequence[np.ndarray], tolerance: float, max_steps: int
) -> list[tuple[float, list[list[float]], int]]:
    """Run Lloyd's algorithm and return the cost, centroids and iteration count of each run."""
    centroids = list(first)
    costs = [0.0] * len(first)
    n_iters = [0] * len(first)
    active_runs = list(range(len(first)))
    while active_runs and max(n_iters) < max_steps:
        totals_by_run = compute_cluster_sums(
            blocks, [centroids[run] for run in active_runs]
        )
        for run, totals in zip(list(active_runs), totals_by_run):
            previous = centroids[run]
            sizes = totals[:, :1]
            sums = totals[:, 1:-1]
            centroids[run] = np.divide(
                sums, sizes, out=previous.copy(), where=sizes > 0
            )
            costs[run] = (
                totals[:, -1].sum() + (previous * (sizes * previous - 2 * sums)).sum()
            )
            n_iters[run] += 1
            if np.linalg.norm(centroids[run] - previous, axis=1).max() <= tolerance:
                active_runs.remove(run)
    return list(
        zip(
            costs,
            [sorted(run_centroids.tolist()) for run_centroids in centroids],
            n_iters,
        )
    )
