"""Approximate nearest neighbours by inner product: an IVF index with an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid by cosine similarity. A query
first scans its highest-scoring list to get a pruning threshold, then the other probed lists, where
most candidates are pruned after a few blocks of dimensions (see ``dimension_scan``). The number of
lists to probe is calibrated on pilot queries whose true neighbours are found by brute force.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, explode, lit, when

from trackcast.functions.hashing import hash_fraction
from trackcast.llm import ragged
from trackcast.llm.dimension_scan import DimensionScan
from trackcast.llm.frames import TILE_KEYS, map_groups, materialize, build_tiles
from trackcast.llm.vector_search import (
    HITS_SCHEMA_TEMPLATE,
    top_k_per_query,
    deduplicate_vectors,
    split_tile,
    squared_norm,
)
from trackcast.workspace import delete_intermediates

_PAIR_KEYS = ["query_id", "vec_id"]
_LLOYD_STEPS = 10
_SAMPLE_ROWS_PER_LIST = 16

# Maximum number of elements of a vectors-by-centroids product held in memory at once.
_PRODUCT_CELLS = 1 << 21


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: ``rows`` with their list id in ``cell``, plus each list's mean and size."""

    rows: DataFrame
    means: np.ndarray
    sizes: np.ndarray
    rotation: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.98,
        pilot_queries: int = 256,
        block_columns: int = 16,
        n_stddevs: float = 3.0,
        tile_rows: int = 20_000,
        tile_queries: int = 1_000,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        The result has ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Enough lists are
        probed to reach ``target_recall`` on the pilot queries and to cover more than ``k`` rows.
        Self-matches are excluded, and ties are broken by the smaller id. Queries are cleaned as in
        :func:`build_index`; if none remain, the result is empty.
        """
        valid_queries = materialize(_select_valid_vectors(queries, id_col, vector_col))
        pilot = _sample_by_id_hash(valid_queries, pilot_queries)
        n_probes = self._probes_for(pilot, k, target_recall)
        means = self.means
        sizes = self.sizes
        dim = len(self.rotation)
        scan = DimensionScan(self.rotation, block_columns, n_stddevs)

        @arrow_udf("array<long>")
        def select_probe_lists(vectors: pa.Array) -> pa.Array:
            cells, counts = [], []
            for chunk in _portions(_to_padded_matrix(vectors, dim), len(means)):
                order = _probe_order(chunk, means)
                has_enough_rows = sizes[order].cumsum(axis=1) - sizes[order] > k
                probe_mask = (np.arange(len(means)) < n_probes) | ~has_enough_rows
                cells.append(order[probe_mask])
                counts.append(probe_mask.sum(axis=1))
            bounds = ragged.lengths_to_bounds(np.concatenate(counts))
            return pa.ListArray.from_arrays(bounds, np.concatenate(cells))

        def scan_tiles(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for start, end in zip(bounds, bounds[1:]):
                yield from _scan_tile(batch[start:end], scan, k)

        def search_lists(probes: DataFrame) -> DataFrame:
            tiles = build_tiles(
                probes.drop("cells"), self.rows, "vec_id", tile_queries, tile_rows
            )
            return map_groups(
                tiles, TILE_KEYS, scan_tiles, HITS_SCHEMA_TEMPLATE.format("double")
            )

        routed_queries = materialize(
            valid_queries.withColumn("cells", select_probe_lists("vector"))
        )
        no_threshold = lit(-math.inf)
        first_probes = routed_queries.withColumns(
            {"cell": col("cells")[0], "bar": no_threshold}
        )
        initial_hits = materialize(
            top_k_per_query(search_lists(first_probes), k), narrow=True
        )
        thresholds = initial_hits.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        remaining_probes = (
            routed_queries.join(thresholds, "vec_id", "left")
            .withColumn("bar", coalesce("bar", no_threshold))
            .withColumn("cell", explode(F.slice("cells", 2, len(means))))
        )
        delete_intermediates(valid_queries)
        return top_k_per_query(
            initial_hits.drop("rank").union(search_lists(remaining_probes)), k
        )

    def recall_of(
        self,
        hits: DataFrame,
        queries: DataFrame,
        k: int,
        sample_queries: int = 1_000,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> float:
        """Estimate recall@k of ``hits`` against brute-force results for a sample of the queries."""
        ground_truth = self._brute_force(
            _sample_by_id_hash(
                _select_valid_vectors(queries, id_col, vector_col), sample_queries
            ),
            k,
        )
        joined = ground_truth.join(
            hits.selectExpr("query_id", "vec_id", "1 AS hit"), _PAIR_KEYS, "left"
        )
        n_found, n_true = joined.agg(count("hit"), count("*")).first()
        return n_found / n_true if n_true else 1.0

    def _probes_for(self, pilot: pa.RecordBatch, k: int, target_recall: float) -> int:
        ground_truth = self._brute_force(pilot, k).select("query_id", "cell").toArrow()
        if not len(ground_truth):
            return 1
        order = _probe_order(
            _to_padded_matrix(pilot["vector"], len(self.rotation)), self.means
        )
        query_indices = np.searchsorted(pilot["vec_id"], ground_truth["query_id"])
        probe_ranks = np.argsort(order, axis=1)[
            query_indices, ground_truth["cell"].to_numpy()
        ]
        return int(np.quantile(probe_ranks, target_recall, method="higher")) + 1

    def _brute_force(self, queries: pa.RecordBatch, k: int) -> DataFrame:
        """Find the exact neighbours and their ``cell`` for a small query batch in one full scan."""
        dim = len(self.rotation)
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = _to_padded_matrix(queries["vector"], dim)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("vec_id")
                ids = batch["vec_id"].to_numpy()
                rows = _to_padded_matrix(batch["vector"], dim)
                for chunk in _portions(np.arange(len(query_matrix)), len(rows)):
                    scores = np.where(
                        query_ids[chunk, None] == ids,
                        -np.inf,
                        query_matrix[chunk] @ rows.T,
                    )
                    top_rows = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                    scores = np.take_along_axis(scores, top_rows, axis=1)
                    cells = batch["cell"].to_numpy()[top_rows][scores > -np.inf]
                    yield _make_hits_batch(
                        query_ids[chunk], ids[top_rows], scores
                    ).append_column("cell", cells)

        return top_k_per_query(
            self.rows.mapInArrow(
                search_batches, HITS_SCHEMA_TEMPLATE.format("double, cell long")
            ),
            k,
        )


def build_index(
    vectors: DataFrame,
    n_lists: int | None = None,
    sample_rows: int = 32_768,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an IVF index with up to ``n_lists`` centroids, fitted on about ``sample_rows`` rows.

    ``n_lists`` defaults to half the square root of the row count, capped by what the sample can
    support. Rows are dropped if their id is null, or their vector is null, empty, zero, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input gives an index that returns
    no results.
    """
    valid_vectors = materialize(_select_valid_vectors(vectors, id_col, vector_col))
    n_rows, dim = valid_vectors.agg(
        count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    sample = _to_padded_matrix(
        _sample_by_id_hash(valid_vectors, sample_rows)["vector"], dim
    )
    n_lists = n_lists or min(
        math.isqrt(n_rows) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST
    )
    rng = np.random.default_rng(seed)
    centroids, means = _fit_centres(
        sample if len(sample) else np.ones((1, dim)), n_lists, rng
    )

    @arrow_udf("long")
    def assign_list(batch: pa.Array) -> pa.Array:
        return pa.array(_nearest_centres(_to_padded_matrix(batch, dim), centroids))

    rows = materialize(valid_vectors.withColumn("cell", assign_list("vector")))
    delete_intermediates(valid_vectors)
    sizes = np.zeros(len(centroids), np.int64)
    for cell, size in rows.groupBy("cell").count().collect():
        sizes[cell] = size
    return VectorIndex(rows, means, sizes, np.linalg.qr(rng.normal(size=(dim, dim))).Q)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col)
    has_valid_norm = squared_norm(vector).between(math.ulp(0), np.finfo(float).max / 8)
    return deduplicate_vectors(df, id_col, when(has_valid_norm, vector))


def _sample_by_id_hash(df: DataFrame, sample_size: int) -> pa.RecordBatch:
    """Collect about ``sample_size`` rows, sampled by id hash and sorted by id."""
    sample = df.filter(
        hash_fraction("sample", "vec_id") * df.count() < sample_size
    ).toArrow()
    columns = [column.combine_chunks() for column in sample.sort_by("vec_id").columns]
    return pa.record_batch(columns, sample.column_names)


def _fit_centres(
    sample: np.ndarray, n_lists: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit spherical k-means and return the unit centroids and each cluster's mean vector."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = rng.permutation(unit_vectors)[: max(n_lists, 1)]
    for _ in range(_LLOYD_STEPS):
        cells = _nearest_centres(unit_vectors, centroids)
        order = np.argsort(cells, kind="stable")
        bounds = ragged.lengths_to_bounds(np.unique(cells, return_counts=True)[1])
        centroids = ragged.sums(unit_vectors[order], bounds)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-12
    return centroids, ragged.sums(sample[order], bounds) / np.diff(bounds)[:, None]


def _scan_tile(
    tile: pa.RecordBatch, scan: DimensionScan, k: int
) -> Iterator[pa.RecordBatch]:
    queries, rows, self_matches = split_tile(tile)
    if len(queries) and len(rows):
        matrices = [
            _to_padded_matrix(batch["vector"], len(scan.rotation))
            for batch in (queries, rows)
        ]
        top_rows, scores = scan.nearest(
            *matrices, self_matches, queries["bar"].to_numpy(), k
        )
        yield _make_hits_batch(
            queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()[top_rows], scores
        )


def _make_hits_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    is_hit = scores > -np.inf
    columns = [np.repeat(query_ids, is_hit.sum(axis=1)), ids[is_hit], scores[is_hit]]
    return pa.record_batch(columns, [*_PAIR_KEYS, "score"])


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``dim``."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _portions(vectors, len(centroids))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _probe_order(queries: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.argsort(-queries @ means.T, axis=1, kind="stable")


def _portions(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * n_columns // _PRODUCT_CELLS + 1)
