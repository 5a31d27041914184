"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

Rows are hash-partitioned into shards of bounded size, and every query block is run against every
shard. Within a shard, a term's upper bound is its maximum contribution to any score. Terms whose
upper bounds sum to less than the k-th best score are non-essential: a row matching only those terms
cannot reach the top k. Only the essential posting lists are traversed; the non-essential ones are
probed just for the remaining candidates. The per-shard results are then merged. Weights may be
negative.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, transform, when

from trackcast.llm import ragged
from trackcast.llm.frames import TILE_KEYS, map_groups, materialize, build_tiles
from trackcast.llm.vector_search import (
    HITS_SCHEMA_TEMPLATE,
    top_k_per_query,
    deduplicate_vectors,
    split_tile,
    squared_norm,
)

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
_MAX_SQUARED_NORM = 0.999 * 2.0**63


def quantize(vector: Column, scale: float) -> Column:
    """Quantize a dense vector into (``term``, ``weight``) entries.

    The term is the index of element ``x`` and the weight is ``floor(scale * x)``. The weight is
    null where ``x`` is null, not finite, or too large for a long.
    """

    def to_entry(x: Column, position: Column) -> Column:
        scaled = x.cast("double") * scale
        weight = when(F.abs(scaled) < 2.0**63, floor(scaled))
        return struct(position.alias("term"), weight.alias("weight"))

    return transform(vector, to_entry)


def top_k_by_maxscore(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 20_000,
    block_queries: int = 500,
    id_col: str = "vec_id",
    entries_col: str = "entries",
) -> DataFrame:
    """Return each query's exact top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs hold arrays of integer (``term``, ``weight``) entries with unique terms. Every row
    except the one with the query's id is a candidate, even with a score of 0 or less, and ties are
    broken by the smaller id. A row is dropped if its id, its entries or a weight is null, or if its
    score could overflow. Rows are deduplicated by id, keeping the greatest entries. Other columns
    are ignored. The result is empty if either input is empty.
    """
    entries = col(entries_col)
    in_range = squared_norm(entries["weight"]) < _MAX_SQUARED_NORM
    nonzero_entries = F.filter(
        entries, lambda entry: entry["term"].isNotNull() & (entry["weight"] != 0)
    )

    def prepare_vectors(df: DataFrame) -> DataFrame:
        return materialize(
            deduplicate_vectors(df, id_col, when(in_range, nonzero_entries)).withColumn(
                "cell", lit(0)
            )
        )

    def search_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in zip(bounds, bounds[1:]):
            yield from _search_tile(batch[start:end], k)

    tiles = build_tiles(
        prepare_vectors(queries),
        prepare_vectors(rows),
        "vec_id",
        block_queries,
        shard_rows,
    )
    return top_k_per_query(
        map_groups(tiles, TILE_KEYS, search_tiles, HITS_SCHEMA_TEMPLATE.format("long")),
        k,
    )


class Postings:
    """The posting list for one term in a shard: sorted row indices and their weights.

    A term that occurs in more than half of the rows is stored as a dense, zero-filled array.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        self.lowest = int(weights.min())
        self.highest = int(weights.max())
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > n_rows:
            self.rows = slice(None)
            self.weights = np.zeros(n_rows, np.int64)
            self.weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        return max(query_weight * self.lowest, query_weight * self.highest, 0)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if isinstance(self.rows, slice):
            return self.weights.take(rows)
        positions = self.rows[:-1].searchsorted(rows)
        return self.weights[positions] * (self.rows[positions] == rows)


class Shard:
    """An inverted index of a few thousand rows."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray):
        self.n_rows = len(bounds) - 1
        order = np.argsort(terms, kind="stable")
        terms, rows, weights = (
            terms[order],
            ragged.parent_indices(bounds)[order],
            weights[order],
        )
        unique_terms, starts = np.unique(terms, return_index=True)
        self.postings = {
            term: Postings(rows[start:end], weights[start:end], self.n_rows)
            for term, start, end in zip(
                unique_terms.tolist(), starts, np.r_[starts[1:], len(terms)]
            )
        }

    def top(
        self, terms: list[int], query_weights: list[int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's top ``k`` rows and their scores, breaking ties by lower row index."""
        matched = [
            (self.postings[t], w)
            for t, w in zip(terms, query_weights)
            if t in self.postings
        ]
        pending_terms = [
            (postings.bound(weight), weight, postings) for postings, weight in matched
        ]
        pending_terms.sort(key=lambda term: term[0])
        remaining_bound = sum(bound for bound, _, _ in pending_terms)
        scores = np.zeros(self.n_rows, np.int64)
        threshold = np.iinfo(np.int64).min
        n_traversed, next_update = 0, 1

        while pending_terms and remaining_bound >= threshold:
            bound, weight, postings = pending_terms.pop()
            scores[postings.rows] += weight * postings.weights
            remaining_bound = remaining_bound - bound
            n_traversed = n_traversed + 1
            if self.n_rows > k and (
                n_traversed == next_update or remaining_bound < threshold
            ):
                threshold = max(threshold, _top_k_lower_bound(scores, pending_terms, k))
                next_update *= 4

        rows = np.arange(self.n_rows)
        while True:
            candidates = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows.take(candidates)
            scores = scores.take(candidates)
            if not pending_terms:
                top_indices = np.argsort(-scores, kind="stable")[:k]
                return rows[top_indices], scores[top_indices]
            bound, weight, postings = pending_terms.pop()
            scores += weight * postings.probe(rows)
            remaining_bound -= bound


def _top_k_lower_bound(scores: np.ndarray, pending_terms: list[tuple], k: int) -> int:
    """Return a lower bound on the k-th best score by fully scoring the current top ``k`` rows."""
    top_rows = np.flatnonzero(scores >= np.partition(scores, -k)[-k])[:k]
    remaining_scores = sum(
        weight * postings.probe(top_rows) for _, weight, postings in pending_terms
    )
    return int((scores[top_rows] + remaining_scores).min())


def _search_tile(tile: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    queries, rows, self_matches = split_tile(tile)
    if not (len(queries) and len(rows)):
        return
    shard, (terms, query_weights, bounds) = Shard(
        *_unpack_entries(rows)
    ), _unpack_entries(queries)
    hits = []
    for query, (start, end) in enumerate(zip(bounds, bounds[1:])):
        top_rows, scores = shard.top(
            terms[start:end].tolist(), query_weights[start:end].tolist(), k + 1
        )
        hits.append(
            np.c_[np.full(len(top_rows), query), top_rows, scores][
                top_rows != self_matches[query]
            ]
        )
    query_indices, top_rows, scores = np.concatenate(hits).T
    columns = [
        queries["vec_id"].take(query_indices),
        rows["vec_id"].take(top_rows),
        scores,
    ]
    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _unpack_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = batch["vector"].flatten()
    lengths = batch["vector"].value_lengths().to_numpy()
    weights = entries.field("weight").to_numpy().astype(np.int64, copy=False)
    return entries.field("term").to_numpy(), weights, ragged.lengths_to_bounds(lengths)
