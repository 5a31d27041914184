import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tests.llm.made_up import table
from tests.support import collect_sorted_rows
from trackcast.llm import ragged
from trackcast.llm.dimension_scan import DimensionScan
from trackcast.llm.maxscore import Postings, Shard, quantize, top_k_by_maxscore
from trackcast.llm.nearest import build_index
from trackcast.llm.queries import (
    approximate_neighbours,
    exact_top_scores,
    read_corpus_table,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [1.0]),
    (3, [1.0, 0.0]),
    (4, [-2.0, 0.5]),
    (5, [0.0, 0.0]),
    (6, None),
    (7, [1.0, None]),
    (8, [math.nan, 1.0]),
    (9, [1.0, math.inf]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def read_vectors(spark, folder: str) -> np.ndarray:
    rows = collect_sorted_rows(
        read_corpus_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    return np.array([vector for _, vector in rows])


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_shard(matrix: np.ndarray) -> Shard:
    rows, terms = np.nonzero(matrix)
    return Shard(
        terms,
        matrix[rows, terms],
        ragged.lengths_to_bounds(np.count_nonzero(matrix, axis=1)),
    )


def test_neighbours_have_exact_scores_and_high_recall(spark, medium_data):
    vectors = read_vectors(spark, medium_data)
    actual = collect_sorted_rows(approximate_neighbours(spark, medium_data))
    expected = brute_force_top_k(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
    dot_products = [
        vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(dot_products, rel=1e-12)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_recall_stays_high_with_varying_norms_and_many_duplicates(spark, as_if_large):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(1_500, 40)) * rng.lognormal(0, 0.5, (1_500, 1))).astype(
        "f4"
    )
    vectors[::3] = vectors[0]
    df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = build_index(df, sample_rows=500)
    queries = df.filter("vec_id % 10 = 0")
    actual = index.search(queries, 10, pilot_queries=60, tile_rows=100, tile_queries=40)
    expected = brute_force_top_k(vectors.astype(float), range(0, 1_500, 10), 10)
    measured_recall = recall(collect_sorted_rows(actual), expected)
    assert measured_recall >= 0.9
    assert index.recall_of(actual, queries, 10) == pytest.approx(
        measured_recall, abs=0.02
    )


def test_first_block_prunes_most_distant_candidates():
    rng = np.random.default_rng(1)
    scan = DimensionScan(np.linalg.qr(rng.normal(size=(128, 128))).Q, 32, 3.0)
    vectors = rng.normal(size=(500, 128))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    diffs = scan.blocks(vectors)[0] - scan.blocks(vectors[:1])[0]
    assert (
        np.mean((diffs**2).sum(axis=1) > scan.allowed_shares()[0] * (2 - 2 * 0.8))
        > 0.95
    )
    _, candidate_indices = scan.survivors(
        scan.blocks(vectors[:1]), scan.blocks(vectors), np.r_[0.8]
    )
    assert candidate_indices.tolist() == [0]


def test_approximate_search_excludes_invalid_and_zero_vectors(spark):
    df = table(spark, EDGE_CASE_VECTORS, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "0 AS cell", "0 AS score"
    )
    actual = collect_sorted_rows(build_index(df).search(df.filter("vec_id > 2"), 20))
    assert actual == [
        *[(3, 1, 1, 1.0), (3, 2, 2, 1.0), (3, 3, 4, -2.0)],
        *[(4, 1, 1, -2.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    ]
    assert build_index(df.limit(0)).search(df, 20).collect() == []
    assert build_index(df).search(df.limit(0), 20).collect() == []


@settings(deadline=None)
@given(
    arrays(np.int64, (30, 8), elements=st.sampled_from([0, 0, 0, 1, 2, 9, -3])),
    st.integers(1, 35),
)
def test_shard_returns_exact_top_k(matrix, k):
    rows, scores = make_shard(matrix).top(list(range(8)), matrix[0].tolist(), k)
    expected = np.argsort(-matrix @ matrix[0], kind="stable")[:k]
    assert rows.tolist() == expected.tolist()
    assert scores.tolist() == (matrix[expected] @ matrix[0]).tolist()


def test_frequent_low_weight_term_is_probed_only_for_candidate_rows(monkeypatch):
    matrix = np.c_[np.ones(1_000, np.int64), (np.arange(1_000) % 100 == 0) * 50]
    probed_rows, original_probe = [], Postings.probe
    monkeypatch.setattr(
        Postings,
        "probe",
        lambda *args: probed_rows.extend(args[-1]) or original_probe(*args),
    )
    assert make_shard(matrix).top([0, 1], [1, 1], 3)[0].tolist() == [0, 100, 200]
    assert set(probed_rows) == set(range(0, 1_000, 100))


def test_exact_top_scores_match_brute_force(spark, medium_data):
    vectors = np.floor(64 * read_vectors(spark, medium_data)).astype(np.int64)
    expected = brute_force_top_k(vectors, range(0, len(vectors), 20), 20)
    assert collect_sorted_rows(exact_top_scores(spark, medium_data)) == expected


def test_shard_merge_is_exact_with_ties_and_duplicates(spark, as_if_large):
    vectors = np.random.default_rng(2).choice([0, 0, 0, 1, -1, 4], size=(600, 12))
    vectors[::3] = vectors[0]
    df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    df = df.withColumn("entries", quantize(col("embedding"), 1))
    queries = df.filter("vec_id % 7 = 0")
    actual = top_k_by_maxscore(df, queries, 15, shard_rows=50, block_queries=20)
    assert collect_sorted_rows(actual) == brute_force_top_k(
        vectors, range(0, 600, 7), 15
    )


def test_exact_search_excludes_invalid_vectors_but_keeps_zero_vectors(spark):
    df = table(
        spark, [*EDGE_CASE_VECTORS, (10, [1e30, 1.0])], EMBEDDINGS_SCHEMA
    ).selectExpr("*", "1 AS cell")
    df = df.withColumn("entries", quantize(col("embedding"), 2))
    actual = collect_sorted_rows(
        top_k_by_maxscore(df, df.filter("vec_id = 3 OR vec_id > 4"), 20)
    )
    assert actual == [
        *[(3, 1, 1, 4), (3, 2, 2, 4), (3, 3, 5, 0), (3, 4, 4, -8)],
        *[(5, rank, rank, 0) for rank in range(1, 5)],
    ]
    assert top_k_by_maxscore(df.limit(0), df, 20).collect() == []
