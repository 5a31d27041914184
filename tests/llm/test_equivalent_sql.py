import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from trackcast.llm.queries import exact_top_scores
from trackcast.plans.statements import equivalent_sql


@pytest.fixture
def odd_embeddings(tmp_path):
    """Write quantized vectors with many ties. Each edge case has a query and a non-query row."""
    vectors = dict(
        enumerate((np.random.default_rng(1).integers(-2, 3, (200, 3)) / 50).tolist())
    )
    edge_cases = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [math.nan, 1, 1],
        [1, 1, math.inf],
        [-0.001],
        [9] * 5,
    ]
    for i, vector in enumerate(edge_cases):
        vectors[20 * i] = vectors[20 * i + 1] = vector
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    arrow_table = pa.table({"vec_id": list(vectors), "embedding": embeddings})
    pq.write_table(arrow_table, tmp_path / "embeddings.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("data", ["small_data", "odd_embeddings"])
def test_exact_search_matches_equivalent_sql(spark, request, data):
    sf_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.register("embeddings", pq.read_table(f"{sf_dir}/embeddings.parquet"))
        expected = connection.sql(equivalent_sql(exact_top_scores)).to_arrow_table()
    assert expected.num_rows >= 100
    assert_same_rows(exact_top_scores(spark, sf_dir), expected)
