import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.made_up import table
from tests.support import collect_sorted_rows
from trackcast.llm.components import connected_components
from trackcast.llm.frames import (
    TILE_KEYS,
    attach,
    map_groups,
    with_running_total,
    build_tiles,
)
from trackcast.llm.words import LETTER, Tokens, build_byte_class_table


@given(st.lists(st.text("ab é\n", max_size=40), min_size=2, max_size=6))
def test_tokens_match_whitespace_split_and_hash_by_content(texts):
    tokens = Tokens(pa.array(texts)[1:], build_byte_class_table(LETTER))
    words = [word.rstrip() for word in tokens.strings().to_pylist()]
    words_per_text = [
        words[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]
    assert words_per_text == [text.split() for text in texts[1:]]
    hashes = tokens.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_running_totals_span_range_partitions_and_include_ties(spark, as_if_large):
    rows = [(n // 2, n) for n in range(200)]
    totals_df, grand_total = with_running_total(
        table(spark, rows, "key long, size long"), ["key"], "size"
    )
    assert grand_total == sum(range(200))
    assert collect_sorted_rows(totals_df) == [
        (key, size, sum(range(2 * key + 2))) for key, size in rows
    ]


def test_tiling_splits_skewed_cell_and_pairs_each_query_with_each_row_once(spark):
    candidates_df = spark.range(900).selectExpr("id", "IF(id < 600, 0, id % 7) AS cell")
    queries_df = candidates_df.where("id % 10 = 0")

    def count_candidates(batch, bounds):
        for start, end in zip(bounds, bounds[1:]):
            tile = batch[start:end].to_pandas()
            query_ids = tile.id[tile.is_query].to_numpy()
            counts = np.full(len(query_ids), len(tile) - len(query_ids))
            yield pa.record_batch({"id": query_ids, "met": counts})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        tiled_df = build_tiles(queries_df, candidates_df, "id", 20, 50)
        counts = collect_sorted_rows(
            map_groups(tiled_df, TILE_KEYS, count_candidates, "id long, met long")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    totals = Counter()
    cell_sizes = Counter(cell for _, cell in collect_sorted_rows(candidates_df))
    for query_id, count in counts:
        totals[query_id] += count
    assert totals == {
        query_id: cell_sizes[cell] for query_id, cell in collect_sorted_rows(queries_df)
    }
    assert max(count for _, count in counts) < 100


def test_attach_overwrites_conflicting_columns_except_join_keys(spark):
    docs = table(
        spark, [(1, "a", "b", "c")], "id long, `Mark` string, key string, _found string"
    )
    lookup_df = table(spark, [(2, 7)], "key long, mark long")
    (row,) = attach(docs, lookup_df, {"key": col("id") + 1}).collect()
    assert row.asDict() == {"id": 1, "key": "b", "_found": "c", "mark": 7}


def test_connected_components_of_long_chain_and_large_star(spark, as_if_large):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(200, 500)],
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(table(spark, edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in range(201, 501)
    ]
