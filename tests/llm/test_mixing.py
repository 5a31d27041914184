from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_corpus,
    edge_case_rows,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows
from trackcast.llm.mixing import apply_mix, plan_mix
from trackcast.llm.queries import read_corpus_table, source_mix


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"Z": 10, "a": 30, "é": 100, None: 0}
    rows = [
        (n, random_text(n, size), source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(table(spark, rows, DOCUMENTS_SCHEMA), [5, 2, 1], budget=1.5)
    assert dict(collect_sorted_rows(plan, "source", "target")) == {
        "Z": 20,
        "a": 60,
        "é": 130,
        None: 0,
    }


def test_tilted_sampling_rates_meet_targets_with_bounded_rounding_error(
    spark, medium_data
):
    mix = source_mix(spark, medium_data).toPandas()
    texts = collect_sorted_rows(read_corpus_table(spark, medium_data), "doc_id", "text")
    assert dict(zip(mix.doc_id, mix["size"])) == {
        n: len(t.encode().split()) for n, t in texts
    }
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    assert ((mix.copies - mix.rate).abs() < 1).all() and mix.copies.max() == 2
    for _, docs in mix.groupby("source"):
        target = docs.target.iloc[0]
        assert target <= 2 * docs["size"].sum() == 2 * docs.source_size.iloc[0]
        assert docs.rate @ docs["size"] == pytest.approx(target, rel=1e-6)
        assert abs(docs.taken.sum() - target) <= docs["size"].max() / 2
        uncapped = docs[(docs.rate < 2) & (docs["size"] > 0)]
        tilts = np.log(uncapped.rate) / uncapped["size"]
        assert ((tilts - tilts.mean()).abs() < 1e-6).all()


def test_rounding_of_skewed_sources_is_independent_of_partitioning(spark, as_if_large):
    rows = [
        (n, random_text(n, 5 + n % 40), "hot" if n % 4 else f"s{n % 12}")
        for n in range(2_000)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    weights = {"hot": 4, "s0": 1, "s4": 1, "s8": 0.01}
    plan = plan_mix(docs, weights, budget=0.7)
    for _, source_plan in plan.toPandas().groupby("source"):
        assert (
            abs(source_plan.copies @ source_plan["size"] - source_plan.target.iloc[0])
            <= 22
        )
    assert_same_rows(plan_mix(docs.repartition(7), weights, budget=0.7), plan)


def test_edge_case_rows_are_resampled_as_planned(spark):
    docs = make_edge_case_corpus(spark, "size", "copies", "id_key")
    plan = plan_mix(docs, {"web": 1, None: 1})
    assert plan.count() == len(edge_case_rows())
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = Counter()
    for row in edge_case_rows():
        expected[row] += (
            1 if not (row[1] or "").strip() else 0 if row[2] == "books" else 2
        )
    assert (
        Counter(collect_sorted_rows(mixed_df, "doc_id", "text", "source")) == expected
    )


def test_empty_corpus_produces_empty_mix(spark):
    docs = make_corpus(spark, [])
    assert apply_mix(docs, plan_mix(docs, {"web": 1})).count() == 0
