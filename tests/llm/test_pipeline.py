from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    make_corpus,
    replace_random_words,
    make_edge_case_corpus,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows
from trackcast.llm.frames import materialize
from trackcast.llm.packing import assemble_sequences
from trackcast.llm.queries import read_corpus_table
from trackcast.sources.store import read_table

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, small_data):
    docs = read_corpus_table(spark, small_data)
    labelled = docs.join(read_corpus_table(spark, small_data, "labels"), "doc_id")
    high_quality_docs = collect_sorted_rows(
        labelled.filter("quality = 1 AND n_chars > 2000"), "doc_id", "text"
    )
    low_quality_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(labelled.filter("quality = 0"), "doc_id")
    }
    (original_id, original_text), passage = high_quality_docs[0], " ".join(
        high_quality_docs[1][1].split(" ")[100:155]
    )
    unique_text = " ".join(reversed(high_quality_docs[2][1].split()))
    injected_texts = [
        original_text,
        replace_random_words(original_text, 1, 2),
        f"{unique_text} {passage}",
    ]
    injected_rows = [
        (1_000 + n, text, "en", "src0", len(text))
        for n, text in enumerate(injected_texts)
    ]
    docs = docs.union(table(spark, injected_rows, docs.schema.toDDL()))
    stage_outputs = []
    for stage in list(STAGES.values())[:-1]:
        output_df = materialize(stage(spark, docs, small_data))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        stage_outputs.append(collect_sorted_rows(docs, "doc_id", "text"))

    filtered, deduplicated, trimmed = map(dict, stage_outputs[:3])
    assert len(low_quality_ids & set(filtered)) <= 1 and set(
        dict(high_quality_docs)
    ) | {1_000, 1_001, 1_002} <= set(filtered)
    assert {original_id, 1_002} <= set(deduplicated) <= set(filtered) - {1_000, 1_001}
    assert set(trimmed) == set(deduplicated) and not any(
        passage in text for text in trimmed.values()
    )
    assert trimmed[1_002].startswith(unique_text[:-10])
    assert set(stage_outputs[3]) < set(trimmed.items()) and set(
        Counter(stage_outputs[3]).values()
    ) == {1, 2}
    first_pieces = STAGES["packing"](spark, docs, small_data).filter("start = 0")
    assert collect_sorted_rows(first_pieces, "doc_id") == [
        (doc_id,) for doc_id, _ in stage_outputs[3]
    ]


@pytest.fixture(scope="module")
def pieces(spark, small_data):
    return corpus_pipeline.run(spark, small_data)


def test_pipeline_packs_sequences_to_full_length(pieces):
    lengths = [
        length
        for _, length in collect_sorted_rows(
            pieces.groupBy("sequence_id").sum("length")
        )
    ]
    assert lengths.count(2048) == sum(lengths) // 2048 > 50


def test_no_sequence_contains_duplicate_documents(pieces):
    assert (
        max(Counter(collect_sorted_rows(pieces.filter("start = 0"), "doc_id")).values())
        == 2
    )
    assert (
        max(Counter(collect_sorted_rows(pieces, "sequence_id", "doc_id")).values()) == 1
    )


def test_cli_writes_matching_sequences_and_report(spark, small_data, pieces, tmp_path):
    corpus_pipeline.main([small_data, str(tmp_path)])
    assert_same_rows(
        read_table(spark, f"{tmp_path}/sequences"), assemble_sequences(pieces)
    )
    _, stage_names, n_rows, n_ids, n_bytes = zip(
        *collect_sorted_rows(read_table(spark, f"{tmp_path}/report"))
    )
    assert stage_names == ("documents", *list(STAGES)[:-1])
    assert (
        n_ids[0] > n_ids[1] > n_ids[2] == n_ids[3] > n_ids[4]
        and n_bytes[2] > n_bytes[3]
    )
    assert n_rows[4] == pieces.filter("start = 0").count()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_data, name):
    edge_case_df = make_edge_case_corpus(
        spark, "n_chars", "score", "copies", "_found", "repeats", "digest"
    )
    result = materialize(STAGES[name](spark, edge_case_df, small_data))
    if name != "packing":
        assert result.columns == edge_case_df.columns
        assert set(collect_sorted_rows(result, *edge_case_df.columns[4:])) <= {
            ("own",) * 5
        }
    assert STAGES[name](spark, make_corpus(spark, []), small_data).collect() == []
