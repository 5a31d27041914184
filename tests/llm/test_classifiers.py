import pickle
import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import make_corpus, random_text, table
from tests.support import data_dir, collect_sorted_rows
from trackcast.llm import ragged
from trackcast.llm.block_max import BlockMaxIndex
from trackcast.llm.labelled import fit_calibration, sample_labelled_docs, sigmoid
from trackcast.llm.quality import QualityModel, fit_quality_model
from trackcast.llm.queries import (
    DECISION_THRESHOLD,
    quality_scores,
    read_corpus_table,
    toxicity_scores,
)
from trackcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from trackcast.llm.word_vectors import WordVectors

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
QUERY_CASES = [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 4, 2)]
FIT_CASES = [(fit_quality_model, QualityModel), (fit_toxicity_model, ToxicityModel)]


def to_csr(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    rows, terms = np.nonzero(matrix)
    return (
        terms,
        matrix[rows, terms],
        ragged.lengths_to_bounds(np.count_nonzero(matrix, axis=1)),
    )


@pytest.mark.parametrize("query, label, folds, fold", QUERY_CASES)
def test_held_out_documents_are_classified_and_calibrated(
    spark, query, label, folds, fold
):
    sf_dir = data_dir("sf0.1")
    scores = query(spark, sf_dir).drop("evidence").toPandas()
    assert len(scores) == read_corpus_table(spark, sf_dir).count()
    assert (
        scores.held_out == [crc32(b"%d" % n) % folds == fold for n in scores.doc_id]
    ).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = scores[scores.held_out].merge(
        read_corpus_table(spark, sf_dir, "labels").toPandas()
    )
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() > 0.9
    assert holdout.score.mean() == pytest.approx(holdout[label].mean(), abs=0.015)
    assert ((holdout.score - holdout[label]) ** 2).mean() < 0.02


@pytest.mark.parametrize("query, label, folds, fold", QUERY_CASES)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, medium_data, tmp_path, query, label, folds, fold
):
    docs = read_corpus_table(spark, medium_data).select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flip_expr = (
        f"IF(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label}) AS {label}"
    )
    labels = read_corpus_table(spark, medium_data, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = [
        collect_sorted_rows(query(spark, str(path)), "doc_id", "score")
        for path in (medium_data, tmp_path)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_empty_training_set_gives_neutral_scores(spark, fit):
    model = fit(make_corpus(spark, []), table(spark, [], LABELS_SCHEMA))
    assert model.score(make_corpus(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(make_corpus(spark, ["some words", None])), "score"
    ) == [(0.5,), (0.5,)]


def test_labelled_sample_is_capped_and_ignores_unmatched_labels(spark):
    docs = make_corpus(spark, [random_text(n, 3) for n in range(50)])
    labels = table(spark, [(n, n % 2, 0) for n in range(500)], LABELS_SCHEMA)
    assert (
        sample_labelled_docs(docs, labels, "quality", 20, "doc_id", "text").count()
        == 20
    )


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert 1 / fit_calibration(3 * logits[:, None], labels, [1.0]) == pytest.approx(
        3, rel=0.05
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat runs",
        "a dog runs",
        "we count to ten",
    ]
    vectors = WordVectors.fit(
        make_corpus(spark, texts).select("text"), 4_096, 64, seed=1
    )
    cat, dog, count = vectors.pool(pa.array(["cat", "dog", "count"]))[:, :64]
    assert cat @ dog == pytest.approx(1) and abs(cat @ count) < 0.5


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 3, (2_000, 40)) * (rng.random((2_000, 40)) < 0.04)
    matrix = matrix[np.argsort(matrix.argmax(axis=1))]
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    visited = []
    score_fn = BlockMaxIndex._block_scores
    monkeypatch.setattr(
        BlockMaxIndex,
        "_block_scores",
        lambda *args: visited.extend(args[-1]) or score_fn(*args),
    )
    index = BlockMaxIndex.of(*to_csr(matrix), 40)
    queries = matrix[::10]
    rows, cosines = index.nearest(*to_csr(queries), 5)
    exact_cosines = (queries @ matrix.T).round(9)
    expected = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :5]
    assert cosines == pytest.approx(np.take_along_axis(exact_cosines, expected, axis=1))
    assert (rows == expected)[cosines > 0].all()
    assert len(visited) < 0.3 * len(queries) * index.maxima.shape[1]


def test_detects_insult_at_end_of_long_text_with_evidence(spark):
    # "Gronk" and "dweezil" are synthetic insults.
    texts = [
        random_text(n, 60) + " you gronk, you dweezil" * (n % 5 == 0)
        for n in range(200)
    ]
    labels = table(spark, [(n, 1, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA)
    model = fit_toxicity_model(make_corpus(spark, texts), labels)
    test_docs = make_corpus(
        spark, [random_text(900, 30_000) + " GRONK! Dweezils!", random_text(901, 60)]
    )
    toxic, non_toxic = model.score(test_docs).orderBy("doc_id").collect()
    assert toxic.score > 0.5 > 0.1 > non_toxic.score
    assert len(toxic.evidence) == 15 and all(
        neighbour.doc_id % 5 == 0 for neighbour in toxic.evidence
    )


def test_detects_toxicity_in_minority_language_with_few_labels(spark):
    # The second language and all insults are synthetic.
    def make_minority_text(seed: int, is_toxic: bool) -> str:
        return (
            " ".join(f"q{word}" for word in random_text(seed, 60).split())
            + " snarp, vrok" * is_toxic
        )

    texts = [
        random_text(n, 60) + " you gronk, you dweezil" * (n % 5 == 0)
        for n in range(200)
    ]
    texts += [make_minority_text(n, n % 5 == 0) for n in range(200, 215)]
    labels = table(spark, [(n, 1, int(n % 5 == 0)) for n in range(215)], LABELS_SCHEMA)
    model = fit_toxicity_model(make_corpus(spark, texts), labels)
    test_docs = make_corpus(
        spark, [make_minority_text(900, True), make_minority_text(901, False), ""]
    )
    toxic, non_toxic, empty = model.score(test_docs).orderBy("doc_id").collect()
    assert {neighbour.doc_id for neighbour in toxic.evidence[:3]} == {200, 205, 210}
    assert toxic.score >= DECISION_THRESHOLD > max(non_toxic.score, empty.score)
    assert len(non_toxic.evidence) == 15 and empty.evidence == []
    assert sorted(model.examples.ids) == list(range(215))


def test_search_is_exact_for_common_and_rare_terms(monkeypatch):
    monkeypatch.setattr("trackcast.llm.block_max._BATCH_PAIRS", 5_000)
    rng = np.random.default_rng(5)
    matrix = rng.random((500, 3_000)) * (
        rng.random((500, 3_000)) < 20 / np.arange(20, 3_020)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows, cosines = BlockMaxIndex.of(*to_csr(matrix[50:]), 3_000).nearest(
        *to_csr(matrix[:50]), 15
    )
    exact_cosines = matrix[:50] @ matrix[50:].T
    assert (rows == np.argsort(-exact_cosines, axis=1)[:, :15]).all()
    assert cosines == pytest.approx(np.take_along_axis(exact_cosines, rows, axis=1))


def test_building_and_pickling_index_uses_less_memory_than_dense_blocks():
    n_rows, n_terms = 8_000, 1_024
    terms = (np.arange(n_rows)[:, None] + np.arange(4)).ravel() % n_terms
    weights = np.full(len(terms), 0.5, np.float32)
    bounds = np.arange(n_rows + 1) * 4
    tracemalloc.start()
    try:
        serialized = pickle.dumps(BlockMaxIndex.of(terms, weights, bounds, n_terms))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < n_rows * n_terms * weights.itemsize / 3
    rows, cosines = pickle.loads(serialized).nearest(
        terms[:4], weights[:4], bounds[:2], 3
    )
    assert rows.tolist() == [[0, 1_024, 2_048]] and cosines.tolist() == [[1, 1, 1]]
