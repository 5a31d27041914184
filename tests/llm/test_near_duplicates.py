import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import (
    make_corpus,
    replace_random_words,
    make_edge_case_corpus,
    edge_case_rows,
    random_text,
)
from tests.support import collect_sorted_rows
from trackcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from trackcast.llm.queries import duplicate_classes, read_corpus_table
from trackcast.llm.weighted_minhash import WeightedSampler, weighted_jaccard


def brute_force_duplicate_classes(texts: list[str]) -> list[tuple[int, int, int]]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    smoothing = 1 + 0.01 * len(counts)

    def tf_idf(shingle: tuple, count: int) -> float:
        idf = 1 + math.log((len(counts) + smoothing) / (doc_freq[shingle] + smoothing))
        return (1 + math.log(count)) * idf

    vectors = [
        {s: tf_idf(s, count) for s, count in counts[text].items()} for text in texts
    ]
    totals, classes = [sum(vector.values()) for vector in vectors], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap):
            low, high = sorted([classes[a], classes[b]])
            classes = [low if class_id == high else class_id for class_id in classes]
    return [
        (doc_id, class_id, classes.count(class_id))
        for doc_id, class_id in enumerate(classes)
    ]


@pytest.mark.parametrize("size", [3, 1_500])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(2_000, seed=1)
    shingles = np.sort(rng.integers(2**64, size=size + size // 3, dtype=np.uint64))
    a = shingles[:size], rng.uniform(0.5, 9, size)
    b = shingles[-size:], rng.uniform(0.5, 9, size)
    assert np.mean(sampler(*a) == sampler(*b)) == pytest.approx(
        weighted_jaccard(a, b), abs=0.04
    )
    assert np.mean(sampler(*a) == sampler(a[0], 2 * a[1])) == pytest.approx(
        0.5, abs=0.04
    )


def test_duplicate_classes_match_brute_force(spark, small_data):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_corpus_table(spark, small_data), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(
        duplicate_classes(spark, small_data)
    ) == brute_force_duplicate_classes(texts)


def test_finds_all_duplicates_in_skewed_buckets(spark, as_if_large):
    original = random_text(0, 300)
    variants = [
        replace_random_words(original, seed, 1 + seed % 12) for seed in range(120)
    ]
    edited_variants = [
        replace_random_words(variants[n], 500 + n, 1) for n in range(7, 120, 6)
    ]
    chain = [random_text(1, 300)]
    for seed in range(1_000, 1_012):
        chain.append(replace_random_words(chain[-1], seed, 3))
    unrelated = [random_text(seed, 100) for seed in range(2, 60)]
    texts = [
        *variants,
        *edited_variants,
        *chain,
        *unrelated,
        *[original] * 60,
        original.upper(),
    ]
    classes = near_duplicate_classes(make_corpus(spark, texts), tile_rows=16)
    assert collect_sorted_rows(
        classes, "doc_id", "class_id", "class_size"
    ) == brute_force_duplicate_classes(texts)


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    texts = [f"{random_text(0, 400)} {random_text(seed, 30)}" for seed in range(1, 80)]
    assert drop_near_duplicates(make_corpus(spark, texts)).count() == len(texts)


def test_deduplicates_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark, "digest", "class_id", "node")
    classes = collect_sorted_rows(
        near_duplicate_classes(docs), "doc_id", "class_id", "class_size"
    )
    assert len(classes) == len(edge_case_rows())
    duplicates = [row for row in classes if row[2] > 1]
    assert duplicates == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (5, 5, 2)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in (None, -9, 1, 4, 5, 6, 6, 2**62)
    ]


def test_empty_corpus_has_no_duplicate_classes(spark):
    assert near_duplicate_classes(make_corpus(spark, [])).collect() == []
