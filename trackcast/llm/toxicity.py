"""Toxicity scoring with k-nearest neighbours over exact TF-IDF cosine similarity.

Toxic and clean texts differ in only a few percent of their words, so plain TF-IDF would find
neighbours by topic rather than tone. Supervised term weighting (Debole and Sebastiani, 2003) keeps
every term but boosts those associated with the label. Terms are lowercased words and their
prefixes, which serve as language-independent stems. An extra background term represents the text's
overall word count, so that an isolated insult and sustained abuse get different vector directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from trackcast.functions.arrays import from_matrix, to_matrix
from trackcast.functions.hashing import hash_bucket
from trackcast.llm import ragged
from trackcast.llm.block_max import BlockMaxIndex
from trackcast.llm.frames import materialize, sanitize_text, with_struct_fields
from trackcast.llm.labelled import fit_calibration, sample_labelled_docs, sigmoid
from trackcast.llm.words import GAP, Tokens, build_byte_class_table, iter_chunk_slices
from trackcast.workspace import delete_intermediates

_STEM_BYTES = (4, 6)

# Used in place of an inverse document frequency for the background term.
_BACKGROUND_WEIGHT = 2.0

# The equivalent scale for the norm of a text's plain TF-IDF weights. Emphasis is added on top.
_BASE_WEIGHT = 0.35

# Exponent controlling how steeply emphasis increases with a term's lift and association.
_STEEPNESS = 4

# A neighbour at cosine distance d has weight 1 / (d + offset), minus the weight at distance 1.
_DISTANCE_OFFSET = 0.1

# One in N labelled texts is held out and classified against the rest to calibrate the votes.
_CALIBRATION_EVERY = 4

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, similarity: double>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of all ``terms`` in the examples, with their ``idf`` and ``emphasis``.

    ``idf`` and ``emphasis`` each have one extra trailing entry for out-of-vocabulary terms.
    """

    terms: np.ndarray
    idf: np.ndarray
    emphasis: np.ndarray

    @property
    def background(self) -> int:
        """The id of the background term, which comes last in every vector."""
        return len(self.terms) + 1

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the term ids, weights and bounds of L2-normalized sparse vectors.

        A vector is empty only if its text has no words.
        """
        words = _words(texts)
        terms, counts, bounds = _count_terms(words, self.terms)
        emphasis = self.emphasis[terms]
        has_words = np.diff(bounds) > 0
        log_lengths = 1 + np.log(np.diff(words.bounds)[has_words])
        weights = (1 + np.log(counts)) * self.idf[terms]

        # Normalize the base weights per text so that a long text does not dilute its toxic terms.
        base_scale = (
            _BASE_WEIGHT
            * log_lengths
            / np.sqrt(ragged.sums(weights**2, bounds)[has_words])
        )
        weights *= emphasis + np.repeat(base_scale, np.diff(bounds)[has_words])

        # Scale the background term by the text's maximum emphasis so it cannot dominate weak terms.
        max_emphasis = np.maximum.reduceat(emphasis, bounds[:-1][has_words])
        terms = np.insert(terms, bounds[1:][has_words], self.background)
        weights = np.insert(
            weights,
            bounds[1:][has_words],
            _BACKGROUND_WEIGHT * log_lengths * max_emphasis,
        )
        bounds = bounds + ragged.lengths_to_bounds(has_words)
        norms = np.sqrt(ragged.sums(weights**2, bounds))
        return terms, weights / np.repeat(norms, np.diff(bounds)), bounds


@dataclass(frozen=True)
class ExampleIndex:
    """A nearest-neighbour index of examples, with the ``vocabulary`` used to vectorize them."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int

    def poll(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the calibration features and nearest neighbours of each text.

        The features are ``log1p`` of the weighted votes for labels 1 and 0, then a constant 1.
        """
        rows, cosines = self.index.nearest(
            *self.vocabulary.vectors(texts), self.neighbours
        )
        is_hit = cosines > 0
        rows = rows[is_hit]
        cosines = cosines[is_hit]
        bounds = ragged.lengths_to_bounds(is_hit.sum(axis=1))
        weights = 1 / (1 - cosines + _DISTANCE_OFFSET) - 1 / (1 + _DISTANCE_OFFSET)
        labels = self.labels[rows]
        votes = ragged.sums(weights[:, None] * np.c_[labels, 1 - labels], bounds)
        evidence = pa.StructArray.from_arrays(
            [self.ids[rows], labels, cosines], ["doc_id", "label", "similarity"]
        )
        return np.c_[np.log1p(votes), np.ones(len(texts))], pa.ListArray.from_arrays(
            bounds, evidence
        )


@dataclass(frozen=True)
class ToxicityModel:
    examples: ExampleIndex
    calibration: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (the full text's probability of label 1) and ``evidence`` (its neighbours).

        No shuffle is required. Both columns depend only on the text, so duplicate rows get the same
        score. Texts without words, including null and empty ones, have no neighbours and share one
        score. Existing columns with these names are overwritten. Empty input gives empty output.
        """
        broadcast_index = docs.sparkSession.sparkContext.broadcast(self.examples)
        calibration = self.calibration

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            votes, evidence = zip(
                *[
                    broadcast_index.value.poll(texts[rows])
                    for rows in iter_chunk_slices(texts)
                ]
            )
            scores = sigmoid((np.vstack(votes) * calibration).sum(axis=1))
            fields = [scores, pa.concat_arrays(evidence)]
            return pa.StructArray.from_arrays(fields, ["score", "evidence"])

        # Mark the UDF nondeterministic so that predicate pushdown on the score cannot duplicate it.
        return with_struct_fields(
            docs, predict.asNondeterministic()(sanitize_text(text_col))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_labelled_rows: int = 20_000,
    half_lift: float = 8.0,
    half_association: float = 15.14,
    neighbours: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on up to ``max_labelled_rows`` labelled texts, computing IDF over all ``docs``.

    The model stores every term in these texts, so its size grows with their length. A term's
    emphasis increases smoothly with its lift (how many times more frequent it is under label 1) and
    with the G-statistic of that association. The two factors equal 0.5 at ``half_lift`` and
    ``half_association`` respectively; the latter defaults to the 0.01% significance level.
    Out-of-vocabulary terms are treated as too rare for the sample and only add to the vector norm.

    Null labels are ignored and texts are deduplicated. Without labels, every score is 0.5.
    """
    sample = materialize(
        sample_labelled_docs(
            docs, labels, label_col, max_labelled_rows, id_col, text_col
        )
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(
            "aside", hash_bucket(_CALIBRATION_EVERY, "calibration", "text") == 0
        )
    )
    terms, train_counts, all_counts = _collect_term_counts(sample)
    idf = _compute_idf(docs.select(sanitize_text(text_col).alias("text")), terms)
    idf = np.r_[idf, 1 + np.log1p(sample.count())]

    def build_index(df: DataFrame, term_counts: np.ndarray) -> ExampleIndex:
        emphasis = np.r_[_term_relevance(term_counts, half_lift, half_association), 0]
        return _index_examples(df, Vocabulary(terms, idf, emphasis), neighbours)

    calibration = _calibrate(
        build_index(sample.filter("NOT aside"), train_counts), sample.filter("aside")
    )
    model = ToxicityModel(build_index(sample, all_counts), calibration)
    delete_intermediates(sample)
    return model


def _words(texts: pa.Array) -> Tokens:
    return Tokens(pc.utf8_lower(texts), build_byte_class_table(GAP))


def _hash_terms(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return all term hashes (whole words first) and the index of each term's source word."""
    long_words = [np.flatnonzero(words.lengths > size) for size in _STEM_BYTES]
    stems = [
        words.hashes(size)[indices] for size, indices in zip(_STEM_BYTES, long_words)
    ]
    hashes = np.concatenate([words.hashes(), *stems]).view(np.int64)
    return hashes, np.concatenate([np.arange(len(words.lengths)), *long_words])


def _count_terms(words: Tokens, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each text's term ids (indices into the sorted ``vocabulary``), counts and bounds.

    Out-of-vocabulary terms are also counted individually, but all get the id ``len(vocabulary)``.
    """
    hashes, word_indices = _hash_terms(words)
    order = np.argsort(word_indices, kind="stable")
    encoded = pc.dictionary_encode(hashes[order])
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    term_ids = vocabulary.searchsorted(distinct)
    term_ids[term_ids == vocabulary.searchsorted(distinct, "right")] = len(vocabulary)
    bounds = word_indices[order].searchsorted(words.bounds)
    term_ranks, counts, bounds = ragged.value_counts(
        ranks[encoded.indices.to_numpy()], bounds
    )
    return term_ids[term_ranks], counts, bounds


def _count_terms_by_label(sample: DataFrame) -> DataFrame:
    """Count each ``term`` by label, for both the training split and the full sample.

    Words are deduplicated within each text.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                words = _words(batch["text"][rows])
                hashes, word_indices = _hash_terms(words)
                row_indices = ragged.parent_indices(words.bounds)[word_indices]
                postings = pa.table(
                    {"term": hashes, "word": hashes[word_indices], "row": row_indices}
                )
                postings = postings.group_by(
                    postings.column_names, use_threads=False
                ).aggregate([])
                for name in ("label", "aside"):
                    postings = postings.append_column(
                        name, batch[name][rows].take(postings["row"])
                    )
                groups = postings.group_by(
                    ["term", "label", "aside"], use_threads=False
                )
                partial_counts = groups.aggregate([([], "count_all")])
                yield from partial_counts.rename_columns(
                    {"count_all": "uses"}
                ).to_batches()

    counts = sample.mapInArrow(
        count_partition, "term long, label int, aside boolean, uses long"
    )
    filters = [
        f"label = {label} AND {split}"
        for split in ("NOT aside", "true")
        for label in (0, 1)
    ]
    return counts.groupBy("term").agg(
        *[expr(f"sum(IF({cond}, uses, 0))") for cond in filters]
    )


def _collect_term_counts(sample: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect sorted term hashes and their per-label counts in the training split and full sample."""
    terms, *count_columns = _count_terms_by_label(sample).toArrow()
    terms, order = np.unique(terms.to_numpy(), return_index=True)
    counts = np.empty((len(count_columns), len(terms)))
    for sorted_counts, column in zip(counts, count_columns):
        sorted_counts[:] = column.to_numpy()[order]
    return terms, counts[:2], counts[2:]


def _term_relevance(
    term_counts: np.ndarray, half_lift: float, half_association: float
) -> np.ndarray:
    """Score the strength and significance of each term's association with label 1, from 0 to 1."""
    (neg, pos), (total_neg, total_pos) = term_counts, term_counts.sum(axis=1)
    term_total = neg + pos
    total = total_neg + total_pos

    def sum_xlogx(*counts: np.ndarray) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    def saturate(value: np.ndarray, midpoint: np.ndarray | float) -> np.ndarray:
        numer = value**_STEEPNESS
        denom = value**_STEEPNESS + midpoint**_STEEPNESS
        return np.divide(numer, denom, out=np.zeros(len(numer)), where=denom > 0)

    g_statistic = 2 * (
        sum_xlogx(pos, neg, total_pos - pos, total_neg - neg, total)
        - sum_xlogx(term_total, total - term_total, total_pos, total_neg)
    )
    lift_factor = saturate(pos * total_neg, half_lift * neg * total_pos)
    return lift_factor * saturate(g_statistic, half_association)


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed IDF, ``1 + ln((1 + n) / (1 + df))``, over all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for rows in iter_chunk_slices(batch["text"]):
                terms = _count_terms(_words(batch["text"][rows]), vocabulary)[0]
                np.add.at(totals, terms[terms < len(vocabulary)], 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    totals = np.ones(len(vocabulary) + 1)
    doc_freqs = (
        texts.mapInArrow(count_partition, "term long, texts long")
        .groupBy("term")
        .sum("texts")
    )
    terms, n_texts = (column.to_numpy() for column in doc_freqs.toArrow())
    totals[terms] += n_texts
    return 1 + np.log(totals[-1] / totals[:-1])


def _index_examples(
    sample: DataFrame, vocabulary: Vocabulary, neighbours: int
) -> ExampleIndex:
    """Build the example index, sorting the examples to keep the block-max bounds tight.

    The sort keys are label, lowest term IDF (which separates languages) and background weight.
    """

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                terms, weights, bounds = vocabulary.vectors(batch["text"][rows])
                yield (
                    batch[rows]
                    .select(["doc_id", "label"])
                    .append_column("terms", ragged.pack(terms.astype(np.int32), bounds))
                    .append_column(
                        "weights", ragged.pack(weights.astype(np.float32), bounds)
                    )
                )

    def sort_key(example: Row) -> tuple:
        min_idf = vocabulary.idf[np.frombuffer(example.terms, np.int32)[:-1]].min(
            initial=np.inf
        )
        background_weight = np.frombuffer(example.weights, np.float32)[-1:].sum()
        return example.label, min_idf, background_weight, example.doc_id

    vectors = sample.mapInArrow(
        vectorize, "doc_id long, label int, terms binary, weights binary"
    )
    examples = sorted(vectors.toLocalIterator(prefetchPartitions=True), key=sort_key)
    ids = np.array([example.doc_id for example in examples], np.int64)
    labels = np.array([example.label for example in examples], np.int32)
    views = [
        (
            np.frombuffer(example.terms, np.int32),
            np.frombuffer(example.weights, np.float32),
        )
        for example in examples
    ]
    index = BlockMaxIndex.of_vectors(views, vocabulary.background + 1)
    return ExampleIndex(vocabulary, index, ids, labels, neighbours)


def _calibrate(examples: ExampleIndex, holdout: DataFrame) -> np.ndarray:
    broadcast_index = holdout.sparkSession.sparkContext.broadcast(examples)

    @arrow_udf("array<double>")
    def compute_votes(texts: pa.Array) -> pa.Array:
        return from_matrix(
            np.vstack(
                [
                    broadcast_index.value.poll(texts[rows])[0]
                    for rows in iter_chunk_slices(texts)
                ]
            )
        )

    holdout_votes = holdout.select(
        "doc_id", "label", compute_votes("text").alias("votes")
    ).toArrow()
    broadcast_index.destroy()
    holdout_votes = holdout_votes.sort_by("doc_id")
    features = to_matrix(holdout_votes["votes"], 3)
    labels = holdout_votes["label"].to_numpy()
    calibration = fit_calibration(features, labels, [1, -1, 0])
    if calibration[1] > 0:
        # Clean neighbours must never raise the score, but a small or homogeneous sample can give
        # them a positive coefficient. Refit without that feature.
        calibration = np.insert(
            fit_calibration(features[:, [0, 2]], labels, [1, 0]), 1, 0
        )
    return calibration
