"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, octet_length, sha2, size

from trackcast.llm.frames import sanitize_text
from trackcast.llm.licenses import scan_licenses
from trackcast.llm.maxscore import quantize, top_k_by_maxscore
from trackcast.llm.mixing import plan_mix
from trackcast.llm.near_duplicates import near_duplicate_classes
from trackcast.llm.nearest import build_index
from trackcast.llm.packing import pack_along_curve
from trackcast.llm.quality import QualityModel, fit_quality_model
from trackcast.llm.repeats import remove_spans, find_repeats
from trackcast.llm.sharding import assign_shards
from trackcast.llm.toxicity import fit_toxicity_model
from trackcast.sources.tables import input_path

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

# Both nearest-neighbour searches use every twentieth vector as a query.
QUERY_EVERY = 20
NEIGHBOURS = 20

SHARDS = 256

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 other embeddings by inner product for every twentieth one."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(_select_query_vectors(vectors), NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    rate = F.round("rate", 6).alias("rate")
    return build_mix_plan(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        rate,
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(read_corpus_table(spark, data_dir), SHARDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of labels."""
    docs = read_corpus_table(spark, data_dir)
    scored = train_quality_model(docs, data_dir).score(docs)
    return _select_predictions(scored, _is_quality_holdout())


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 inner products for every twentieth embedding, quantized to 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize(col("embedding"), 64).alias("entries"))
    return top_k_by_maxscore(vectors, _select_query_vectors(vectors), NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with evidence, holding out 25% of labels."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = _fold_id(4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    return _select_predictions(
        fit_toxicity_model(docs, labels).score(docs), is_holdout, "evidence"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id and size of each document's cluster of exact and near duplicates."""
    classes = near_duplicate_classes(read_corpus_table(spark, data_dir))
    return classes.select("doc_id", "class_id", "class_size")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings duplicated in the corpus."""
    with_repeats = find_repeats(read_corpus_table(spark, data_dir), min_bytes=400)
    text = sanitize_text("text")
    spans = col("repeats")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return with_repeats.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans(text, spans), 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the matching sentences."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with a token id checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, SOURCE_WEIGHTS, budget=1.5, max_copies=2)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, copies_apart: bool = False
) -> DataFrame:
    """Pack documents using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_along_curve(
        docs, tokenizer_file, END_ID, sequence_length=2048, copies_apart=copies_apart
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_EVERY == 0)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _fold_id(5) == 0


def _select_predictions(
    scored: DataFrame, is_holdout: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols
    )
