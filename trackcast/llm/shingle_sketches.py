"""Compute TF-IDF shingle weights and weighted MinHash sketches for each text.

Document frequencies are exact. Texts are grouped into blocks, and each block's distinct shingles
and counts are shuffled to hash-range buckets as packed arrays rather than one row per shingle. Only
shingles that occur in multiple texts are returned to the block. A shingle that occurs in every text
therefore costs one entry per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from trackcast.functions.arrays import from_matrix
from trackcast.llm import ragged
from trackcast.llm.frames import map_groups, shuffle_partitions, materialize
from trackcast.llm.weighted_minhash import Shingler, WeightedSampler
from trackcast.llm.words import (
    LETTER,
    Tokens,
    build_byte_class_table,
    iter_chunk_slices,
    mix64,
)
from trackcast.workspace import delete_intermediates

_BLOCK_BYTES = 4 * 1024 * 1024
_BUCKET_SHINGLES = 500_000


@dataclass(frozen=True)
class SketchConfig:
    """Settings for shingle weighting and MinHash sampling.

    A shingle's weight is ``(1 + ln tf) * (1 + ln((n + s) / (df + s)))`` for ``n`` distinct texts,
    where ``s = 1 + idf_smoothing * n``. Near duplicates raise the document frequency of only their
    shared shingles, so without smoothing, similarity within a cluster would drop as it grows.

    With 24 LSH ``bands`` of 5 samples, texts with similarity 0.8 fail to share a band about once in
    14,000 pairs.
    """

    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    idf_smoothing: float = 0.01
    seed: int = 42

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples


def sketch_texts(texts: DataFrame, config: SketchConfig) -> DataFrame:
    """Replace each ``text`` with its sketch, add a unique ``node`` id and materialize the result.

    A sketch consists of the hashed ``words``, the ``weights`` of their sorted shingles, the mean
    IDF (``rarity``), the LSH band keys (``bands``) and a ``signature`` of one byte per sample.
    """
    passthrough_schema = texts.drop("text").schema.toDDL()
    blocks = materialize(
        texts.mapInArrow(
            _hash_words, f"{passthrough_schema}, block long, n_words long, words binary"
        )
        .withColumn(
            "block", col("block") + shiftleft(spark_partition_id().cast("long"), 32)
        )
        .withColumn("node", monotonically_increasing_id())
    )
    n_texts, n_words = blocks.agg(count("*"), F.sum(col("n_words") + 1)).first()
    n_buckets = max((n_words or 0) // _BUCKET_SHINGLES, 4 * shuffle_partitions(texts))
    doc_freqs = materialize(
        _find_shared_shingles(blocks, Shingler(config.shingle_words), n_buckets)
    )

    def sketch_blocks(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(config.samples, config.seed)
        for start, end in zip(bounds, bounds[1:]):
            yield _sketch_block(batch[start:end], config, sampler, n_texts)

    sketches = materialize(
        map_groups(
            blocks.unionByName(doc_freqs, allowMissingColumns=True),
            ["block"],
            sketch_blocks,
            f"{blocks.drop('block').schema.toDDL()}, "
            "weights binary, rarity double, bands array<long>, signature binary",
        )
    )
    delete_intermediates(blocks, doc_freqs)
    return sketches


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_classes = build_byte_class_table(LETTER)
    bytes_seen = 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _BLOCK_BYTES // 8):
            tokens = Tokens(pc.utf8_lower(batch["text"][chunk]), byte_classes)
            n_words = np.diff(tokens.bounds)
            yield (
                batch[chunk]
                .drop_columns("text")
                .append_column(
                    "block", np.full(len(n_words), bytes_seen // _BLOCK_BYTES)
                )
                .append_column("n_words", n_words)
                .append_column(
                    "words", ragged.pack(tokens.hashes().astype("u4"), tokens.bounds)
                )
            )
            bytes_seen += len(tokens.data) + 256 * len(n_words)


def _find_shared_shingles(
    blocks: DataFrame, shingler: Shingler, n_buckets: int
) -> DataFrame:
    """Return the ``shingles`` per ``block`` that occur in multiple texts, with their ``counts``."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = ragged.unpack(batch["words"], np.uint32)
            block_ids = batch["block"].to_numpy()
            for block in np.unique(block_ids):
                rows = np.flatnonzero(block_ids == block)
                shingle_sets = [
                    shingler(words[bounds[row] : bounds[row + 1]])[0] for row in rows
                ]
                shingles, counts = np.unique(
                    np.concatenate(shingle_sets), return_counts=True
                )
                bucket_ids = ((shingles >> 32) * n_buckets >> 32).view(np.int64)
                bucket_bounds = np.flatnonzero(
                    np.diff(bucket_ids, prepend=-1, append=-1)
                )
                counts_batch = _make_shingle_batch(
                    np.full(len(bucket_bounds) - 1, block),
                    shingles,
                    counts,
                    bucket_bounds,
                )
                yield counts_batch.append_column(
                    "bucket", bucket_ids[bucket_bounds[:-1]]
                )

    def merge_counts(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in zip(bounds, bounds[1:]):
            bucket = batch[start:end]
            shingles, row_bounds = ragged.unpack(bucket["shingles"], np.uint64)
            inverse = np.unique(shingles, return_inverse=True)[1]
            totals = np.bincount(
                inverse, ragged.unpack(bucket["counts"], np.float32)[0]
            )[inverse]
            is_shared = totals > 1
            row_bounds = ragged.lengths_to_bounds(is_shared)[row_bounds]
            rows = _make_shingle_batch(
                bucket["block"], shingles[is_shared], totals[is_shared], row_bounds
            )
            yield rows.filter(np.diff(row_bounds) > 0)

    schema = "block long, shingles binary, counts binary"
    partial_counts = blocks.select("block", "words").mapInArrow(
        emit_partial_counts, f"{schema}, bucket long"
    )
    return map_groups(partial_counts, ["bucket"], merge_counts, schema)


def _make_shingle_batch(
    block_ids: np.ndarray | pa.Array,
    shingles: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    packed = [
        ragged.pack(values, bounds) for values in (shingles, counts.astype(np.float32))
    ]
    return pa.record_batch([block_ids, *packed], ["block", "shingles", "counts"])


def _sketch_block(
    block: pa.RecordBatch, config: SketchConfig, sampler: WeightedSampler, n_texts: int
) -> pa.RecordBatch:
    """Sketch the texts in ``block``, which contains both text rows and shared-shingle rows."""
    shared_shingles, first_indices = np.unique(
        ragged.unpack(block["shingles"].drop_null(), np.uint64)[0], return_index=True
    )
    doc_freqs = np.r_[
        ragged.unpack(block["counts"].drop_null(), np.float32)[0][first_indices], 1.0
    ]
    smoothing = 1 + config.idf_smoothing * n_texts
    idf_table = 1 + np.log(
        (n_texts + smoothing) / (doc_freqs.astype(float) + smoothing)
    )
    padded_shingles = np.r_[shared_shingles, np.uint64(0)]

    texts = block.filter(block["words"].is_valid()).drop_columns(
        ["block", "shingles", "counts"]
    )
    words, bounds = ragged.unpack(texts["words"], np.uint32)
    shingler = Shingler(config.shingle_words)
    weights = []
    mean_idfs = []
    samples = []
    for start, end in zip(bounds, bounds[1:]):
        shingles, counts = shingler(words[start:end])
        positions = shared_shingles.searchsorted(shingles)
        idf = idf_table[np.where(padded_shingles[positions] == shingles, positions, -1)]
        weights.append(((1 + np.log(counts)) * idf).astype(np.float32))
        mean_idfs.append(idf.sum() / len(idf))
        samples.append(sampler(shingles, weights[-1]))

    samples = np.array(samples)
    sample_hashes = mix64(samples + np.arange(config.samples, dtype=np.uint64))
    bands = (
        sample_hashes.reshape(len(texts), config.bands, -1).sum(axis=2).view(np.int64)
    )
    return (
        texts.append_column(
            "weights", pa.array([values.tobytes() for values in weights])
        )
        .append_column("rarity", pa.array(mean_idfs))
        .append_column("bands", from_matrix(bands))
        .append_column(
            "signature", pa.array(map(bytes, samples.astype(np.uint8)), pa.binary())
        )
    )
