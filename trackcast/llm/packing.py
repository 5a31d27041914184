"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed token counts are randomly projected to a few dimensions. Documents are then
range-sorted by Hilbert curve index, concatenated, and split into full sequences. Only keys and
lengths are sorted; each text is tokenized once and its token ids are shuffled once.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)
from tokenizers import Tokenizer

from trackcast.llm import ragged
from trackcast.llm.frames import with_running_total, materialize, sanitize_text
from trackcast.llm.hilbert import hilbert_keys
from trackcast.llm.tokenizing import BatchEncoder
from trackcast.llm.words import iter_chunk_slices, mix64
from trackcast.workspace import delete_intermediates, tidy

_CURVE_SORT_KEYS = ["key", "doc_id", "row"]
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_along_curve(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
    seed: int = 42,
    copies_apart: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and its token ``ids``.

    A document consists of its tokens followed by ``eos_token_id``, ``doc_tokens`` in total. A piece
    holds ``length`` tokens beginning at ``start``, encoded as little-endian uint32, and is placed
    at ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0 and are full length,
    except that leftover tokens form sequences with power-of-two lengths, so no padding is needed.

    Duplicate rows map to the same point on the curve, and a model that sees them in one sequence
    learns to copy. With ``copies_apart``, the curve is traversed in multiple passes: the first copy
    of every document, then all second copies, and so on. This costs one extra sort of the keys.

    Null text is treated as empty and yields only the EOS token. Texts of any length are split into
    as many pieces as needed. Ties on the curve are broken by ascending id, nulls first. Duplicate
    rows are each packed. Other columns are ignored, and empty input returns no pieces.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_dtype = np.min_scalar_type(max_token_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_json)
        buckets = mix64(np.arange(max_token_id + 1, dtype=np.uint64)).astype(np.uint16)
        projection = np.random.default_rng(seed).standard_normal(
            (dimensions, 2**16), np.float32
        )
        for batch in batches:
            for chunk, ids, bounds in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, bounds[1:], eos_token_id).astype(id_dtype)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "key": _curve_keys(buckets.take(ids), bounds, projection),
                        "doc_tokens": np.diff(bounds) + 1,
                        "ids": ragged.pack(
                            ids_with_eos, bounds + np.arange(len(bounds))
                        ),
                    }
                )

    tokenized = materialize(
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        .mapInArrow(tokenize, "doc_id long, key long, doc_tokens long, ids binary")
        .withColumn("row", monotonically_increasing_id())
    )
    keyed = tokenized.drop("ids")
    sort_keys = _CURVE_SORT_KEYS
    if copies_apart:
        keyed = _with_copy_number(keyed)
        sort_keys = ["lap", *sort_keys]
    cumulative, total_tokens = with_running_total(keyed, sort_keys, "doc_tokens")
    delete_intermediates(keyed)
    positions = cumulative.select(
        "row", (col("through") - col("doc_tokens")).alias("place")
    )
    layout = SequenceLayout(total_tokens, sequence_length)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                yield _split_into_pieces(batch[chunk], id_dtype, layout)

    return (
        tokenized.select("row", "doc_id", "ids")
        .join(positions, "row")
        .mapInArrow(split_documents, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class SequenceLayout:
    """Sequence boundaries in a stream of ``total_tokens`` tokens."""

    def __init__(self, total_tokens: int, length: int):
        self.length = length
        self.n_full, remainder = divmod(total_tokens, length)
        tail_lengths = [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
        self.tail = (
            total_tokens
            - remainder
            + ragged.lengths_to_bounds(np.array(tail_lengths, np.int64))
        )

    def sequence_at(self, positions: np.ndarray) -> np.ndarray:
        tail_ids = self.n_full + np.searchsorted(self.tail, positions, "right") - 1
        return np.where(positions < self.tail[0], positions // self.length, tail_ids)

    def start_of(self, sequence_ids: np.ndarray) -> np.ndarray:
        tail_starts = self.tail[np.maximum(sequence_ids - self.n_full, 0)]
        return np.where(
            sequence_ids < self.n_full, sequence_ids * self.length, tail_starts
        )


@tidy
def _with_copy_number(keyed: DataFrame) -> DataFrame:
    """Add ``lap``, the 1-based row number within each document.

    Uses a running total over a single range sort, so a heavily duplicated document is spread across
    tasks. A sentinel row after each document resets the total to 0.
    """
    reset_rows = keyed.groupBy("key", "doc_id").agg(
        (F.max("row") + 1).alias("row"), (-count("*")).alias("step")
    )
    increments = keyed.withColumn("step", lit(1)).unionByName(
        reset_rows, allowMissingColumns=True
    )
    cumulative, _ = with_running_total(increments, _CURVE_SORT_KEYS, "step")
    return materialize(
        cumulative.filter("step > 0").select(
            *keyed.columns, col("through").alias("lap")
        )
    )


def _curve_keys(
    buckets: np.ndarray, bounds: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    buckets, counts, bounds = ragged.value_counts(buckets, bounds)
    norms = np.sqrt(np.maximum(ragged.sums(counts, bounds), 1))
    weights = np.sqrt(counts, dtype=np.float32)
    points = [
        ragged.sums(axis.take(buckets) * weights, bounds) / norms for axis in projection
    ]

    # A unit vector projects to standard normal coordinates, which tanh makes roughly uniform.
    bits = min(62 // len(projection), 30)
    return hilbert_keys(
        (2**bits - 1) * (1 + np.tanh(0.85 * np.transpose(points))) / 2, bits
    )


def _split_into_pieces(
    docs: pa.RecordBatch, id_dtype: np.dtype, layout: SequenceLayout
) -> pa.RecordBatch:
    ids, bounds = ragged.unpack(docs["ids"], id_dtype)
    positions = docs["place"].to_numpy()
    doc_lengths = np.diff(bounds)
    first_sequence_ids = layout.sequence_at(positions)
    n_pieces = layout.sequence_at(positions + doc_lengths - 1) - first_sequence_ids + 1
    doc_indices = ragged.parent_indices(ragged.lengths_to_bounds(n_pieces))
    sequence_ids = ragged.ranges(first_sequence_ids, n_pieces)
    doc_offsets = positions[doc_indices] - layout.start_of(sequence_ids)
    starts = np.maximum(-doc_offsets, 0)
    piece_bounds = np.r_[bounds[doc_indices] + starts, bounds[-1]]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": np.maximum(doc_offsets, 0),
            "ids": ragged.pack(ids.astype("<u4"), piece_bounds),
        }
    )
