"""Word vectors from random indexing (Kanerva et al., 2000), pooled into document vectors.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors
of adjacent words across the corpus, so words used in similar contexts get similar vectors. Words
are hashed to a fixed number of slots, which bounds the table size regardless of vocabulary size.
Case is preserved and punctuation runs count as words, since both are strong text quality signals.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackcast.llm import ragged
from trackcast.llm.words import SIGN, Tokens, build_byte_class_table, iter_chunk_slices

# Number of slots packed into each shuffled row, and the nonzero values of an index vector.
_BLOCK_SLOTS = 128
_INDEX_SIGNS = (1, 1, -1, -1)


@dataclass(frozen=True)
class WordVectors:
    """One unit-length context vector per slot, or a zero vector if no word hashed to that slot."""

    table: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, n_slots: int, dimensions: int, seed: int
    ) -> "WordVectors":
        """Fit context vectors on the ``text`` column, summing per partition, then per slot block."""
        n_blocks = -(-n_slots // _BLOCK_SLOTS)
        shape = (n_blocks * _BLOCK_SLOTS, dimensions)

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(seed)
            index = rng.integers(
                dimensions, size=(2, len(_INDEX_SIGNS), shape[0]), dtype="i2"
            )
            contexts = np.zeros(shape[0] * dimensions, np.int32)
            for batch in batches:
                for rows in iter_chunk_slices(batch["text"]):
                    tokens, slots = _tokenize_to_slots(batch["text"][rows], shape[0])
                    non_first = np.flatnonzero(_has_previous_token(tokens.bounds))
                    bigrams = slots[non_first - 1], slots[non_first]
                    for side, (word, neighbour) in enumerate([bigrams, bigrams[::-1]]):
                        row_offset = word * dimensions
                        for columns, sign in zip(index[side], _INDEX_SIGNS):
                            np.add.at(
                                contexts,
                                row_offset + columns[neighbour],
                                np.int32(sign),
                            )
            blocks = dict(enumerate(contexts.reshape(n_blocks, -1)))
            yield _serialize_blocks(
                {block: sums for block, sums in blocks.items() if sums.any()}
            )

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                for block, sums in _deserialize_blocks(batch):
                    totals[block] = totals.get(block, 0) + sums
            yield _serialize_blocks(totals)

        schema = "block int, width int, sums binary"
        partial_sums = texts.mapInArrow(sum_contexts, schema).repartition("block")
        table = np.zeros(shape, np.float32)
        for block, sums in _deserialize_blocks(
            partial_sums.mapInArrow(merge_sums, schema).toArrow()
        ):
            table.reshape(n_blocks, -1)[block] = sums
        return cls(table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1))

    @property
    def pooled_width(self) -> int:
        return self.table.shape[1] + 6

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, plus features that mean pooling does not capture.

        These are log word count, log mean word length, the norm of the mean vector, and three
        repetition measures: type-token ratio, word concentration and consecutive repeat rate.
        """
        tokens, slots = _tokenize_to_slots(texts, len(self.table))
        distinct, counts, bounds = ragged.value_counts(slots, tokens.bounds)
        n_words = np.diff(tokens.bounds)
        weights = counts.astype(np.float32)
        inv_n_words = 1 / np.maximum(n_words, 1)
        means = inv_n_words[:, None] * [
            weights[start:end] @ self.table.take(distinct[start:end], axis=0)
            for start, end in zip(bounds, bounds[1:])
        ]
        repeats_previous = (slots == np.roll(slots, 1)) & _has_previous_token(
            tokens.bounds
        )
        return np.column_stack(
            [
                means,
                np.log1p(n_words),
                np.log1p(ragged.sums(tokens.lengths, tokens.bounds) * inv_n_words),
                np.linalg.norm(means, axis=1),
                np.diff(bounds) * inv_n_words,
                np.sqrt(ragged.sums(counts * (counts - 1), bounds)) * inv_n_words,
                ragged.sums(repeats_previous.astype(np.int32), tokens.bounds)
                * inv_n_words,
            ]
        )


def _tokenize_to_slots(texts: pa.Array, n_slots: int) -> tuple[Tokens, np.ndarray]:
    tokens = Tokens(texts, build_byte_class_table(SIGN))
    return tokens, (tokens.hashes() % n_slots).view(np.int64)


def _has_previous_token(bounds: np.ndarray) -> np.ndarray:
    has_previous = np.ones(bounds[-1] + 1, bool)
    has_previous[bounds] = False
    return has_previous[:-1]


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each block's sums using the smallest signed integer type that fits them."""
    downcast = [
        sums.astype(np.min_scalar_type(-1 - np.abs(sums).max()))
        for sums in blocks.values()
    ]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "width": pa.array([sums.itemsize for sums in downcast], pa.int32()),
            "sums": pa.array([sums.tobytes() for sums in downcast], pa.binary()),
        }
    )


def _deserialize_blocks(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for block, width, sums in zip(*batch.columns):
        yield block.as_py(), np.frombuffer(sums.as_buffer(), f"i{width}").astype(
            np.int64
        )
