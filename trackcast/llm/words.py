"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from trackcast.llm import ragged

# Kinds of bytes. A token is a longest run of one kind, other than GAP.
GAP, LETTER, SIGN = 0, 1, 2

WHITESPACE = b" \t\n\v\f\r"

# Bounds the temporary arrays of a task, which take some tens of bytes per byte of text.
CHUNK_BYTES = 1024 * 1024

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(punctuation: int) -> bytes:
    """The kind of every byte, given that of ASCII punctuation. All beyond ASCII is a letter."""

    def kind(byte: int) -> int:
        if byte in WHITESPACE:
            return GAP
        return LETTER if byte > 127 or chr(byte).isalnum() else punctuation

    return bytes(map(kind, range(256)))


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows with up to ``size`` bytes between them. A longer text comes alone."""
    bounds, start = ragged.unpack(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield slice(start, end)
        start = end


class Tokens:
    """The ``starts`` and ``lengths`` of the tokens in ``data``, and the ``bounds`` of each text."""

    def __init__(self, texts: pa.Array, kinds: bytes):
        self.data, text_bounds = ragged.unpack(texts)
        kind = np.frombuffer(self.data.tobytes().translate(kinds), np.uint8)
        is_edge = np.zeros(len(kind) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=is_edge[1:-1])
        is_edge[text_bounds] = True
        edges = np.flatnonzero(is_edge)
        runs = np.flatnonzero(kind[edges[:-1]] != GAP)
        self.starts = edges[runs]
        self.lengths = edges[runs + 1] - self.starts
        self.bounds = np.searchsorted(self.starts, text_bounds)

    def strings(self) -> pa.Array:
        """Each token with the gap that follows it. Nothing is copied."""
        return ragged.pack(self.data, np.r_[self.starts, len(self.data)]).view(
            pa.string()
        )

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each token, or of its ``first_bytes``."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = np.minimum(self.lengths, first_bytes) if first_bytes else self.lengths
        sums = eight_from[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

        longer = np.flatnonzero(lengths > 8)
        parts = (lengths[longer] - 1) // 8
        token = np.repeat(longer, parts)
        skip = 8 * ragged.ranges(np.ones_like(parts), parts)
        rest = eight_from[self.starts[token] + skip]
        rest &= _PREFIX_MASKS[np.minimum(lengths[token] - skip, 8)]
        np.add.at(sums, token, mix64(mix64(rest) + skip.view(np.uint64)))
        return mix64(sums)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, with the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
