"""Token ids for a batch of texts, inside a task."""

import string
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from trackcast.llm import ragged
from trackcast.llm.words import (
    LETTER,
    WHITESPACE,
    Tokens,
    build_byte_class_table,
    iter_chunk_slices,
)

# An apostrophe can belong to the letters after it.
_TRAILING_PUNCTUATION = string.punctuation.replace("'", "")
_WORDS_PER_CALL = 256


class BatchEncoder:
    """Gives the ids that a ``tokenizers`` definition gives, without added special tokens.

    A tokenizer that drops case and white space and marks word ends treats a word alike wherever it
    stands. It is asked once about each distinct word of a batch, which is about five times faster.
    Any other tokenizer is given the whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words of the letters a to z need neither normalizing nor a splitting pattern.
        self._bare = Tokenizer(self.tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.works_by_word = bool(word_end) and self._ignores_context()
        if self.works_by_word:
            vocabulary = self.tokenizer.get_vocab()
            ends = [
                number
                for token, number in vocabulary.items()
                if token.endswith(word_end)
            ]
            self._ends_word = np.isin(np.arange(max(vocabulary.values()) + 1), ends)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For one chunk of rows after another: the rows, their ids, and the bounds of each row."""
        parts = list(iter_chunk_slices(texts))
        if not self.works_by_word:
            for rows in parts:
                ids, lengths = self._each(texts[rows].to_pylist())
                yield rows, ids, ragged.lengths_to_bounds(lengths)
            return

        kinds = build_byte_class_table(LETTER)
        words = []
        word_bounds = []
        for rows in parts:
            tokens = Tokens(texts[rows], kinds)
            words.append(tokens.strings())
            word_bounds.append(tokens.bounds)
        words = (
            pa.chunked_array(words, pa.string()).dictionary_encode().combine_chunks()
        )
        ids, lengths = self._words(words.dictionary)
        starts = ragged.lengths_to_bounds(lengths)
        entries = words.indices.to_numpy()
        for rows, bounds in zip(parts, word_bounds):
            own = entries[: bounds[-1]]
            entries = entries[bounds[-1] :]
            counts = lengths.take(own)
            positions = ragged.ranges(starts.take(own), counts)
            yield rows, ids.take(positions), ragged.lengths_to_bounds(
                ragged.sums(counts, bounds)
            )

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per word. Letters and the signs after them are encoded apart."""
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION + WHITESPACE.decode())
        is_plain = np.asarray(pc.utf8_is_alpha(stems)) & self._ends_before_signs(stems)
        data, bounds = ragged.unpack(words)
        cuts = np.repeat(bounds, 2)[:-1]
        cuts[1::2] += pc.binary_length(stems).to_numpy() * is_plain
        halves = ragged.pack(data, cuts).view(pa.string())
        heads = pc.ascii_lower(halves[0::2]).dictionary_encode()
        tails = halves[1::2].dictionary_encode()

        ascii_last = np.argsort(pc.string_is_ascii(heads.dictionary), kind="stable")
        places = np.empty_like(ascii_last)
        places[ascii_last] = np.arange(len(places))
        encoded = [
            self._joined(some)
            for some in self._portions(heads.dictionary.take(ascii_last))
        ]
        encoded += [self._each(some) for some in self._portions(tails.dictionary)]
        ids, lengths = map(np.concatenate, zip(self._each([]), *encoded))
        entries = np.c_[places[heads.indices], tails.indices.to_numpy() + len(places)]
        starts = ragged.lengths_to_bounds(lengths)[entries]
        lengths = lengths[entries]
        return ids[ragged.ranges(starts.ravel(), lengths.ravel())], lengths.sum(axis=1)

    def _ends_before_signs(self, stems: pa.Array) -> np.ndarray:
        """Whether a sign leaves the last letter alone. "İ", for one, sheds a dot that joins it."""
        last = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
        letters = last.dictionary.to_pylist()
        return np.array([self._agree([f"{x}."], [x, "."]) for x in letters], bool)[
            last.indices
        ]

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of letters as one text, and part them again at the word ends."""
        text = " ".join(words)
        tokenizer = self._bare if text.isascii() else self.tokenizer
        ids = np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "u4"
        )
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words) or "" in words:
            return self._each(words)
        return ids, np.diff(ends, prepend=-1)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [
            encoding.ids
            for some in batched(texts, _WORDS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
        ]
        return np.fromiter(chain(*lists), np.uint32), np.fromiter(
            map(len, lists), np.int64
        )

    def _ignores_context(self) -> bool:
        together = " One\ttwo \n" + " ".join(
            f"é{sign}" for sign in _TRAILING_PUNCTUATION
        )
        apart = ["one", "two", *chain(*[("é", sign) for sign in _TRAILING_PUNCTUATION])]
        plain = f"one {string.ascii_lowercase}"
        needs_no_help = self._bare.encode(plain).ids == self._each([plain])[0].tolist()
        return needs_no_help and self._agree([together], apart)

    def _agree(self, texts: list[str], others: list[str]) -> bool:
        return np.array_equal(self._each(texts)[0], self._each(others)[0])

    @staticmethod
    def _portions(words: pa.Array) -> Iterator[list[str]]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            yield words.slice(start, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            ).tolist()
