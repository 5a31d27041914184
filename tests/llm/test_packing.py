import os
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_corpus,
    edge_case_rows,
    random_text,
    table,
)
from tests.support import collect_sorted_rows
from trackcast.llm.hilbert import hilbert_keys
from trackcast.llm.packing import assemble_sequences, pack_along_curve
from trackcast.llm.queries import TOKENIZER_FILE, packed_sequences, read_corpus_table
from trackcast.llm.tokenizing import BatchEncoder

EDGE_CASE_FRAGMENTS = [
    "a",
    "Zb",
    "'s",
    "'",
    ".",
    "!!",
    "7",
    " ",
    "\n",
    "́",
    "İ",
    "Σ",
    " ",
    "\x1f",
    "語",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoder(request):
    encoder = BatchEncoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    )
    assert encoder.works_by_word == (request.param == TOKENIZER_FILE)
    return encoder


def sequence_lengths(pieces) -> list[int]:
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, max_examples=300)
@example(["İ. \u0958! J\u030c, Ab."])
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
            | st.text(max_size=2)
        ).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_per_text_encoding(encoder, texts):
    ((_, ids, bounds),) = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected


def test_packs_every_token_once_without_padding(spark, small_data, ids_of):
    pieces = packed_sequences(spark, small_data)
    texts = collect_sorted_rows(read_corpus_table(spark, small_data), "doc_id", "text")
    ids = {doc_id: ids_of(text) for doc_id, text in texts}
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in collect_sorted_rows(
        pieces
    ):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == crc32(np.array(ids[doc_id][start : start + length], "<u4"))
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    partial_lengths = [length for length in sequence_lengths(pieces) if length != 2048]
    assert sum(partial_lengths) < 2048 and all(
        length.bit_count() == 1 for length in partial_lengths
    )


@pytest.mark.parametrize("apart", [False, True])
def test_edge_case_rows_round_trip_through_packing(
    spark, as_if_large, tokenizer_file, ids_of, apart
):
    docs = make_edge_case_corpus(spark, "key", "row", "ids", "lap")
    pieces = pack_along_curve(docs, tokenizer_file, 1, 500, copies_apart=apart)
    assert max(sequence_lengths(pieces)) == 500
    stream = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            assemble_sequences(pieces), "sequence_id", "ids"
        )
    )
    ids = np.frombuffer(stream, "<u4")
    documents = [
        part.tolist() for part in np.split(ids, np.flatnonzero(ids == 1) + 1)[:-1]
    ]
    assert sorted(documents) == sorted(ids_of(text) for _, text, _ in edge_case_rows())


def test_packing_groups_topics_regardless_of_partitioning(spark, tokenizer_file):
    topics = [
        "cat dog horse sheep goat",
        "red green blue pink grey",
        "one two three four five",
    ]
    docs = make_corpus(
        spark, [f"{topics[n % 3]} " * 30 + random_text(n, 2) for n in range(150)]
    )
    pieces = collect_sorted_rows(
        pack_along_curve(docs, tokenizer_file, 1), "sequence_id", "offset", "doc_id"
    )
    assert np.count_nonzero(np.diff([doc_id % 3 for _, _, doc_id in pieces])) < 20
    repacked_df = pack_along_curve(docs.repartition(5), tokenizer_file, 1)
    assert collect_sorted_rows(repacked_df, "sequence_id", "offset", "doc_id") == pieces


def test_copies_are_packed_in_successive_passes_in_hilbert_order(
    spark, as_if_large, tokenizer_file
):
    copies = {n: 1 + n % 3 for n in range(40)} | {None: 50}
    rows = [(n, random_text(n or 0, 20), "web") for n in Counter(copies).elements()]

    def get_packing_order(**options) -> list[int | None]:
        pieces = pack_along_curve(
            table(spark, rows, DOCUMENTS_SCHEMA), tokenizer_file, 1, **options
        )
        first_pieces = collect_sorted_rows(
            pieces.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
        return [doc_id for _, _, doc_id in first_pieces]

    hilbert_order = list(dict.fromkeys(get_packing_order()))
    expected = [
        n for pass_index in range(50) for n in hilbert_order if pass_index < copies[n]
    ]
    assert get_packing_order(copies_apart=True) == expected


def test_empty_corpus_produces_no_pieces(spark, tokenizer_file):
    assert pack_along_curve(make_corpus(spark, []), tokenizer_file, 1).count() == 0
