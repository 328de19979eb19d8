"""Test token ids against the reference tokenizer, Hilbert curve ordering, and sequence packing."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm import queries
from lapsewatch.llm.hilbert import hilbert_keys
from lapsewatch.llm.packing import assemble_sequences, pack_along_curve
from lapsewatch.llm.queries import tokenizer_file
from lapsewatch.llm.tokens import Encoder
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    generate_overlapping_documents,
    read_parquet_rows,
)

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2003\uffff'!1aé漢😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_file()).read_text())


def encode_texts(encoder, texts):
    ids, bounds = encoder.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(encoder, tokenize, texts):
    assert encode_texts(encoder, texts) == list(map(tokenize, texts))


def test_common_characters_match_reference_tokenizer(encoder, tokenize):
    texts = [
        "a{0}b {0}{0} 1{0}2 .{0}'s  {0}\n".format(chr(code_point))
        for code_point in range(0x900)
    ]
    assert encode_texts(encoder, texts) == list(map(tokenize, texts))


def test_encoder_supports_word_bpe_tokenizer():
    path = Path(tokenizer_file()).with_name("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert encode_texts(Encoder(path.read_text()), ["Two  Words", ""]) == [expected, []]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [(1, None)], []],
    ids=["awkward", "null", "empty"],
)
def test_packed_sequences_preserve_all_document_tokens(spark, tokenize, rows):
    eos_id, pad_id = 70_000, 70_001
    pieces_df = pack_along_curve(
        make_documents_df(spark, rows), tokenizer_file(), eos_id, sequence_length=100
    )
    sequences = sorted(assemble_sequences(pieces_df, 100, pad_id).collect())
    assert [(row.sequence_id, len(row.ids)) for row in sequences] == [
        (sequence_id, 400) for sequence_id in range(len(sequences))
    ]
    token_ids = unpack_token_ids(b"".join(row.ids for row in sequences))
    eos_positions = [
        -1,
        *(position for position, token in enumerate(token_ids) if token == eos_id),
    ]
    documents = [
        token_ids[prev_eos + 1 : next_eos]
        for prev_eos, next_eos in pairwise(eos_positions)
    ]
    assert sorted(documents) == sorted(
        tokenize(text) for doc_id, text in rows if doc_id is not None
    )
    assert token_ids[eos_positions[-1] + 1 :] == [pad_id] * (
        -(eos_positions[-1] + 1) % 100
    )


def test_packing_is_independent_of_range_partitioning_with_many_duplicates(
    spark, request
):
    rows = generate_overlapping_documents(1, 200) + [
        (1000 + i, "the same text") for i in range(100)
    ]

    def collect_pieces():
        return sorted(
            pack_along_curve(
                make_documents_df(spark, rows), tokenizer_file(), 1, 64
            ).collect()
        )

    single_range_pieces = collect_pieces()
    request.getfixturevalue("as_on_a_cluster")
    assert collect_pieces() == single_range_pieces


def test_adjacent_documents_share_topic(spark):
    rng = random.Random(1)
    topics = [
        ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(30)]
        for _ in range(8)
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 8], k=150)))
        for doc_id in range(240)
    ]
    pieces_df = pack_along_curve(
        make_documents_df(spark, rows), tokenizer_file(), 1
    ).filter("start = 0")
    topic_order = [
        row.doc_id % 8 for row in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean([prev == curr for prev, curr in pairwise(topic_order)]) > 0.8


def test_packed_pieces_report(spark, small_dir, tokenize):
    rows = read_parquet_rows(small_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*tokenize(text), 1], "<u4") for doc_id, text in rows
    }
    packed_counts, position = defaultdict(int), 0
    for piece in (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert piece.offset + piece.length <= 2048
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
