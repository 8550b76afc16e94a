"""Tests for suffix-array encoding and decoding against the SentencePiece library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from milepost.llm.queries import PIECE_MODEL, piece_encodings
from milepost.llm.sentence_pieces import (
    PieceCodec,
    decode_ids,
    encode_texts,
    build_suffix_array,
)
from milepost.llm.tables import read_corpus_table
from milepost.llm.words import read_vocabulary
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

MODEL = read_vocabulary(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
PIECES = st.integers(0, len(REFERENCE_TOKENIZER) - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
TEXTS = st.one_of(
    st.text(), st.text(" ▁\n\0-=eat"), st.lists(PIECES, max_size=30).map("".join)
)
EDGE_CASE_PIECES = [
    "<unk>",
    "<s>",
    "</s>",
    "▁",
    "▁Hello",
    *map("<0x{:02X}>".format, " €😀▁".encode()),
]
EDGE_CASE_IDS = st.sampled_from(REFERENCE_TOKENIZER.piece_to_id(EDGE_CASE_PIECES))


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(MODEL)


@given(st.lists(st.integers(1, 2), max_size=60))
def test_suffix_array_is_sorted_up_to_depth(symbols):
    suffix_array = build_suffix_array(np.array([*symbols, 0], np.uint16), 16).tolist()
    prefixes = [symbols[start : start + 16] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols) + 1)) and prefixes == sorted(
        prefixes
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_encode_matches_reference_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_merge_tie_breaking_matches_reference(codec):
    texts = [
        pattern * count + "x"
        for pattern in (" ", "-", "a", "ab", "*")
        for count in range(70)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, num_threads=1
    )


def test_decode_handles_special_and_invalid_ids(codec):
    hello_ids = REFERENCE_TOKENIZER.encode("Hello")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    sequences = [
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [lead_byte_id, *hello_ids],
        [2],
        [],
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in sequences
    ]
    assert codec.decode(pa.array([[None], [10**6], None])).to_pylist() == [
        " ⁇ ",
        " ⁇ ",
        None,
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(EDGE_CASE_IDS, max_size=6), min_size=1, max_size=20))
def test_decode_matches_reference_on_malformed_utf8(codec, sequences):
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in sequences]


def test_rejects_non_bpe_model():
    # Field 3 of the trainer spec is the model type: 2 for BPE and 1 for unigram.
    unigram_model = b"\x18\x01".join(MODEL.rsplit(b"\x18\x02", 1))
    with pytest.raises(ValueError, match="byte-pair"):
        PieceCodec(unigram_model)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "<s> 梦 😀\r\n",
        "ab" * 5_000,
        generate_text(10, 450_000, 10**6),
    ]
    rows = [*enumerate(texts), (2, " "), (None, "no id")]
    encoded = encode_texts(with_colliding_columns(documents(spark, rows), "ids"), MODEL)
    result = decode_ids(with_colliding_columns(encoded, "text"), MODEL).collect()
    assert_colliding_columns_preserved(result)
    assert [(row.doc_id, row.text) for row in result] == rows
    assert [row.ids for row in result] == [
        None,
        *(REFERENCE_TOKENIZER.encode(text) for _, text in rows[1:]),
    ]


def test_handles_empty_table(spark):
    assert encode_texts(documents(spark, []), MODEL).collect() == []


def test_query_matches_reference(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").toArrow().sort_by("doc_id")
    result = piece_encodings(spark, medium_dir).toArrow().sort_by("doc_id")
    assert result["ids"].to_pylist() == REFERENCE_TOKENIZER.encode(
        docs["text"].to_pylist(), num_threads=1
    )
    assert all(result["round_trip"].to_pylist())
