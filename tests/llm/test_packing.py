"""Tests for sequence packing: token IDs round-trip exactly and split points are optimal."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.packing import PackingConfig, find_optimal_splits, pack_documents
from milepost.llm.queries import WORD_TOKENIZER, packed_sequences
from milepost.llm.tables import read_corpus_table
from milepost.llm.words import read_vocabulary
from tests.llm.corpora import documents, generate_text, with_colliding_columns

VOCABULARY = read_vocabulary(WORD_TOKENIZER)
TOKENIZER = Tokenizer.from_buffer(VOCABULARY)


def encode_text(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def sort_and_validate_pieces(pieces_df, max_length: int) -> tuple[list, dict[int, int]]:
    """Return the sorted pieces and sequence lengths, asserting there are no gaps or overflows."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted_pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_length
    return sorted_pieces, sequence_lengths


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=30)
)
def test_monotonic_queue_finds_minimum_cost_splits(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_costs = {0: 0}
    for end in positions[1:]:
        costs = [
            cost + 10 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 10
        ]
        min_costs[end] = min(costs) + penalties[end]
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and all(
        b - a <= 10 for a, b in pairwise(splits)
    )
    assert (
        sum(10 - (b - a) + penalties[b] for a, b in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_splits_prefer_document_then_sentence_boundaries(spark):
    rows = [(1, "a b c."), (2, "d e. f g."), (3, "h i j k l. m n o p q.")]
    config = PackingConfig(length=10, sentence_penalty=11, cut_step=1)
    pieces, _ = sort_and_validate_pieces(
        pack_documents(documents(spark, rows), VOCABULARY, config), 10
    )
    assert [(p.doc_id, p.length, p.sequence_id) for p in pieces] == [
        (1, 5, 0),
        (2, 7, 1),
        (3, 6, 2),
        (3, 7, 3),
    ]


def test_edge_case_rows_round_trip_in_order(spark):
    texts = [None, "", " \n", "It's ΟΔΟΣ é ́x y   <|endoftext|> 😀 1984!", "\x1c"]
    texts += ["x" * 5_000, "no stop " * 300, generate_text(9, 200_000), "Twice."]
    rows = [*enumerate(texts), (len(texts) - 1, "Twice."), (None, "No id.")]
    docs = with_colliding_columns(documents(spark, rows[::-1]), "ids", "length")
    config = PackingConfig(length=256, run_tokens=10, task_bytes=400_000)
    pieces, _ = sort_and_validate_pieces(pack_documents(docs, VOCABULARY, config), 256)
    unpacked = [
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ]
    encoded = [(doc_id, encode_text(text)) for doc_id, text in rows]
    assert unpacked == [
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    ]


def test_normalisation_does_not_shift_token_ids_between_words(spark):
    rng = random.Random(9)
    alphabet = "aeİΣ'1.  \xa0\x85\u0301\u0323\u0344\u0958\u1100\u1161\u212b\ufb2c"
    rows = [(doc_id, "".join(rng.choices(alphabet, k=60))) for doc_id in range(300)]
    pieces, _ = sort_and_validate_pieces(
        pack_documents(documents(spark, rows), VOCABULARY), 2048
    )
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert packed_ids == [token for _, text in rows for token in encode_text(text)]


def test_heavily_duplicated_row_is_distributed_across_tasks(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'Again.' AS text"
    )
    pieces = pack_documents(
        duplicates_df, VOCABULARY, PackingConfig(task_bytes=20_000)
    ).collect()
    assert sum(piece.length for piece in pieces) == 4_000 * len(encode_text("Again."))
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), VOCABULARY).collect() == []


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(documents(spark, []), read_vocabulary("byte_bpe_50k.json"))


def test_query_packs_all_tokens_with_little_padding(spark, medium_dir):
    doc_rows = read_corpus_table(spark, medium_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array(encode_text(row.text), "<u4") for row in doc_rows
    }
    pieces, sequence_lengths = sort_and_validate_pieces(
        packed_sequences(spark, medium_dir), 2048
    )
    doc_offsets = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)
