"""Tests for exact deduplication, using a simple group-by on the text as the reference."""

import re

import pytest

from milepost.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    fingerprints,
    mark_exact_duplicates,
)
from milepost.llm.queries import exact_copies
from milepost.sql_text import equivalent_sql
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    run_corpus_sql,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
LONG_TEXT = generate_text(1, 300_000)
EDGE_CASE_ROWS = [
    (5, "a  b\n"),
    (3, "a\tb "),
    (3, "a\tb "),
    (None, "a b\r\n"),
    (4, "a b"),
    (4, "a b"),
    (7, None),
    (8, ""),
    (9, " \n"),
    (None, "only without id"),
    (11, LONG_TEXT),
    (10, LONG_TEXT.replace(" ", "\n ")),
    (12, LONG_TEXT[:-1] + "?"),
]


def test_marks_duplicates_in_edge_case_rows(spark):
    marked_df = mark_exact_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "kept")
    ).drop("text")
    assert_colliding_columns_preserved(marked_df.collect())
    assert collect_sorted_rows(marked_df.select(*DEDUP_COLUMNS)) == [
        (3, 3, 4, True),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (4, 4, 1, True),
        (5, 3, 4, False),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 1, True),
        (None, 3, 4, False),
        (None, None, 1, True),
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df.select("doc_id"))] == [
        3,
        4,
        4,
        7,
        9,
        10,
        12,
        None,
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    text = "grüße 😀 " + generate_text(2, 60)
    hasher = PolynomialHash(chunk_bytes)
    full_hash = sum(
        byte * hasher.base**position for position, byte in enumerate(text.encode())
    )
    expected = (full_hash % hasher.primes[0] << 31) + full_hash % hasher.primes[1]
    fingerprints_df = fingerprints(documents(spark, [(1, text)] * 3), hasher).drop(
        "key"
    )
    assert collect_sorted_rows(fingerprints_df) == [(3, len(text.encode()), expected)]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    texts = [
        "same abc",
        "same bca",
        "same abc",
        "same cab",
        "same  bca",
        "same cab",
        "other",
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, enumerate(texts)), PolynomialHash(chunk_bytes=4, base=1)
    )
    normalised = [re.sub(" +", " ", text) for text in texts]
    assert collect_sorted_rows(marked_df.select(*DEDUP_COLUMNS)) == [
        (
            doc_id,
            normalised.index(text),
            normalised.count(text),
            normalised.index(text) == doc_id,
        )
        for doc_id, text in enumerate(normalised)
    ]


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_equivalent_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, equivalent_sql(exact_copies))
    assert_same_rows(exact_copies(spark, medium_dir), expected)
