"""Tests for handling invalid UTF-8, which Spark's readers pass through without validation."""

import pytest
from pyspark.sql import DataFrame

from milepost.llm.exact_dedup import mark_exact_duplicates
from milepost.llm.language_id import identify_languages, train_language_model
from milepost.llm.packing import pack_documents
from milepost.llm.quality import train_quality_classifier, score_quality
from milepost.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from milepost.llm.repeated_phrases import PhraseSearchConfig, remove_repeated_phrases
from milepost.llm.secret_scan import find_secrets, redact_secrets
from milepost.llm.sentence_pieces import encode_texts
from milepost.llm.simhash import fingerprint
from milepost.llm.words import read_vocabulary

# The invalid bytes and the password are synthetic test data.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 \xff\xfe \x80\x80 password=made-up-value and more",
    b"a cut \xe2\x82 sign, half a pair \xed\xa0\x80 and \xf0\x9f",
    b"sound text",
]


def docs_from_bytes(spark, texts: list[bytes]) -> DataFrame:
    binary_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text BINARY"
    )
    return binary_df.selectExpr("doc_id", "CAST(text AS STRING) AS text").coalesce(1)


def collect_text_bytes(docs: DataFrame) -> list[bytes]:
    return [
        bytes(text)
        for (text,) in docs.sort("doc_id").selectExpr("binary(text)").collect()
    ]


def languages(docs: DataFrame) -> DataFrame:
    return identify_languages(
        docs, train_language_model(docs.selectExpr("text", "string(doc_id) lang"))
    )


def quality(docs: DataFrame) -> DataFrame:
    return score_quality(
        docs,
        train_quality_classifier(docs, docs.selectExpr("doc_id", "doc_id % 2 label")),
    )


def packed(docs: DataFrame) -> DataFrame:
    return pack_documents(docs, read_vocabulary(WORD_TOKENIZER))


def pieces(docs: DataFrame) -> DataFrame:
    return encode_texts(docs, read_vocabulary(PIECE_MODEL))


def simhashes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", fingerprint())


@pytest.mark.parametrize(
    "operator", [find_secrets, languages, quality, packed, pieces, simhashes]
)
def test_invalid_bytes_are_decoded_as_replacement_character(spark, operator):
    invalid_df = docs_from_bytes(spark, INVALID_UTF8_TEXTS)
    valid_df = invalid_df.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    actual, expected = (
        sorted(operator(docs).drop("text").collect()) for docs in (invalid_df, valid_df)
    )
    assert actual == expected


def test_redaction_uses_correct_offsets_and_preserves_bytes_of_secret_free_texts(spark):
    redacted_text = "caf� �� �� password=[REDACTED] and more"
    assert collect_text_bytes(
        redact_secrets(docs_from_bytes(spark, INVALID_UTF8_TEXTS))
    ) == [redacted_text.encode(), *INVALID_UTF8_TEXTS[1:]]


def test_texts_differing_only_in_invalid_bytes_are_duplicates(spark):
    marked_df = mark_exact_duplicates(
        docs_from_bytes(spark, [b"caf\xe9", b"caf\xe8", b"cafe"])
    )
    assert [row.keep_id for row in marked_df.sort("doc_id").collect()] == [0, 0, 2]


def test_phrases_are_compared_byte_for_byte(spark):
    docs = docs_from_bytes(spark, [b"a \xff b", b"a \xfe b", b"a \xff b \xe9"])
    deduped_df = remove_repeated_phrases(docs, PhraseSearchConfig(window=3))
    assert collect_text_bytes(deduped_df) == [b"a \xff b", b"a \xfe b", b"\xe9"]
