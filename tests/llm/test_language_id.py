"""Tests for language identification against a reference naive Bayes and on held-out documents."""

import math
import re
from collections import Counter

import pytest

from milepost.llm.language_id import (
    CharNgramHasher,
    identify_languages,
    train_language_model,
)
from milepost.llm.queries import predicted_languages
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import make_dataframe

EXAMPLES = [
    ("en", "The cat sat, there."),
    ("en", "the hat"),
    ("de", "Die Größe der Katze"),
]


def learn(spark, rows, **options):
    return train_language_model(
        make_dataframe(spark, rows, "lang STRING, text STRING"), **options
    )


def extract_char_ngrams(text: str) -> list[str]:
    normalised = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    return [
        normalised[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(normalised) - size + 1)
    ]


def test_scores_match_naive_bayes_posteriors(spark):
    counts = {"en": Counter(), "de": Counter()}
    for language, text in EXAMPLES:
        counts[language].update(extract_char_ngrams(text))
    vocabulary = counts["en"].keys() | counts["de"].keys()

    def joint_likelihood(language: str, text: str) -> float:
        ngram_counts = counts[language]
        prior = [label for label, _ in EXAMPLES].count(language)
        total = ngram_counts.total() + 0.1 * len(vocabulary)
        return prior * math.prod(
            (ngram_counts[ngram] + 0.1) / total
            for ngram in extract_char_ngrams(text)
            if ngram in vocabulary
        )

    invalid_examples = [(None, "no language"), ("fr", None), ("fr", "123")]
    model = learn(spark, EXAMPLES + invalid_examples, grams=CharNgramHasher(bits=20))
    texts = ["at", "e", "er!", "ÖS", "qq", "a-t e"]
    for row in identify_languages(
        documents(spark, enumerate(texts)).coalesce(1), model
    ).collect():
        likelihoods = {
            language: joint_likelihood(language, row.text) for language in counts
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-4
        )


def test_handles_edge_case_rows(spark):
    long_text = "the cat " * 30_000 + "der Katze " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 !"),
        (4, "the"),
        (4, "the"),
        (None, "Größe"),
        (5, long_text),
    ]
    docs = with_colliding_columns(documents(spark, rows), "score")
    result = identify_languages(docs, learn(spark, EXAMPLES)).collect()
    assert_colliding_columns_preserved(result)
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
        "de",
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0]


def test_handles_ties_and_empty_input(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = learn(spark, [("b", "same"), ("a", "same")])
    assert identify_languages(docs, tied_model).first()[2:] == ("a", 0.5)
    assert identify_languages(docs, learn(spark, [])).first()[2:] == ("und", 0)
    assert identify_languages(documents(spark, []), tied_model).collect() == []


def test_rejects_model_exceeding_max_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn(spark, EXAMPLES, max_languages=1)


def test_held_out_accuracy(spark, medium_dir):
    ground_truth_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_df = (
        predicted_languages(spark, medium_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    accuracy, count = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "count(*)"
    ).first()
    assert accuracy > 0.97 and count > 200
