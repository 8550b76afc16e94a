"""Tests for the quality classifier on synthetic high- and low-quality texts and held-out documents."""

import math

import numpy as np
import pytest

from milepost.llm.quality import (
    TrainingConfig,
    filter_by_quality,
    train_quality_classifier,
    score_quality,
)
from milepost.llm.queries import quality_scores
from milepost.llm.tables import read_corpus_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_dataframe

ROWS = [
    (
        n,
        (
            generate_text(n, 40)
            if n % 2
            else generate_text(n, 20).replace(" ", " buy now ")
        ),
    )
    for n in range(60)
]
LABELS = [(n, n % 2) for n in range(40)]


def labels(spark, rows):
    return make_dataframe(spark, rows, "doc_id BIGINT, label BIGINT")


def test_weight_updates_match_ftrl_proximal(spark):
    config = TrainingConfig(epochs=2, passes=3)
    z = n = weight = 0.0
    for _ in range(6):
        gradient = 1 / (1 + math.exp(-weight)) - 1
        z += (
            gradient
            - (math.sqrt(n + gradient**2) - math.sqrt(n)) / config.alpha * weight
        )
        n += gradient**2
        denominator = (config.beta + math.sqrt(n)) / config.alpha + config.l2
        weight = -(z - math.copysign(config.l1, z)) / denominator
    weights = train_quality_classifier(
        documents(spark, [(1, None)]), labels(spark, [(1, 1)]), config
    )
    assert weights[0] == pytest.approx(weight) and not weights[1:].any()


def test_sharded_training_generalises_and_is_independent_of_row_order(spark):
    config = TrainingConfig(shard_bytes=4_000)
    docs = documents(spark, ROWS)
    weights = train_quality_classifier(docs, labels(spark, LABELS), config)
    assert sorted(
        row.doc_id for row in filter_by_quality(docs, weights).collect()
    ) == list(range(1, 60, 2))
    edge_case_docs = with_colliding_columns(
        documents(spark, [*ROWS[::-1], ROWS[0], (None, "x")])
    ).repartition(5)
    edge_case_labels_df = labels(spark, [*LABELS, LABELS[0], (None, 1), (50, None)])
    assert np.allclose(
        train_quality_classifier(edge_case_docs, edge_case_labels_df, config), weights
    )


def test_training_respects_max_examples(spark):
    docs = documents(spark, [(n, None) for n in range(9)])
    label_rows = [(n, 1) for n in range(9)]
    weights = train_quality_classifier(
        docs, labels(spark, label_rows), TrainingConfig(max_examples=2)
    )
    assert np.array_equal(
        weights, train_quality_classifier(docs, labels(spark, label_rows[:2]))
    )


def test_handles_edge_case_rows(spark):
    weights = train_quality_classifier(documents(spark, ROWS), labels(spark, LABELS))
    long_text = generate_text(99, 500) + " buy now" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, generate_text(98, 40)),
        (4, long_text),
    ]
    scored_rows = score_quality(
        with_colliding_columns(documents(spark, rows), "score"), weights
    ).collect()
    assert_colliding_columns_preserved(scored_rows)
    null_score, empty_score, original_score, duplicate_score, good_score, spam_score = (
        row.score for row in scored_rows
    )
    assert null_score == empty_score == pytest.approx(1 / (1 + math.exp(-weights[0])))
    assert original_score == duplicate_score and 0 <= spam_score < 0.5 < good_score <= 1


def test_handles_empty_input(spark):
    weights = train_quality_classifier(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, [(1, "any")]), weights).first().score == 0.5
    assert score_quality(documents(spark, []), weights).collect() == []


def test_held_out_accuracy_in_both_classes(spark, large_dir):
    ground_truth_df = read_corpus_table(spark, large_dir, "labels")
    held_out_df = (
        quality_scores(spark, large_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1
