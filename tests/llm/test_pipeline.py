"""Per-stage and end-to-end tests for the corpus pipeline. The credential used here is fake."""

import pytest

import corpus_pipeline
from milepost.llm.tables import read_corpus_table, stored
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import make_dataframe, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture(scope="module")
def good_texts(spark, medium_dir) -> list[str]:
    """Return long, distinct texts labelled as high quality, longest first."""
    docs, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels_df, "doc_id").where(
        "quality = 1 AND text NOT LIKE '%token%'"
    )
    return [
        row.text for row in high_quality_df.orderBy("n_chars", "doc_id").tail(60)[::-1]
    ]


def make_docs_with_metadata(spark, texts: list[tuple]):
    rows = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in texts
    ]
    return make_dataframe(spark, rows, DOCUMENT_SCHEMA)


def test_each_stage_removes_its_injected_bad_data(spark, medium_dir, good_texts):
    long_text = "\n".join(good_texts[:50])
    base_text = good_texts[-1]
    text_with_secret = f"{base_text} password = made-up-0000"
    low_quality_text = " ".join(f"{word.upper()}!!" for word in base_text.split())
    texts = [
        (1, long_text),
        (1, long_text),
        (2, low_quality_text),
        (3, long_text.replace(" ", "  ")),
        (4, f"{long_text} the"),
    ]
    docs = with_colliding_columns(
        make_docs_with_metadata(spark, [*texts, (None, text_with_secret)]),
        "score",
        "kept",
        "secrets",
    )
    input_columns, ids_per_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, medium_dir), name)
        assert docs.columns == input_columns
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
        )
    assert ids_per_stage == [[1, 1, 3, 4, None], [1, 4, None], [1, None], [1, None]]
    assert_colliding_columns_preserved(docs.collect())
    redacted_text = f"{base_text} password = [REDACTED]"
    expected = [
        (1, long_text, len(long_text)),
        (None, redacted_text, len(redacted_text)),
    ]
    assert collect_sorted_rows(docs.select("doc_id", "text", "n_chars")) == expected
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, medium_dir)
    token_counts = collect_sorted_rows(
        pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert [(doc_id, total - packed) for doc_id, total, packed in token_counts] == [
        (1, 0),
        (None, 0),
    ]


@pytest.mark.parametrize(
    ("name", "outcomes"),
    [
        ("quality_classifier", [[], [1, 2, 2, None]]),
        ("exact_dedup", [[1]]),
        ("simhash_near_dedup", [[1]]),
        ("secret_scans", [[1, 2, 2, None]]),
        ("packing", [[1, 2, 2, None]]),
    ],
)
def test_stage_treats_null_text_as_empty_and_handles_empty_input(
    spark, small_dir, name, outcomes
):
    stage = dict(corpus_pipeline.STAGES)[name]
    blank_docs = make_docs_with_metadata(
        spark, [(1, None), (2, ""), (2, ""), (None, None)]
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            stage(spark, blank_docs, small_dir).select("doc_id")
        )
    ] in outcomes
    assert stage(spark, make_docs_with_metadata(spark, []), small_dir).collect() == []


def test_pipeline_packs_deduplicated_high_quality_documents(spark, medium_dir):
    packed_doc_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, medium_dir).drop("ids").collect()
    }
    docs, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rows = docs.join(labels_df, "doc_id", "left").collect()
    packed_texts = [row.text for row in rows if row.doc_id in packed_doc_ids]
    high_quality, low_quality = (
        {row.text for row in rows if row.quality == label} for label in (1, 0)
    )
    assert len(packed_texts) == len(set(packed_texts))
    assert len(high_quality & set(packed_texts)) > 0.9 * len(high_quality) and len(
        low_quality & set(packed_texts)
    ) < 0.1 * len(low_quality)
