"""Queries that run each operator with its standard settings on a full table in a corpus directory.

Results contain digests instead of long texts, so they are cheap to store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.exact_dedup import mark_exact_duplicates, normalised_text
from milepost.llm.grid_join import mark_near_duplicate_vectors
from milepost.llm.language_id import identify_languages, train_language_model
from milepost.llm.packing import pack_documents
from milepost.llm.quality import train_quality_classifier, score_quality
from milepost.llm.repeated_phrases import remove_repeated_phrases
from milepost.llm.secret_scan import STRONG_RULES, find_secrets
from milepost.llm.sentence_pieces import encode_texts
from milepost.llm.simhash import mark_near_duplicates
from milepost.llm.tables import read_corpus_table
from milepost.llm.words import read_vocabulary

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of full strong-rule matches, plus all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    strong_kinds = [rule.kind for rule in STRONG_RULES]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*strong_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 20-grams and a digest of the rest."""
    return remove_repeated_phrases(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id, size and text digest of each document's exact-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hashed_docs = docs.withColumn("text_sha256", F.sha2(normalised_text(), 256))
    return mark_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a 2,048-token sequence and a checksum of its ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        pack_documents(docs, read_vocabulary(WORD_TOKENIZER))
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine similarity >= 0.95), component and keep flag."""
    return mark_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    return encode_texts(texts, read_vocabulary(PIECE_MODEL), verify=True).selectExpr(
        "doc_id", "ids", "CAST(size(ids) AS BIGINT) AS n_tokens", "round_trip"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash, component (Hamming distance <= 2) and keep flag."""
    return mark_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the data from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predictions = identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the data from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_classifier(docs, quality_labels(spark, data_dir))
    ).select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` and quality ``label`` of the documents in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~_is_label_held_out()).selectExpr("doc_id", "quality AS label")


def _is_label_held_out() -> Column:
    return _assign_fold(3) == 1


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by hashing its id; null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))
