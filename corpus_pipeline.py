"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of name. Null text is treated as empty, long text is not truncated, null ids sort last,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.exact_dedup import drop_exact_duplicates
from milepost.llm.joins import temp_column_name
from milepost.llm.packing import pack_documents
from milepost.llm.quality import filter_by_quality, train_quality_classifier
from milepost.llm.queries import WORD_TOKENIZER, quality_labels
from milepost.llm.secret_scan import redact_secrets
from milepost.llm.simhash import SimHashConfig, drop_near_duplicates
from milepost.llm.tables import read_corpus_table, stored
from milepost.llm.words import read_vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and drop documents scoring below 0.5.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return filter_by_quality(
        docs, train_quality_classifier(training_docs, quality_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace and keeping one row with the lowest id."""
    return drop_exact_duplicates(docs)


def drop_simhash_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each cluster of near-duplicate or identical rows."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, radius=2))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the length changes. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    old_length_col = temp_column_name()
    masked = redact_secrets(docs.withColumn(old_length_col, F.length("text")))
    new_length = F.when(F.length("text") != F.col(old_length_col), F.length("text"))
    return masked.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        old_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; return each chunk's token ids and checksum."""
    chunks = pack_documents(docs, read_vocabulary(WORD_TOKENIZER))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_simhash_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, writing each stage's output to shared storage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = stored(stage(spark, df, sf_dir), name)
    return df
