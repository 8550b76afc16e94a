"""Helpers for reading corpus tables and materializing intermediate results."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.scratch import scratch_path
from milepost.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage so it survives executor loss."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sanitized_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, since Spark's readers do not validate it."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def row_bytes() -> Column:
    """Estimate a document's size as its text length in bytes plus 16 bytes of row overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16


def count_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of roughly ``shard_bytes`` needed to hold the documents."""
    (total_bytes,) = docs.select(F.sum(row_bytes())).first()
    return math.ceil((total_bytes or 1) / shard_bytes)
