"""Document keys and skew-resistant joins for attaching results back to documents."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum row count for a key to be salted, and the maximum number of keys to salt.
_HOT_KEY_THRESHOLD = 64
_MAX_HOT_KEYS = 50_000


def row_key() -> Column:
    """Build a document key from its id and a hash that distinguishes texts with the same id.

    Keys sort by id, with null ids last. The key is never null, and duplicate rows share it.
    """
    # Match the stored key type exactly; an implicit cast in a join would force another shuffle.
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    return key.cast("STRUCT<lacks_id: BOOLEAN, doc_id: BIGINT, version: BIGINT>")


def enrich_documents(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join the documents to ``attributes``, which must have at most one row per ``key``.

    The joined columns replace columns of the same name, and are null for unmatched documents.
    """
    key_col = temp_column_name()
    keyed_docs = docs.drop(*attributes.drop("key").columns).withColumn(
        key_col, row_key()
    )
    return keyed_docs.join(
        attributes.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is in ``keys``, keeping one arbitrary row per key."""
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keys, "key", "left_semi")
        .select("row.*")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"helper_{uuid.uuid4().hex}"


def compute_salt_count(n_rows: Column | str) -> Column:
    """Return the number of salts for a key: the square root of its row count, rounded up."""
    return F.ceil(F.sqrt(n_rows))


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows with skewed keys to a large lookup table with one row per key.

    The most frequent keys are counted and salted. Only the hot key list is broadcast, and it is
    capped at ``_MAX_HOT_KEYS``; any key beyond the cap holds less than ``1 / _MAX_HOT_KEYS`` of
    the rows. ``df`` is read twice.
    """
    join_keys = list(on)
    hot_keys = F.broadcast(
        df.groupBy(join_keys)
        .count()
        .where(F.col("count") >= _HOT_KEY_THRESHOLD)
        .orderBy(F.desc("count"), *join_keys)
        .limit(_MAX_HOT_KEYS)
        .select(*join_keys, compute_salt_count("count").alias("salts"))
    )
    n_salts = F.coalesce("salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), n_salts)
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    salted = df.join(hot_keys, join_keys, "left").withColumn("salt", row_salt)
    replicated = lookup.join(hot_keys, join_keys, "left").withColumn(
        "salt", F.explode(all_salts)
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*join_keys, "salt"], how)
        .drop("salt")
    )
