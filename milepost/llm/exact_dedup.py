"""Exact deduplication using composable polynomial fingerprints.

The hash of a byte string is the sum of ``byte[i] * base ** i`` modulo a prime, so
``hash(a + b) = hash(a) + hash(b) * base ** len(a)``. Chunks of a large document can therefore be
hashed in separate tasks and summed. Fingerprints only identify candidate duplicates: each is
compared chunk by chunk with its group's canonical text, so collisions never merge different texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import get_string_buffers
from milepost.llm.joins import (
    enrich_documents,
    skew_join,
    select_rows_by_key,
    row_key,
    compute_salt_count,
)
from milepost.llm.tables import stored

_GROUP_KEYS = ("n_bytes", "fingerprint", "attempt")


@dataclass(frozen=True)
class PolynomialHash:
    """A pair of polynomial hashes, modulo primes below 2 ** 31, over chunks of ``chunk_bytes``."""

    chunk_bytes: int = 1 << 16
    base: int = 1_583_458_089
    primes: tuple[int, int] = (2_147_483_647, 2_147_483_629)

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= 1 << 24 or max(self.primes) >= 1 << 31:
            raise ValueError(
                "chunks must have 1 to 2 ** 24 bytes, and primes at most 31 bits"
            )

    def powers(self) -> np.ndarray:
        """Return ``base ** i`` modulo each prime for every byte offset ``i`` in a chunk."""
        primes = np.array(self.primes)[:, None]
        powers = np.ones((2, 1), np.int64)
        while (n_powers := powers.shape[1]) < self.chunk_bytes:
            powers = np.hstack(
                (powers, powers * self.shift(n_powers)[:, None] % primes)
            )
        return powers

    def shift(self, n_bytes: int) -> np.ndarray:
        """Return, for each prime, the multiplier that shifts a hash by ``n_bytes`` positions."""
        return np.array([pow(self.base, n_bytes, prime) for prime in self.primes])


def normalised_text() -> Column:
    """Collapse ASCII whitespace in ``text`` to single spaces and replace invalid UTF-8 with U+FFFD.

    Null is treated as an empty string.
    """
    # Single spaces are not matched, which avoids nearly all replacements.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")


def mark_exact_duplicates(
    docs: DataFrame, hashing: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Annotate each row with ``keep_id``, ``group_size`` and ``kept`` for its duplicate group.

    Texts are compared by ``normalised_text``, so null and empty texts form one group. The minimum
    id is kept, and a null id only if the group has no other. Identical rows all count towards the
    group size and get the same annotations. Other columns pass through unless they share a name
    with an output column. Empty input produces no rows.
    """
    annotations = _groups(docs, hashing).selectExpr(
        "key", "leader.doc_id AS keep_id", "group_size", "key = leader AS kept"
    )
    return enrich_documents(docs, annotations)


def drop_exact_duplicates(
    docs: DataFrame, hashing: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return one row per group, as chosen by ``mark_exact_duplicates``, with columns unchanged."""
    return select_rows_by_key(
        docs, _groups(docs, hashing).where("key = leader").select("key")
    )


def fingerprints(
    docs: DataFrame, hashing: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Compute ``n_rows`` for each ``key``, and the ``n_bytes`` and ``fingerprint`` of its text."""
    texts = docs.select(row_key().alias("key"), "text")
    is_large = F.coalesce(F.octet_length("text"), F.lit(0)) > hashing.chunk_bytes
    shuffled = _split_into_chunks(texts.where(is_large), hashing).repartition(
        "key", "chunk_no"
    )
    chunks = _split_into_chunks(texts.where(~is_large), hashing).unionByName(shuffled)
    schema = f"{chunks.drop('chunk').schema.toDDL()}, n_bytes BIGINT, high BIGINT, low BIGINT"
    hashed = chunks.mapInArrow(partial(_hash_chunks, hashing=hashing), schema)

    def sum_per_row(column: str) -> Column:
        return F.expr(f"sum(CAST({column} AS DECIMAL(28))) div count_if(chunk_no = 0)")

    high = sum_per_row("high") % hashing.primes[0]
    low = sum_per_row("low") % hashing.primes[1]
    return hashed.groupBy("key").agg(
        F.expr("count_if(chunk_no = 0) AS n_rows"),
        sum_per_row("n_bytes").alias("n_bytes"),
        (F.shiftleft(high, 31) + low).alias("fingerprint"),
    )


def _groups(docs: DataFrame, hashing: PolynomialHash) -> DataFrame:
    """Map each key to its canonical key (``leader``) and ``group_size``, regrouping collisions."""
    hashes = stored(
        fingerprints(docs, hashing).withColumn("attempt", F.lit(0)), "fingerprints"
    )
    for attempt in count():
        groups = hashes.groupBy(*_GROUP_KEYS).agg(
            F.min("key").alias("leader"),
            F.count("*").alias("n_keys"),
            F.sum("n_rows").alias("group_size"),
        )
        assignments = stored(skew_join(hashes, groups, _GROUP_KEYS), "copy-claims")
        candidates = assignments.where(
            (F.col("attempt") == attempt) & (F.col("n_keys") > 1)
        )
        collisions = stored(
            _find_hash_collisions(docs, candidates, hashing), "collisions"
        )
        if collisions.isEmpty():
            return assignments
        hashes = (
            assignments.join(
                collisions.withColumn("next_attempt", F.lit(attempt + 1)), "key", "left"
            )
            .withColumn("attempt", F.coalesce("next_attempt", "attempt"))
            .select(hashes.columns)
        )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, hashing: PolynomialHash
) -> DataFrame:
    """Find keys whose chunks differ from the canonical text, salting the join for large groups."""
    texts = docs.select(row_key().alias("key"), "text").dropDuplicates(["key"])
    salted = candidates.select(
        "key", "leader", compute_salt_count("n_keys").alias("salts")
    )
    # Both joins use only ``key`` as the join key, so they reuse one shuffle of the texts.
    canonical_texts = texts.join(salted.where("key = leader").drop("leader"), "key")
    canonical_chunks = _split_into_chunks(canonical_texts, hashing).selectExpr(
        "key AS leader",
        "chunk_no",
        "chunk AS original",
        "explode(sequence(0, salts - 1)) AS salt",
    )
    chunks = _split_into_chunks(
        texts.join(salted.where("key != leader"), "key"), hashing
    ).selectExpr(
        "key", "leader", "chunk_no", "chunk", "pmod(xxhash64(key), salts) AS salt"
    )
    chunk_pairs = chunks.join(
        canonical_chunks.hint("merge"), ["leader", "chunk_no", "salt"]
    )
    return chunk_pairs.where("chunk != original").select("key").distinct()


def _split_into_chunks(texts: DataFrame, hashing: PolynomialHash) -> DataFrame:
    """Split normalised texts into numbered byte chunks. An empty text produces one chunk."""
    chunk_size = hashing.chunk_bytes
    other_cols = texts.drop("text").columns
    starts_expr = f"sequence(1, greatest(length(bytes), 1), {chunk_size})"
    chunks_expr = (
        f"transform({starts_expr}, start -> substring(bytes, start, {chunk_size}))"
    )
    return texts.select(
        *other_cols, normalised_text().cast("binary").alias("bytes")
    ).selectExpr(*other_cols, f"posexplode({chunks_expr}) AS (chunk_no, chunk)")


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], hashing: PolynomialHash
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's hashes, shifted by its byte offset in the text."""
    powers = hashing.powers()
    primes = np.array(hashing.primes)
    for batch in batches:
        offsets, data = get_string_buffers(batch["chunk"])
        sums = [
            powers[:, : end - start] @ data[start:end]
            for start, end in pairwise(offsets)
        ]
        chunk_numbers, inverse = np.unique(batch["chunk_no"], return_inverse=True)
        shifts = np.array(
            [hashing.shift(int(n) * hashing.chunk_bytes) for n in chunk_numbers]
        )
        high, low = (np.array(sums) % primes * shifts[inverse] % primes).T
        metadata = {
            "key": batch["key"],
            "chunk_no": batch["chunk_no"],
            "n_bytes": np.diff(offsets),
        }
        yield pa.record_batch({**metadata, "high": high, "low": low})
