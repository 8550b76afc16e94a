"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): if two
fingerprints differ in at most ``radius`` bits, some mask clears them all, so they share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    counts_to_offsets,
    apply_text_udf,
    offsets_to_parent_indices,
    concat_ranges,
    sliced,
)
from milepost.llm.components import label_components, union_roots
from milepost.llm.joins import enrich_documents, skew_join, select_rows_by_key, row_key
from milepost.llm.tables import stored
from milepost.llm.words import WordBatch, hash_strings
from milepost.sources.tables import bigint_schema

_BUCKET_KEYS = ("mask", "masked")
# Number of shingles and bucket members, respectively, that a task processes at a time.
_SHINGLE_BATCH_SIZE = 1 << 15
_MEMBER_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Fingerprints within Hamming distance ``radius`` are near duplicates.

    ``bucket_size`` limits the work per task and does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_size < 2**self.radius
        ):
            raise ValueError(
                "a shingle needs a word, and a bucket room for 2 ** radius members"
            )


def mark_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``kept`` columns to every row.

    Near duplicates are grouped into connected components. Each component takes its minimum
    document id (nulls last), and that row is marked as kept. Null and empty texts have fingerprint
    zero and are matched like any other. Duplicate rows get the same values. Other columns pass
    through unless they have one of the three output names. Empty input returns no rows.
    """
    annotations = _groups(docs, simhash).selectExpr(
        "key", "fingerprint", "leader.doc_id AS component_id", "key = leader AS kept"
    )
    return enrich_documents(docs, annotations)


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the row that ``mark_near_duplicates`` keeps per component, with columns unchanged."""
    return select_rows_by_key(
        docs, _groups(docs, simhash).where("key = leader").select("key")
    )


def fingerprint(simhash: SimHashConfig = SimHashConfig()) -> Column:
    """Return the 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than a shingle is treated as one shingle.
    """
    return apply_text_udf(partial(_compute_fingerprints, simhash=simhash), "bigint")


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Extend ``base_mask`` into masks such that any ``radius`` other bits are unset in some mask.

    Each free bit gets a non-zero vector of ``radius + 1`` bits, and mask ``v`` sets the bits whose
    vector has an odd dot product with ``v``. Any ``radius`` vectors are orthogonal to some ``v``.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        base_mask
        | sum(1 << bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the near-duplicate components of distinct fingerprints.

    Members of an oversized bucket agree on its masked bits, so they are rebucketed on the remaining
    bits until every bucket fits. A bucket emits at most one edge per member rather than one per
    pair, which yields the same connected components.
    """
    members = fingerprints.selectExpr("fingerprint", "0L AS mask")
    small_buckets = []
    while True:
        entries = members.mapInArrow(
            partial(_assign_buckets, radius=simhash.radius),
            bigint_schema("fingerprint", *_BUCKET_KEYS),
        )
        sizes = entries.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("size"))
        oversized = stored(
            sizes.where(F.col("size") > simhash.bucket_size), "overfull-buckets"
        )
        if oversized.isEmpty():
            break
        entries = stored(
            skew_join(entries, oversized, _BUCKET_KEYS, "left"), "bucket-entries"
        )
        small_buckets.append(entries.where("size IS NULL").drop("size"))
        members = (
            entries.where("size IS NOT NULL").select("fingerprint", "mask").distinct()
        )
    return (
        reduce(DataFrame.unionByName, small_buckets, entries)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .where("size(members) > 1")
        .select("members")
        .mapInArrow(
            partial(_link_bucket_members, radius=simhash.radius),
            bigint_schema("a", "b"),
        )
    )


def _groups(docs: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Return each row key with its ``fingerprint`` and its component's minimum key (``leader``)."""
    fingerprints = docs.select(
        row_key().alias("key"), fingerprint(simhash).alias("fingerprint")
    )
    fingerprints = stored(fingerprints.distinct(), "simhashes")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "simhashes",
    )
    labels = label_components(find_near_duplicate_edges(distinct, simhash))
    labelled = distinct.join(labels, F.expr("fingerprint = node"), "left").selectExpr(
        "fingerprint", "first", "coalesce(label, fingerprint) AS label"
    )
    leaders = labelled.groupBy("label").agg(F.min("first").alias("leader"))
    leader_lookup = skew_join(labelled.drop("first"), leaders, ["label"]).drop("label")
    return stored(
        skew_join(fingerprints, leader_lookup, ["fingerprint"]), "near-copies"
    )


def _compute_fingerprints(texts: pa.Array, simhash: SimHashConfig) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, simhash.shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    all_starts = concat_ranges(words.bounds[:-1], n_shingles)
    all_doc_indices = offsets_to_parent_indices(counts_to_offsets(n_shingles))
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(all_starts), _SHINGLE_BATCH_SIZE):
        starts, doc_indices = (
            array[i : i + _SHINGLE_BATCH_SIZE]
            for array in (all_starts, all_doc_indices)
        )
        shingles = words.joined(
            concat_ranges(starts, widths[doc_indices]), widths[doc_indices]
        )
        hashes = hash_strings(shingles, simhash.seed)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        doc_offsets = np.flatnonzero(np.diff(doc_indices, prepend=-1))
        bit_counts[doc_indices[doc_offsets]] += np.add.reduceat(
            bits, doc_offsets, dtype=np.uint16
        )
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64))


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_fingerprints = batch["fingerprint"].to_numpy()
        base_masks = batch["mask"].to_numpy()
        for base_mask in np.unique(base_masks).tolist():
            mask_family = np.array(
                build_covering_masks(base_mask % 2**64, radius), np.uint64
            ).view(np.int64)
            members = all_fingerprints[base_masks == base_mask]
            fingerprints = np.repeat(members, len(mask_family))
            masks = np.tile(mask_family, len(members))
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints,
                    "mask": masks,
                    "masked": fingerprints & masks,
                }
            )


def _link_bucket_members(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, one index offset at a time, and emit spanning edges."""
    for batch in sliced(batches, "members", _MEMBER_BATCH_SIZE):
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = roots = np.arange(len(fingerprints))
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < bucket_ends[indices]]
            distances = np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            matches = indices[distances <= radius]
            roots = union_roots(roots, matches, matches + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
        )
