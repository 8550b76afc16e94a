"""Tests for SimHash fingerprints and connected components against brute-force results."""

import random
from itertools import combinations

import pytest
import xxhash

from milepost.llm.queries import near_copies
from milepost.llm.simhash import (
    SimHashConfig,
    build_covering_masks,
    drop_near_duplicates,
    mark_near_duplicates,
    find_near_duplicate_edges,
)
from milepost.llm.tables import read_corpus_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    brute_force_components,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import make_dataframe, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = (2 * column.count("1") > len(hashes) for column in zip(*hashes))
    return sum(bit << 63 - index for index, bit in enumerate(bits))


@pytest.mark.parametrize(
    ("fixed", "radius"), [(0, 0), (0, 2), (0, 3), (2**60 - 1, 2), (0xF0F0, 1)]
)
def test_masks_cover_all_bit_flips_within_radius(fixed, radius):
    masks = build_covering_masks(fixed, radius)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("bucket_size", [6, 512])
def test_edges_yield_same_components_as_brute_force(spark, bucket_size):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = (rng.sample(range(40, 64), rng.randint(1, 5)) for _ in range(400))
    fingerprints = list(
        {rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed_fingerprints = make_dataframe(
        spark, [(value - 2**63,) for value in fingerprints], "fingerprint BIGINT"
    )
    edge_rows = collect_sorted_rows(
        find_near_duplicate_edges(
            signed_fingerprints, SimHashConfig(bucket_size=bucket_size)
        )
    )
    edges = {frozenset((a + 2**63, b + 2**63)) for a, b in edge_rows}
    expected = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    assert 3 < len(set(expected.values())) < len(fingerprints) / 2
    assert (
        brute_force_components(fingerprints, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 80_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "É b",
        "é B",
        long_text,
        long_text + " more",
    ]
    rows = [*enumerate(texts), (4, "oNE"), (None, "one"), (None, "without any id")]
    docs = with_colliding_columns(documents(spark, rows), "fingerprint")
    marked = mark_near_duplicates(docs).collect()
    assert_colliding_columns_preserved(marked)
    assert len(marked) == len(rows)
    assert all(row.fingerprint % 2**64 == reference_simhash(row.text) for row in marked)
    components = {(row.doc_id, row.text): row.component_id for row in marked}
    assert [components[row] for row in rows] == [0, 0, 0, 3, 3, 5, 6, 7, 7, 3, 3, None]
    deduplicated = drop_near_duplicates(docs.union(docs))
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated.select("doc_id"))] == [
        0,
        3,
        5,
        6,
        7,
        None,
    ]


def test_handles_empty_table(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    components = brute_force_components(
        list(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    assert collect_sorted_rows(near_copies(spark, medium_dir)) == [
        (doc_id, f"{value:016x}", components[doc_id], components[doc_id] == doc_id)
        for doc_id, value in sorted(fingerprints.items())
    ]
