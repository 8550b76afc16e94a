"""Tests for the epsilon grid order join against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.grid_join import (
    GridJoin,
    mark_near_duplicate_vectors,
    find_candidate_block_pairs,
)
from milepost.llm.queries import near_vectors
from milepost.llm.tables import read_corpus_table
from tests.llm.corpora import brute_force_components, with_colliding_columns
from tests.support import collect_sorted_rows

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])


def vectors(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def brute_force_dedup(embeddings: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(embeddings, axis=1)
    adjacency = embeddings @ embeddings.T / np.outer(norms, norms) >= 0.95
    component_ids = brute_force_components(
        range(len(embeddings)), lambda a, b: adjacency[a, b]
    )
    return [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in sorted(component_ids)
    ]


@pytest.mark.parametrize(
    ("length", "join"),
    [
        (4, GridJoin(block_rows=20, leaf_rows=6)),
        (48, GridJoin(block_rows=300, leaf_rows=64)),
    ],
)
def test_matches_brute_force_on_chains_clusters_and_duplicates(spark, length, join):
    rng = np.random.default_rng(length)
    base_vectors = rng.normal(size=(200, length))
    noisy_vectors = (
        base_vectors[rng.integers(0, 40, 150)] + rng.normal(size=(150, length)) * 0.3
    )
    dense_cluster = base_vectors[0] + rng.normal(size=(120, length)) * 0.01
    embeddings = rng.permutation(
        np.vstack(
            (
                base_vectors,
                noisy_vectors,
                dense_cluster,
                np.tile(base_vectors[1], (80, 1)),
            )
        )
    )
    marked_df = mark_near_duplicate_vectors(
        vectors(spark, enumerate(embeddings.tolist())).repartition(3), join
    )
    assert collect_sorted_rows(marked_df) == brute_force_dedup(embeddings)


def test_pairs_only_adjacent_blocks_for_collinear_points(spark):
    points_df = spark.range(600).selectExpr(
        "id div 2 AS block", "array(id * 0.2D) AS coordinates"
    )
    expected = [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
    assert (
        collect_sorted_rows(find_candidate_block_pairs(points_df, 1, GridJoin()))
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [
        (22, [0.0, 1.0]),
        (22, [0.0, 1.0]),
        (23, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    marked_df = mark_near_duplicate_vectors(
        with_colliding_columns(vectors(spark, rows), "digest", "n_links")
    )
    assert collect_sorted_rows(marked_df) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 1, 22, True),
        (22, 1, 22, True),
        (23, 0, 23, True),
        (None, 0, None, True),
        (None, 2, 20, False),
    ]


def test_high_dimensional_vectors_are_compared_on_all_dimensions(spark):
    rows = enumerate(
        [0.0] * 5_000 + suffix for suffix in ([1.0, 0.0], [1.0, 0.1], [0.0, 1.0])
    )
    marked_df = mark_near_duplicate_vectors(vectors(spark, rows))
    assert collect_sorted_rows(marked_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = enumerate([[5.0, 0.0], [4.0, 3.0], [4.0, -3.000001]])
    marked_df = mark_near_duplicate_vectors(
        vectors(spark, rows), GridJoin(threshold=0.8)
    )
    assert collect_sorted_rows(marked_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_handles_empty_input(spark):
    assert mark_near_duplicate_vectors(vectors(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    table = (
        read_corpus_table(spark, small_dir, "embeddings").toArrow().sort_by("vec_id")
    )
    expected = brute_force_dedup(np.array(table["embedding"].to_pylist()))
    assert collect_sorted_rows(near_vectors(spark, small_dir)) == expected
