"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import mix64
from milepost.llm.joins import skew_join
from milepost.llm.tables import stored
from milepost.sources.tables import bigint_schema, empty_dataframe


def label_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` in the edge list ``(a, b)``.

    In each iteration, tasks run union-find on a bounded partition of the edges and propose a label
    for each node in it. Nodes take their highest-priority proposal, and the edges are contracted to
    connect labels. Priority is by degree with pseudorandom tie-breaking, so an iteration removes a
    constant fraction of the nodes on average. A label is an arbitrary node of the component. Nodes
    with only self-loops are omitted.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while n_edges := edges.count():
        proposals = edges.repartition(math.ceil(n_edges / edges_per_task)).mapInArrow(
            partial(_propose_labels, seed=len(mappings)),
            bigint_schema("node", "label", "priority"),
        )
        best_labels = proposals.groupBy("node").agg(
            F.max_by("label", "priority").alias("label")
        )
        mappings.append(stored(best_labels, "leaders"))
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    labels = (
        mappings.pop()
        if mappings
        else empty_dataframe(edges.sparkSession, bigint_schema("node", "label"))
    )
    for mapping in reversed(mappings):
        labels = stored(
            _relabel_nodes(mapping, "label", labels).select("node", "label"), "labels"
        )
    return labels


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each element points to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stored(normalized.distinct(), "links")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with labels, retaining the original ids to keep rows distinct."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("new"))
    updates = {column: F.coalesce("new", column), f"old_{column}": F.col(column)}
    return skew_join(df, lookup, [column], "left").withColumns(updates).drop("new")


def _propose_labels(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack((batch["a"], batch["b"])) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoint_indices, degrees = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True, return_counts=True
    )
    tiebreakers = (mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)) >> 32).astype(
        np.int64
    )
    priorities = degrees << 32 | tiebreakers
    priority_order = np.argsort(-priorities)
    ranks = np.argsort(priority_order)[endpoint_indices]
    roots = priority_order[union_roots(np.arange(len(nodes)), ranks[0::2], ranks[1::2])]
    yield pa.record_batch(
        {
            "node": nodes[priority_order],
            "label": nodes[roots],
            "priority": priorities[roots],
        }
    )
