"""Detect near-duplicate embeddings with an epsilon grid order similarity join.

Unit vectors with cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart,
including after projection onto any orthonormal axes. Following Böhm et al., "Epsilon Grid Order"
(2001), vectors are sorted by grid cell, here on the leading principal axes, and intervals of that
order are split and joined recursively. Interval pairs whose bounding boxes are more than epsilon
apart are pruned. Spark runs the recursion down to blocks, and tasks continue it within each
candidate block pair. There, intervals of near duplicates that fit in one small bounding sphere are
matched without pairwise comparison.

The result is exact. Pruning efficiency depends on the data: when vectors are spread evenly over
many dimensions, few pairs can be pruned and the cost approaches quadratic, though per-task memory
stays bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import sliced
from milepost.llm.components import label_components, union_roots
from milepost.llm.joins import skew_join
from milepost.llm.tables import stored
from milepost.sources.tables import bigint_schema

# Number of subintervals that Spark splits an interval of blocks into at each level.
_FAN_OUT = 16
# Limit the dimensions used for PCA to bound the size of the covariance matrix. The join is exact
# on any orthonormal axes.
_MAX_PCA_DIMENSIONS = 1_024
# Rounding margin for the distance bounds, so that matches depend only on cosine similarity.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GridJoin:
    """Join settings. Vectors match at cosine >= ``threshold``; the rest affect only performance."""

    threshold: float = 0.95
    grid_axes: int = 16
    block_rows: int = 4096
    leaf_rows: int = 512

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold < 1
            or min(self.grid_axes, self.block_rows, self.leaf_rows) < 1
        ):
            raise ValueError(
                "the threshold must be a cosine below 1, and all sizes positive"
            )

    @property
    def epsilon_squared(self) -> float:
        """Upper bound on the squared distance between two matching unit vectors."""
        return 2 - 2 * self.threshold + _TOLERANCE


def mark_near_duplicate_vectors(
    vectors: DataFrame, join: GridJoin = GridJoin()
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other rows that match directly, by double-precision cosine similarity.
    Each connected component is identified by its minimum id, and that row is kept. Null, empty and
    zero vectors, and those with a null or non-finite element, match nothing. Vectors of different
    dimensions never match. Identical vectors and duplicate rows match each other. A component's id
    is null only if all its ids are null. Other columns are ignored. Empty input produces no rows.
    """
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    valid_vectors = df.where(_is_valid_embedding()).withColumn(
        "digest", _hash_embedding()
    )
    points = valid_vectors.groupBy("digest").agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("n_rows"),
        F.min("vec_id").alias("least_id"),
    )
    points = stored(points, "vectors")
    dims = [dim for (dim,) in points.select(F.size("embedding")).distinct().collect()]
    result = df.where(~_is_valid_embedding()).selectExpr(
        "vec_id", "0L n_links", "vec_id component_id"
    )
    if dims:
        components = reduce(
            DataFrame.union, (_run_similarity_join(points, dim, join) for dim in dims)
        )
        annotated = skew_join(valid_vectors.drop("embedding"), components, ["digest"])
        result = result.union(annotated.select(result.columns))
    return result.selectExpr("*", "vec_id <=> component_id AS kept")


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _hash_embedding() -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(name), "embedding").alias(name) for name in ("high", "low"))
    )


def _run_similarity_join(points: DataFrame, dim: int, join: GridJoin) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct vector of dimension ``dim``."""
    points = points.where(F.size("embedding") == dim)
    axes = _compute_principal_axes(points, dim, join.grid_axes)
    ordered = _assign_grid_blocks(points, axes, join)
    members = F.collect_list(F.struct("node", "n_rows", "embedding"))
    blocks = (
        ordered.groupBy("block")
        .agg(F.sort_array(members).alias("members"))
        .hint("merge")
    )
    pairs = (
        find_candidate_block_pairs(ordered, axes.shape[1], join)
        .join(blocks.toDF("left", "left_members"), "left")
        .join(blocks.toDF("right", "right_members"), "right")
    )
    compare = partial(_join_blocks, axes=axes, join=join)
    matches = stored(
        pairs.mapInArrow(compare, bigint_schema("node", "root", "n_links")),
        "vector-links",
    )
    labels = label_components(matches.selectExpr("node AS a", "root AS b"))
    labelled = (
        ordered.join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(labels, "node", "left")
        .selectExpr(
            "digest",
            "least_id",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
            "coalesce(label, node) AS label",
        )
    )
    labelled = stored(labelled, "vector-labels")
    component_ids = labelled.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_join(labelled, component_ids, ["label"]).select(
        "digest", "n_links", "component_id"
    )


def _compute_principal_axes(points: DataFrame, dim: int, n_axes: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending variance."""
    pca_dim = min(dim, _MAX_PCA_DIMENSIONS)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((pca_dim + 1, pca_dim + 1))
        for batch in sliced(batches, "embedding"):
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            augmented = np.column_stack(
                (unit_vectors[:, :pca_dim], np.ones(len(batch)))
            )
            gram_matrix += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(gram_matrix.size), "value": gram_matrix.ravel()}
        )

    partials = points.select("embedding").mapInArrow(
        accumulate_moments, "cell BIGINT, value DOUBLE"
    )
    totals = (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    moments = totals["value"].to_numpy().reshape(pca_dim + 1, pca_dim + 1)
    sums, count = moments[-1, :-1], moments[-1, -1]
    eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(sums, sums) / count
    ).eigenvectors
    return np.pad(eigenvectors[:, ::-1][:, :n_axes], ((0, dim - pca_dim), (0, 0)))


def _assign_grid_blocks(
    points: DataFrame, axes: np.ndarray, join: GridJoin
) -> DataFrame:
    """Add each point's projected ``coordinates``, grid order rank (``node``) and ``block``."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        coordinates = (_l2_normalize(_to_scaled_matrix(embeddings)) @ axes).ravel()
        return pa.FixedSizeListArray.from_arrays(coordinates, axes.shape[1]).cast(
            pa.list_(pa.float64())
        )

    cells = F.transform("coordinates", lambda x: F.floor(x / join.epsilon_squared**0.5))
    ordered = (
        points.withColumn("coordinates", project("embedding"))
        .orderBy(cells, F.col("coordinates")[0], "digest")
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    ordered = stored(ordered, "grid-order")
    # One row per sort partition, so this is small enough to broadcast.
    offsets = ordered.groupBy("part").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    offsets = offsets.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size - first AS shift"
    )
    ranked = ordered.join(F.broadcast(offsets), "part").selectExpr(
        "*", "serial + shift AS node"
    )
    return ranked.selectExpr("*", f"node div {join.block_rows} AS block")


def find_candidate_block_pairs(
    ordered: DataFrame, n_axes: int, join: GridJoin
) -> DataFrame:
    """Return the block pairs, ``left <= right``, whose bounding boxes are within epsilon."""

    def compute_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(interval.alias("interval")).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in range(n_axes))).alias(
                "low"
            ),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in range(n_axes))).alias(
                "high"
            ),
        )

    def gap_sql(axis: int) -> str:
        return f"greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0D)"

    boxes = stored(
        compute_boxes(ordered, F.col("block"), "coordinates", "coordinates"),
        "block-boxes",
    )
    n_blocks, spans = boxes.count(), [1]
    while spans[-1] * _FAN_OUT < n_blocks:
        spans.append(spans[-1] * _FAN_OUT)
    distance_squared = F.expr(
        " + ".join(f"pow({gap_sql(axis)}, 2)" for axis in range(n_axes))
    )
    pairs = ordered.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for span in reversed(spans):
        child_boxes = compute_boxes(
            boxes, F.expr(f"interval div {span}"), "low", "high"
        )
        child_boxes = child_boxes.selectExpr(f"interval div {_FAN_OUT}", "struct(*)")
        pairs = (
            pairs.repartition("left", "right")
            .join(child_boxes.toDF("left", "a"), "left")
            .join(child_boxes.toDF("right", "b"), "right")
            .where(
                F.expr("a.interval <= b.interval")
                & (distance_squared <= join.epsilon_squared)
            )
            .selectExpr("a.interval AS left", "b.interval AS right")
        )
    return pairs


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow and underflow in squares."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _join_blocks(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray, join: GridJoin
) -> Iterator[pa.RecordBatch]:
    """Yield each matched vector's match count and minimum connected node within a block pair."""
    for batch in batches:
        for left, right in zip(batch["left_members"], batch["right_members"]):
            is_self_join = left.values[0]["node"] == right.values[0]["node"]
            members = (
                left.values
                if is_self_join
                else pa.concat_arrays([left.values, right.values])
            )
            vectors = _GridOrderedVectors(members, axes, join)
            nodes = members.field("node").to_numpy()
            vectors.link(
                slice(0, len(left)), slice(len(nodes) - len(right), len(nodes))
            )
            columns = {
                "node": nodes,
                "root": nodes[vectors.roots],
                "n_links": vectors.n_links,
            }
            yield pa.record_batch(columns).filter(vectors.n_links > 0)


class _GridOrderedVectors:
    """Vectors in grid order, joined by recursively bisecting the longer of two intervals."""

    def __init__(
        self, members: pa.StructArray, axes: np.ndarray, join: GridJoin
    ) -> None:
        self.join = join
        self.n_rows = members.field("n_rows").to_numpy()
        self.matrix = _to_scaled_matrix(members.field("embedding"))
        self.norms = np.linalg.norm(self.matrix, axis=1)
        self.units = self.matrix / self.norms[:, None]
        self.rough = self.units.astype(np.float32)
        self.coordinates = np.ascontiguousarray((self.units @ axes).T)
        self.roots = np.arange(len(members))
        self.n_links = np.zeros(len(members), np.int64)

    def link(self, a: slice, b: slice) -> None:
        """Record every match between an index in ``a`` and a greater index in ``b``."""
        if a.start >= b.stop or self._are_distant(a, b):
            return
        sizes = a.stop - a.start, b.stop - b.start
        if (a == b or a.stop <= b.start) and self._are_close(a, b):
            self._link_all(a, b)
        elif max(sizes) <= self.join.leaf_rows:
            self._compare(a, b)
        elif sizes[0] >= sizes[1]:
            for half in _bisect_interval(a):
                self.link(half, b)
        else:
            for half in _bisect_interval(b):
                self.link(a, half)

    def _are_distant(self, a: slice, b: slice) -> bool:
        left = self.coordinates[:, a]
        right = self.coordinates[:, b]
        gaps = np.maximum(left.min(1) - right.max(1), right.min(1) - left.max(1)).clip(
            0
        )
        return gaps @ gaps > self.join.epsilon_squared

    def _are_close(self, a: slice, b: slice) -> bool:
        if self.units[a.start] @ self.units[b.stop - 1] < self.join.threshold:
            return False
        centroid = self.units[a].mean(axis=0)
        radii = (
            np.linalg.norm(self.units[side] - centroid, axis=1).max() for side in (a, b)
        )
        return sum(radii) ** 2 < self.join.epsilon_squared - 2 * _TOLERANCE

    def _link_all(self, a: slice, b: slice) -> None:
        self.n_links[a] += self.n_rows[b].sum()
        self.n_links[b] += -self.n_rows[b] if a == b else self.n_rows[a].sum()
        indices = np.r_[a, b]
        self.roots = union_roots(self.roots, np.full_like(indices, a.start), indices)

    def _compare(self, a: slice, b: slice) -> None:
        """Prefilter in float32, allowing for worst-case rounding error, then verify in float64."""
        max_cosines = (self.rough[a] @ self.rough[b].T).max(axis=1)
        error_bound = (self.rough.shape[1] + 4) * np.finfo(np.float32).eps
        candidates = a.start + np.flatnonzero(
            max_cosines >= self.join.threshold - error_bound
        )
        cosines = (
            self.matrix[candidates]
            @ self.matrix[b].T
            / np.outer(self.norms[candidates], self.norms[b])
        )
        is_match = (cosines >= self.join.threshold) & (candidates[:, None] < np.r_[b])
        self.n_links[candidates] += is_match @ self.n_rows[b]
        self.n_links[b] += self.n_rows[candidates] @ is_match
        rows, columns = np.nonzero(
            is_match & (self.roots[candidates, None] != self.roots[b])
        )
        self.roots = union_roots(self.roots, candidates[rows], b.start + columns)


def _bisect_interval(interval: slice) -> tuple[slice, slice]:
    midpoint = (interval.start + interval.stop) // 2
    return slice(interval.start, midpoint), slice(midpoint, interval.stop)
