"""Iterative sigma clipping: removing outliers beyond three standard deviations until none remain.

Clipping runs on a histogram, using Python's arbitrary-precision integers so that bounds are exact.
A group with few distinct values is processed in one task. Larger groups stay distributed, at the
cost of one pass over the data per iteration.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, as_decimal
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

# Split values into high and low halves, because a sum of full squares could overflow even a decimal.
_SPLIT_BASE = 2**32
_HIGH = as_decimal(f"value div {_SPLIT_BASE}")
_LOW = as_decimal(f"value % {_SPLIT_BASE}")
_MOMENTS = {
    "n": "sum(n)",
    "total": f"sum(n * {as_decimal('value')})",
    "high_high": f"sum(n * {_HIGH} * {_HIGH})",
    "high_low": f"sum(n * {_HIGH} * {_LOW})",
    "low_low": f"sum(n * {_LOW} * {_LOW})",
}


def mark_outliers(
    histogram: DataFrame, keys: Sequence[str], max_task_rows: int = 100_000
) -> DataFrame:
    """Add ``removed_in``, the iteration that removes each ``value``, or null for inliers.

    The histogram has the keys, which must not be null, each distinct ``value`` and its count ``n``.
    """
    histogram = materialize(histogram)
    large_groups = (
        histogram.groupBy(*keys).count().where(F.col("count") > max_task_rows)
    )
    if large_groups.isEmpty():
        return _mark_outliers_in_memory(histogram, keys)
    joined = join_lookup(histogram, large_groups, keys, "left")
    small_df, large_df = (
        joined.where(f"count IS {check}").drop("count")
        for check in ("NULL", "NOT NULL")
    )
    return _mark_outliers_in_memory(small_df, keys).unionByName(
        _mark_outliers_distributed(large_df, keys)
    )


def _compute_inlier_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the minimum and maximum 64-bit values within three standard deviations of the mean."""
    scaled_margin = math.isqrt(9 * (n * sum_squares - total**2))
    return max(-((scaled_margin - total) // n), -(2**63)), min(
        (total + scaled_margin) // n, 2**63 - 1
    )


def _mark_outliers_in_memory(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in histogram.dtypes)
    return histogram.groupBy(*keys).applyInArrow(
        _mark_group_outliers, f"{schema}, removed_in BIGINT"
    )


def _mark_group_outliers(group: pa.Table) -> pa.Table:
    values = group["value"].to_pylist()
    inliers = dict(zip(values, group["n"].to_pylist()))
    removed_in = {}
    for iteration in count(1):
        moments = [
            sum(n * value**power for value, n in inliers.items()) for power in range(3)
        ]
        low, high = _compute_inlier_bounds(*moments)
        outliers = [value for value in inliers if not low <= value <= high]
        if not outliers:
            break
        for value in outliers:
            removed_in[value] = iteration
            del inliers[value]
    return group.append_column(
        "removed_in", pa.array(map(removed_in.get, values), pa.int64())
    )


def _mark_outliers_distributed(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    bounds_udf = F.udf(_bounds_from_moments, "low BIGINT, high BIGINT", useArrow=True)
    marked = histogram.withColumn("removed_in", F.lit(None).cast("bigint"))
    for iteration in count(1):
        moments = (
            marked.where("removed_in IS NULL")
            .groupBy(*keys)
            .agg(*alias_columns(**_MOMENTS))
        )
        bounds = materialize(moments.select(*keys, bounds_udf(*_MOMENTS).alias("kept")))
        is_outlier = F.expr("value NOT BETWEEN kept.low AND kept.high")
        marked = materialize(
            join_lookup(marked, bounds, keys)
            .withColumn(
                "removed_in", F.coalesce("removed_in", F.when(is_outlier, iteration))
            )
            .select(marked.columns)
        )
        if marked.where(F.col("removed_in") == iteration).isEmpty():
            break
    return marked


def _bounds_from_moments(*moments: Decimal) -> tuple[int, int]:
    n, total, high_high, high_low, low_low = map(int, moments)
    return _compute_inlier_bounds(
        n, total, (high_high * _SPLIT_BASE + 2 * high_low) * _SPLIT_BASE + low_low
    )
