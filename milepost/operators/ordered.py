"""Skew-tolerant lag and running aggregates over each key's ordered rows.

A plain window function sorts all rows of a key in one task, and a factory-default vehicle id or
one huge file can hold a third of the data. Here a key's rows are partitioned into slices by
position. Each slice is sorted independently, and only one summary row per slice is exchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from milepost.functions.expressions import alias_columns
from milepost.operators.tallies import Measure, AggregateSpec
from milepost.parameters import require_positive

# Null-safe SQL templates for combining two partial aggregates.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Ordering:
    """Sort order of each key's rows: by an integer ``position``, then by the ``ties`` columns.

    Keys and position must not be null. Results never depend on ``slice_width``: narrower slices
    spread a skewed key over more tasks, while wider ones produce fewer summary rows.
    """

    keys: tuple[str, ...]
    position: str
    ties: tuple[str, ...] = ()
    slice_width: int = 600

    def __post_init__(self) -> None:
        require_positive(slice_width=self.slice_width)

    @property
    def place(self) -> str:
        """SQL expression for the sort key, a struct of the position and tiebreakers."""
        return f"struct({', '.join((self.position, *self.ties))})"

    @property
    def within_slice(self) -> WindowSpec:
        """Window over the rows of one slice, ordered by sort key."""
        return Window.partitionBy(*self.keys, "slice").orderBy(
            self.position, *self.ties
        )

    @property
    def across_slices(self) -> WindowSpec:
        """Window over one key's slice summaries, ordered by slice."""
        return Window.partitionBy(*self.keys).orderBy("slice")

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add a ``slice`` index that is non-decreasing in the position."""
        return rows.selectExpr("*", f"{self.position} div {self.slice_width} AS slice")


def pair_consecutive_rows(rows: DataFrame, order: Ordering, within: int) -> DataFrame:
    """Return each key's pairs of consecutive rows whose positions are at most ``within`` apart.

    ``earlier`` and ``later`` are structs of the position and tiebreakers, and ``distance`` is the
    difference of their positions. Each key's rows are first deduplicated by sort key.
    """
    require_positive(within=within)
    sliced = _slice_distinct_positions(rows, order)
    if 4 * within <= order.slice_width:
        pairs = _pairs_by_overlap(sliced, order, within)
    else:
        pairs = _pairs_by_summary(sliced, order)
    distance = F.try_subtract(f"later.{order.position}", f"earlier.{order.position}")
    return pairs.withColumn("distance", distance).where(F.col("distance") <= within)


def with_predecessor(rows: DataFrame, order: Ordering, within: int) -> DataFrame:
    """Return each distinct sort key as ``later``, with its predecessor as ``earlier``.

    ``earlier`` is null if there is no predecessor or it is more than ``within`` away.
    """
    require_positive(within=within)
    pairs = _pairs_by_overlap(_slice_distinct_positions(rows, order), order, within)
    distance = F.try_subtract(f"later.{order.position}", f"earlier.{order.position}")
    return pairs.withColumn("earlier", F.when(distance <= within, F.col("earlier")))


def _slice_distinct_positions(rows: DataFrame, order: Ordering) -> DataFrame:
    return order.cut(rows.select(*order.keys, order.position, *order.ties).distinct())


def _pairs_in_slice(sliced: DataFrame, order: Ordering) -> DataFrame:
    """Pair each row with its predecessor in the same slice.

    The structs are built after the window to avoid shuffling and sorting each sort key three times.
    """
    sort_cols = (order.position, *order.ties)
    lagged = {name: F.lag(name).over(order.within_slice) for name in sort_cols}
    earlier = F.when(
        lagged[order.position].isNotNull(), F.struct(*alias_columns(**lagged))
    )
    return sliced.withColumn("earlier", earlier).withColumn(
        "later", F.expr(order.place)
    )


def _pairs_by_overlap(sliced: DataFrame, order: Ordering, within: int) -> DataFrame:
    """Pair rows by copying each slice's trailing rows forward; cheapest for a small ``within``."""
    last_slice = (
        f"coalesce(try_add({order.position}, {within}) div {order.slice_width}, slice)"
    )
    replicated = sliced.withColumn(
        "slice", F.expr(f"explode(sequence(slice, {last_slice}))")
    )
    is_original = f"slice = {order.position} div {order.slice_width}"
    return (
        _pairs_in_slice(replicated, order)
        .where(is_original)
        .select(*order.keys, "earlier", "later")
    )


def _pairs_by_summary(sliced: DataFrame, order: Ordering) -> DataFrame:
    """Pair rows at any distance, matching each slice's first row to the previous slice's last."""
    # Both branches reuse this shuffle.
    sliced = sliced.repartition(*order.keys, "slice")
    boundary_pairs = (
        sliced.groupBy(*order.keys, "slice")
        .agg(*alias_columns(later=f"min({order.place})", last=f"max({order.place})"))
        .select(
            *order.keys,
            F.lag("last").over(order.across_slices).alias("earlier"),
            "later",
        )
    )
    return (
        _pairs_in_slice(sliced, order)
        .select(boundary_pairs.columns)
        .union(boundary_pairs)
    )


def with_preceding_aggregates(
    rows: DataFrame, order: Ordering, **measures: Measure
) -> DataFrame:
    """Add each measure, aggregated over the key's rows with a strictly smaller position.

    With no preceding rows, a sum is 0 and a minimum or maximum is null. ``rows`` is read twice.
    """
    sliced = order.cut(rows)
    preceding_slices = order.across_slices.rowsBetween(Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*order.keys, "slice")
        # Unlike the position itself, its remainder cannot overflow when Spark subtracts 1.
        .orderBy(F.col(order.position) % order.slice_width).rangeBetween(
            Window.unboundedPreceding, -1
        )
    )
    prefix_aggs, local_aggs, combined = {}, {}, {}
    for name, (func, expr) in measures.items():
        prefix_aggs[f"far_{name}"] = F.expr(f"{func}({name})").over(preceding_slices)
        local_aggs[f"near_{name}"] = F.expr(f"{func}({expr})").over(preceding_rows)
        combined[name] = _COMBINE_TEMPLATES[func].format(f"far_{name}", f"near_{name}")
    slice_prefixes = (
        sliced.groupBy(*order.keys, "slice")
        .agg(*AggregateSpec(**measures).aggregates())
        .select(*order.keys, "slice", *alias_columns(**prefix_aggs))
    )
    return (
        sliced.select("*", *alias_columns(**local_aggs))
        .join(slice_prefixes, [*order.keys, "slice"], "left")
        .select(*rows.columns, *alias_columns(**combined))
    )


def with_running_sum(
    rows: DataFrame, order: Ordering, input_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running sum of ``input_col`` for each key. ``rows`` is read twice."""
    sliced = order.cut(rows)
    totals = sliced.groupBy(*order.keys, "slice").agg(F.sum(input_col).alias("total"))
    slice_offset = F.sum("total").over(order.across_slices) - F.col("total")
    return (
        sliced.join(totals.withColumn("carried", slice_offset), [*order.keys, "slice"])
        .withColumn(
            output_col, F.col("carried") + F.sum(input_col).over(order.within_slice)
        )
        .select(*rows.columns, output_col)
    )
