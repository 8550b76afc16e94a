"""Order-dependent folds over event-time windows, with or without a key.

Folding a whole window in one task does not scale with skewed keys. Instead, the caller defines how
to merge the states of two adjacent row ranges, and the window is reduced as a tree: rows into
fixed-size chunks, chunks into time slices, and slices into the window.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.times import window_start
from milepost.operators.ordered import Ordering
from milepost.parameters import require_positive

_CHUNK_ROWS = 4_096


@dataclass(frozen=True)
class Fold:
    """A fold defined by three functions on Columns.

    ``start`` builds the state of a single row, passed as a struct of the ordering's position and
    tie-breaker columns. ``join`` merges the state of an earlier row range with that of the next; it
    must be associative, but need not be commutative. ``finish`` returns the result columns.
    """

    start: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    finish: Callable[[Column], Mapping[str, Column]]


def fold_windows(
    df: DataFrame,
    fold: Fold,
    order: Ordering,
    seconds: int,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Fold the rows of each key and tumbling window in the given order.

    The ordering's position is the event time. Every column the fold reads must be a tie-breaker,
    which makes the result independent of input order. Duplicate rows are all included in the fold.
    For streaming input, build a plan with ``plans.folds`` and pass it to a ``StandardStream``.
    """
    if df.isStreaming:
        raise ValueError(
            "fold a stream with a StandardStream and a plan from milepost.plans.folds"
        )
    weighted_df = df.groupBy(*order.keys, order.position, *order.ties).agg(
        *alias_columns(n_copies="count(*)")
    )
    return fold_weighted_rows(weighted_df, fold, order, seconds, chunk_rows)


def fold_weighted_rows(
    weighted_df: DataFrame,
    fold: Fold,
    order: Ordering,
    seconds: int,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Like ``fold_windows``, but for deduplicated rows with their counts in ``n_copies``.

    Rows already sliced by ``order.cut`` keep their slices, which preserves their partitioning.
    """
    require_positive(seconds=seconds, chunk_rows=chunk_rows)
    group_keys = [*order.keys, "window_start"]
    is_sliced = "slice" in set(weighted_df.columns) - {
        *order.keys,
        order.position,
        *order.ties,
    }
    states = (weighted_df if is_sliced else order.cut(weighted_df)).select(
        *order.keys,
        window_start(seconds, order.position),
        "slice",
        F.row_number().over(order.within_slice).alias("step"),
        _repeat_state(fold, fold.start(F.expr(order.place))).alias("state"),
    )
    states = states.selectExpr("*", f"step div {chunk_rows} AS chunk")
    chunks = states.groupBy(*group_keys, "slice", "chunk").agg(
        _merge_states_in_order(fold, "step")
    )
    slices = chunks.groupBy(*group_keys, "slice").agg(
        _merge_states_in_order(fold, "chunk")
    )
    windows = slices.groupBy(*group_keys).agg(_merge_states_in_order(fold, "slice"))
    return windows.select(
        "window_start", *order.keys, *alias_columns(**fold.finish(F.col("state")))
    )


def _merge_states_in_order(fold: Fold, sort_col: str) -> Column:
    """Return an aggregate expression that merges a group's states in ``sort_col`` order."""

    def merge_states(states: Column) -> Column:
        return F.aggregate(F.slice(states, 2, F.size(states)), states[0], fold.join)

    # Bind the list to a lambda variable so that it is sorted only once.
    sorted_states = F.expr(
        f"array(sort_array(collect_list(struct({sort_col}, state))).state)"
    )
    return F.transform(sorted_states, merge_states)[0].alias("state")


def _repeat_state(fold: Fold, state: Column) -> Column:
    """Compute the state of ``n_copies`` duplicate rows by repeated doubling, in O(log n) merges."""
    ops = F.expr("split(replace(substring(bin(n_copies), 2), '1', '01'), '')")

    def double_or_add(acc: Column, op: Column) -> Column:
        return fold.join(acc, F.when(op == "0", acc).otherwise(state))

    return F.when(F.expr("n_copies = 1"), state).otherwise(
        F.aggregate(ops, state, double_or_add)
    )
