"""Result plans for user-defined ordered folds, which run on a table or in a ``StandardStream``."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    IN_TRAVEL_LANE,
    VALID_SPEED,
    all_of,
    in_segment,
)
from milepost.operators.folds import Fold, fold_weighted_rows, fold_windows
from milepost.operators.ordered import Ordering
from milepost.operators.tallies import (
    MEAN_SPEED,
    N_REPORTS,
    TIMED_SPEED_AGG,
    AggregateSpec,
)
from milepost.parameters import require_multiple, require_positive
from milepost.plans.standard import ResultPlan, WindowPlan
from milepost.road import CENTRE_SEGMENT, HOUR, PERIOD
from milepost.sources.csv_output import CsvLayout


def keyed_fold_plan(
    name: str,
    fold: Fold,
    order: Ordering,
    seconds: int,
    condition: str = "true",
    condition_fields: tuple[str, ...] = (),
) -> ResultPlan:
    """Build a plan that folds reports per key and window, ordered by ``time_s`` and tie-breakers.

    Reports must satisfy ``condition`` and be non-null in every field that it and ``order`` use.
    Streams identify a fold by ``name``, so use a new name whenever the fold changes.
    """
    require_positive(seconds=seconds)
    if order.position != "time_s":
        raise ValueError("reports are ordered by time_s first")
    keys = (*order.keys, order.position, *order.ties)
    fields = tuple(dict.fromkeys((*keys, *condition_fields)))
    window_plan = WindowPlan(
        name, fields, condition, keys, seconds, AggregateSpec(n_reports=N_REPORTS)
    )

    def apply_fold(aggregates: DataFrame) -> DataFrame:
        weighted_rows = aggregates.withColumnRenamed("n_reports", "n_copies")
        return fold_weighted_rows(weighted_rows, fold, order, seconds)

    return replace(
        _fold_plan(name, fold, order, window_plan, seconds, apply_fold), order=order
    )


def rollup_fold_plan(
    name: str,
    fold: Fold,
    order: Ordering,
    window_plan: WindowPlan,
    period_seconds: int,
    prepare: Callable[[DataFrame], DataFrame] = lambda aggregates: aggregates,
) -> ResultPlan:
    """Build a plan that folds each period's window aggregates, globally if ``order`` has no keys.

    ``prepare`` may add columns that ``order`` uses. ``order.position`` must be a time in the window.
    """
    require_multiple(window_plan.seconds, period_seconds=period_seconds)

    def apply_fold(aggregates: DataFrame) -> DataFrame:
        return fold_windows(prepare(aggregates), fold, order, period_seconds)

    return _fold_plan(name, fold, order, window_plan, period_seconds, apply_fold)


def _fold_plan(
    name: str,
    fold: Fold,
    order: Ordering,
    window_plan: WindowPlan,
    seconds: int,
    apply_fold: Callable[[DataFrame], DataFrame],
) -> ResultPlan:
    columns = ("window_start", *order.keys, *fold.finish(F.col("state")))
    description = (
        f"{name} per {order.keys} and {seconds} s by {order.place}, "
        f"from windows of {window_plan.seconds} s where {window_plan.kept}"
    )
    return ResultPlan(
        name, description, window_plan, seconds, apply_fold, columns, CsvLayout(columns)
    )


def queue_entries(queued_below: int, flowing_above: int) -> Fold:
    """Build a fold that counts a vehicle's transitions into the queued status, with hysteresis.

    A ``spd`` between the thresholds leaves the status unchanged. Each partial state holds the first
    and last known status, and the number of queue entries after the first known status.
    """

    def init_state(report: Column) -> Column:
        time, speed = report["time_s"], report["spd"]
        is_queued = F.when(speed < queued_below, True).when(
            speed > flowing_above, False
        )
        return F.struct(
            *alias_columns(
                time=time, n="1L", first=is_queued, last=is_queued, later="0L"
            )
        )

    def merge_states(earlier: Column, later: Column) -> Column:
        boundary_entries = F.coalesce(
            ~earlier["last"] & later["first"], F.lit(False)
        ).cast("bigint")
        return F.struct(
            *alias_columns(
                time=earlier["time"],
                n=earlier["n"] + later["n"],
                first=F.coalesce(earlier["first"], later["first"]),
                last=F.coalesce(later["last"], earlier["last"]),
                later=earlier["later"] + boundary_entries + later["later"],
            )
        )

    def finalize_state(state: Column) -> dict[str, Column]:
        return {
            "first_time": state["time"],
            "n_reports": state["n"],
            "n_queues": state["first"].eqNullSafe(True).cast("bigint") + state["later"],
            "ends_queued": state["last"].eqNullSafe(True),
        }

    return Fold(init_state, merge_states, finalize_state)


def queue_plan(
    queued_below: int = 20, flowing_above: int = 40, seconds: int = HOUR
) -> ResultPlan:
    """Build a plan that counts queue entries in the travel lanes per vehicle and window."""
    return keyed_fold_plan(
        f"queues_below_{queued_below}_until_{flowing_above}",
        queue_entries(queued_below, flowing_above),
        Ordering(("vid",), "time_s", ("spd",)),
        seconds,
        all_of(IN_TRAVEL_LANE, VALID_SPEED),
        ("lane",),
    )


def _init_streak_state(row: Column) -> Column:
    length = row["is_speeding"].cast("bigint")
    streak = F.struct(
        *alias_columns(length=length, lead=F.when(row["is_speeding"], row["vid"]))
    )
    return F.struct(
        *alias_columns(n="1L", n_streaks=length, head=streak, best=streak, tail=streak)
    )


def _merge_streak_states(earlier: Column, later: Column) -> Column:
    def pick_longer(first: Column, second: Column) -> Column:
        return F.when(second["length"] > first["length"], second).otherwise(first)

    def extend_boundary_streak(state: Column, side: str) -> Column:
        return F.when(state[side]["length"] == state["n"], merged_streak).otherwise(
            state[side]
        )

    tail, head = earlier["tail"], later["head"]
    merged_streak = F.struct(
        *alias_columns(
            length=tail["length"] + head["length"],
            lead=F.coalesce(tail["lead"], head["lead"]),
        )
    )
    n_merged = F.least(tail["length"], head["length"], F.lit(1))
    return F.struct(
        *alias_columns(
            n=earlier["n"] + later["n"],
            n_streaks=earlier["n_streaks"] + later["n_streaks"] - n_merged,
            head=extend_boundary_streak(earlier, "head"),
            best=pick_longer(
                pick_longer(earlier["best"], merged_streak), later["best"]
            ),
            tail=extend_boundary_streak(later, "tail"),
        )
    )


# Finds runs of ``is_speeding`` rows. Each partial state holds its prefix, longest and suffix runs.
SPEEDER_STREAKS = Fold(
    start=_init_streak_state,
    join=_merge_streak_states,
    finish=lambda state: {
        "n_groups": state["n"],
        "n_streaks": state["n_streaks"],
        "longest_streak": state["best"]["length"],
        "lead_vid": state["best"]["lead"],
    },
)


def speeder_streak_plan(
    segment: int = CENTRE_SEGMENT,
    speed_limit: int = 60,
    window_seconds: int = HOUR,
    period_seconds: int = PERIOD,
) -> ResultPlan:
    """Build a plan for a segment's longest run of vehicles averaging above the limit, per period."""
    name = f"streaks_above_{speed_limit:d}"
    fields = ("time_s", "vid", "spd", "seg")
    return rollup_fold_plan(
        name,
        SPEEDER_STREAKS,
        Ordering((), "first_time", ("vid", "is_speeding"), slice_width=10),
        WindowPlan(
            name, fields, in_segment(segment), ("vid",), window_seconds, TIMED_SPEED_AGG
        ),
        period_seconds,
        lambda aggregates: aggregates.selectExpr(
            "*", f"{MEAN_SPEED} > {speed_limit} AS is_speeding"
        ),
    )
