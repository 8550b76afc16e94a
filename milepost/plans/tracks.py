"""Per-vehicle trajectory analysis: speeds, lane changes and anomalous movements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    IN_TRAVEL_LANE,
    VALID_POSITION,
    all_of,
    all_not_null,
)
from milepost.operators.folds import Fold, fold_windows
from milepost.operators.ordered import Ordering, pair_consecutive_rows
from milepost.operators.speeds import compute_mean_speeds, aggregate_speeds
from milepost.parameters import require_positive
from milepost.road import EASTBOUND, FEET_PER_MILE, HOUR, REPORT_INTERVAL, WESTBOUND
from milepost.sources.tables import read_reports


def average_by_direction(reports: DataFrame, seconds: int) -> DataFrame:
    """Return the unrounded mean speed and first location per vehicle, direction and window."""
    valid_df = reports.where(all_not_null("time_s", "vid", "spd", "xway", "dir", "seg"))
    return compute_mean_speeds(
        aggregate_speeds(valid_df, seconds, ("vid", "dir"))
    ).select(
        "window_start",
        "vid",
        "dir",
        "first_time",
        "xway",
        "seg",
        "avg_speed",
        "n_reports",
    )


def speed_smoothing(weight: float) -> Fold:
    """Build a fold that exponentially smooths ``spd`` and tracks the largest speed drop.

    ``weight`` is the smoothing factor applied to each new report. A sequence of reports acts on
    the previous value as the affine map ``kept * value + added``, and two such maps compose into
    one. Applying the composed map to the first speed gives the smoothed speed.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"weight must be above 0 and at most 1, not {weight}")

    def init_state(report: Column) -> Column:
        speed = report["spd"]
        decay = F.lit(1.0 - weight)
        weighted_speed = speed * float(weight)
        speed_stats = dict.fromkeys(("first", "last", "least", "greatest"), speed)
        return F.struct(
            *alias_columns(
                n="1L", **speed_stats, kept=decay, added=weighted_speed, drop="0L"
            )
        )

    def merge_states(earlier: Column, later: Column) -> Column:
        boundary_drop = F.try_subtract(earlier["last"], later["first"])
        return F.struct(
            *alias_columns(
                n=earlier["n"] + later["n"],
                first=earlier["first"],
                last=later["last"],
                least=F.least(earlier["least"], later["least"]),
                greatest=F.greatest(earlier["greatest"], later["greatest"]),
                kept=earlier["kept"] * later["kept"],
                added=earlier["added"] * later["kept"] + later["added"],
                drop=F.greatest(earlier["drop"], boundary_drop, later["drop"]),
            )
        )

    def finalize_state(state: Column) -> dict[str, Column]:
        smoothed = state["first"] * state["kept"] + state["added"]
        # Clamp the result so rounding error cannot push it outside the observed speed range.
        clamped = F.greatest(state["least"], F.least(state["greatest"], smoothed))
        return {
            "n_reports": state["n"],
            "smoothed_speed": clamped,
            "max_drop": state["drop"],
        }

    return Fold(init_state, merge_states, finalize_state)


def smooth_speeds(
    reports: DataFrame, weight: float = 0.25, seconds: int = HOUR
) -> DataFrame:
    """Return the final smoothed speed and largest speed drop per vehicle and window."""
    valid_df = reports.where(all_not_null("time_s", "vid", "spd"))
    ordering = Ordering(("vid",), "time_s", ("spd",))
    return fold_windows(valid_df, speed_smoothing(weight), ordering, seconds)


def _merge_lane_states(earlier: Column, later: Column) -> Column:
    boundary_change = (earlier["last"] != later["first"]).cast("bigint")
    n_changes = earlier["n"] + boundary_change + later["n"]
    return F.struct(
        *alias_columns(first=earlier["first"], last=later["last"], n=n_changes)
    )


# Counts lane changes between consecutive rows.
LANE_CHANGES = Fold(
    start=lambda report: F.struct(
        *alias_columns(first=report["lane"], last=report["lane"], n="0L")
    ),
    join=_merge_lane_states,
    finish=lambda state: {"n_lane_changes": state["n"], "last_lane": state["last"]},
)


def count_lane_changes(reports: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Return the number of travel lane changes and the final lane per vehicle and window."""
    travel_lane_df = reports.where(
        all_of(IN_TRAVEL_LANE, all_not_null("time_s", "vid"))
    )
    return fold_windows(
        travel_lane_df, LANE_CHANGES, Ordering(("vid",), "time_s", ("lane",)), seconds
    )


def find_track_anomalies(
    reports: DataFrame, max_mph: int = 150, max_gap_seconds: int = 60
) -> DataFrame:
    """Find vehicle IDs whose positions imply speeds above ``max_mph`` or backward movement.

    A move is a pair of consecutive reports on one expressway within ``max_gap_seconds``.
    Anomalies indicate cloned or faulty devices, whose average speeds are meaningless.
    """
    require_positive(top_mph=max_mph)
    valid_df = reports.where(
        all_of(all_not_null("vid", "xway", "time_s", "dir"), VALID_POSITION)
    )
    # Keep time slices narrow: the number of positions per ID grows with the devices sharing it.
    ordering = Ordering(
        ("vid", "xway"), "time_s", ("pos", "dir"), slice_width=REPORT_INTERVAL
    )
    is_backward = f"""earlier.dir = later.dir
        AND (later.dir = {EASTBOUND} AND feet < 0 OR later.dir = {WESTBOUND} AND feet > 0)"""
    return (
        pair_consecutive_rows(valid_df, ordering, max_gap_seconds)
        .selectExpr("*", "distance AS seconds", "later.pos - earlier.pos AS feet")
        .selectExpr(
            "*",
            f"abs(feet) * {HOUR} > seconds * {max_mph * FEET_PER_MILE} AS jumps",
            f"{is_backward} AS reverses",
        )
        .groupBy("vid")
        .agg(
            *alias_columns(
                n_moves="count(*)",
                n_jumps="count_if(jumps)",
                n_backward="count_if(reverses AND NOT jumps)",
                first_fault_s="min(IF(jumps OR reverses, earlier.time_s, NULL))",
            )
        )
        .where(all_not_null("first_fault_s"))
    )


def windowed_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed per vehicle, direction and 15-minute window."""
    return average_by_direction(read_reports(spark, data_dir), seconds=900)


def smoothed_vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed speed and largest speed drop per vehicle and hour."""
    return smooth_speeds(read_reports(spark, data_dir))


def hourly_lane_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lane changes per vehicle and hour."""
    return count_lane_changes(read_reports(spark, data_dir))


def vehicle_track_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle IDs in the live feed with physically impossible trajectories."""
    return find_track_anomalies(read_reports(spark, data_dir))
