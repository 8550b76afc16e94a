"""Mean speeds, speeder lists and fastest vehicles from batch or streaming speed aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.functions.expressions import alias_columns
from milepost.functions.vehicles import format_vehicle_list
from milepost.operators.tallies import MEAN_SPEED, VEHICLE_SPEED_AGG, WHOLE_MEAN_SPEED
from milepost.operators.windows import aggregate_windows

# Sorts by average speed, descending. Bitwise negation reverses the order and cannot overflow.
FASTEST_FIRST = "struct(~avg_speed AS slowness, first_time, vid)"
_EARLIEST_FIRST = "struct(first_time, vid)"


def aggregate_speeds(
    reports: DataFrame, window_seconds: int, keys: Sequence[str] = ("vid",)
) -> DataFrame:
    """Compute ``VEHICLE_SPEED_AGG`` for each key and window."""
    return aggregate_windows(
        reports, window_seconds, keys, VEHICLE_SPEED_AGG.aggregates()
    )


def compute_mean_speeds(tallies: DataFrame) -> DataFrame:
    """Return unrounded ``avg_speed`` and the first report's ``first_time``, ``xway`` and ``seg``."""
    return _averages(tallies, MEAN_SPEED)


def whole_mean_speeds(tallies: DataFrame) -> DataFrame:
    """Like ``compute_mean_speeds``, with the average truncated toward zero."""
    return _averages(tallies, WHOLE_MEAN_SPEED)


def list_vehicles(mean_speeds: DataFrame, window_seconds: int) -> DataFrame:
    """Return one row per window with its vehicles in ``vids``, sorted by first report, then id.

    ``first_time`` and ``xway`` come from the first vehicle listed, even if the others used different
    expressways. All of a window's vehicles are collected into a single value, so filter beforehand.
    """
    aggregates = alias_columns(
        first_time="min(first_time)",
        xway=f"min_by(xway, {_EARLIEST_FIRST})",
        n_speeders="count(*)",
        vids=format_vehicle_list(f"sort_array(collect_list({_EARLIEST_FIRST})).vid"),
    )
    return aggregate_windows(
        mean_speeds, window_seconds, (), aggregates, time="window_start"
    )


def get_fastest_vehicles(
    mean_speeds: DataFrame, window_seconds: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the vehicle with the highest integer mean speed per key and window.

    Ties are broken by earliest report, then lowest id. ``vid``, ``winner_xway`` and ``first_time``
    describe the fastest vehicle. ``xway`` comes from the window's earliest input row, which need
    not be the fastest, and ``n_groups`` counts the rows compared.
    """
    fastest = f"min(struct({FASTEST_FIRST} AS rank, xway))"
    aggregates = alias_columns(
        vid=f"{fastest}.rank.vid",
        first_time=f"{fastest}.rank.first_time",
        winner_xway=f"{fastest}.xway",
        xway=f"min_by(xway, {_EARLIEST_FIRST})",
        max_avg_speed="max(avg_speed)",
        n_groups="count(*)",
    )
    return aggregate_windows(
        mean_speeds, window_seconds, keys, aggregates, time="window_start"
    )


def _averages(tallies: DataFrame, mean_expr: str) -> DataFrame:
    input_cols = tallies.columns
    first_cols = [
        f"first_report.{name}"
        for name in ("first_time", "xway", "seg")
        if name not in input_cols
    ]
    flattened = tallies.selectExpr("*", *first_cols, f"{mean_expr} AS avg_speed")
    return flattened.drop("first_report", "speed_low", "speed_high")
