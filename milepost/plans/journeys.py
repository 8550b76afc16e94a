"""Vehicle movements: trip sessionization, ramp-to-ramp journeys and interchange flows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    IN_TRAVEL_LANE,
    ON_ENTRY_RAMP,
    ON_RAMP,
    all_of,
    all_not_null,
)
from milepost.operators.ordered import Ordering, pair_consecutive_rows
from milepost.parameters import require_positive
from milepost.plans.shared_ids import find_shared_ids
from milepost.road import ENTRY_LANE, EXIT_LANE, MAX_JOURNEY_SECONDS
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.tables import read_reports, write_table

ROUTE_KEYS = ("entry_xway", "entry_seg", "exit_xway", "exit_seg")
_TRACK_ORDER = Ordering(("vid",), "time_s", ("xway", "dir", "seg", "lane"))
_RAMP_ORDER = Ordering(("vid",), "time_s", ("lane", "xway", "seg"))


def sessionize_trips(reports: DataFrame, gap_seconds: int = 120) -> DataFrame:
    """Return each vehicle's trips, numbered from 1, with their start and end times and locations.

    A trip starts on an entry ramp or after an inactivity gap longer than ``gap_seconds``. It is
    complete if it runs from an entry ramp to an exit ramp. Reports are deduplicated first.

    Sessionization runs within time slices. One summary row per slice then determines whether its
    first partial trip continues an earlier trip, and how many trips precede it. This avoids skew
    from sorting all the reports of a shared id in a single task.
    """
    require_positive(gap_seconds=gap_seconds)
    partial_trips = materialize(_build_partial_trips(reports, gap_seconds))
    previous_end = F.lag("end_s").over(_TRACK_ORDER.across_slices)
    continues_trip = (
        f"NOT opens_on_ramp AND try_subtract(start_s, previous_end) <= {gap_seconds}"
    )
    running_trip_count = F.expr(f"sum(n_pieces - IF({continues_trip}, 1, 0))").over(
        _TRACK_ORDER.across_slices
    )
    slice_offsets = (
        partial_trips.groupBy("vid", "slice")
        .agg(
            *alias_columns(
                n_pieces="count(*)",
                start_s="min(first.time_s)",
                end_s="max(last.time_s)",
                opens_on_ramp=f"bool_or(piece = 1 AND first.lane = {ENTRY_LANE})",
            )
        )
        .withColumn("previous_end", previous_end)
        .select(
            "vid", "slice", (running_trip_count - F.col("n_pieces")).alias("offset")
        )
    )
    return (
        partial_trips.join(slice_offsets, ["vid", "slice"])
        .groupBy("vid", F.expr("offset + piece AS trip_no"))
        .agg(
            *alias_columns(
                first="min(first)", last="max(last)", n_reports="sum(n_reports)"
            )
        )
        .selectExpr(
            "vid",
            "trip_no",
            "first.time_s AS start_s",
            "first.xway AS start_xway",
            "first.seg AS start_seg",
            "last.time_s AS end_s",
            "last.xway AS end_xway",
            "last.seg AS end_seg",
            "n_reports",
            f"first.lane = {ENTRY_LANE} AND last.lane = {EXIT_LANE} AS is_complete",
        )
    )


def _build_partial_trips(reports: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the partial trips in each time slice, numbered from 1 within the slice."""
    order = _TRACK_ORDER
    columns = (*order.keys, order.position, *order.ties)
    starts_new_trip = (
        f"{ON_ENTRY_RAMP} AND step > 1 OR time_s - previous_s > {gap_seconds}"
    )
    window_exprs = {"step": F.row_number(), "previous_s": F.lag("time_s")}
    running_window = order.within_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def select_endpoint(agg_func: Callable[[str, str], Column]) -> Column:
        # Aggregate each field separately, because min() over a struct would require another sort.
        return F.struct(
            *(
                agg_func(name, "step").alias(name)
                for name in (order.position, *order.ties)
            )
        )

    return (
        order.cut(reports.where(all_not_null(*columns)).select(*columns).distinct())
        .withColumns(
            {name: expr.over(order.within_slice) for name, expr in window_exprs.items()}
        )
        .withColumn(
            "piece", 1 + F.count_if(F.expr(starts_new_trip)).over(running_window)
        )
        .groupBy("vid", "slice", "piece")
        .agg(
            *alias_columns(
                first=select_endpoint(F.min_by),
                last=select_endpoint(F.max_by),
                n_reports="count(*)",
            )
        )
    )


def find_journeys(
    reports: DataFrame, within_seconds: int = MAX_JOURNEY_SECONDS
) -> DataFrame:
    """Find entries whose next ramp report, on any expressway, is an exit within the time limit."""
    ramp_reports = reports.where(
        all_of(ON_RAMP, all_not_null("vid", "time_s", "xway", "seg"))
    )
    return (
        pair_consecutive_rows(ramp_reports, _RAMP_ORDER, within_seconds)
        .where(
            f"earlier.lane = {ENTRY_LANE} AND later.lane = {EXIT_LANE} AND distance > 0"
        )
        .selectExpr(
            "vid",
            "earlier.time_s AS entry_s",
            "earlier.xway AS entry_xway",
            "earlier.seg AS entry_seg",
            "later.xway AS exit_xway",
            "later.seg AS exit_seg",
            "distance AS duration_s",
        )
    )


def summarize_routes(journeys: DataFrame) -> DataFrame:
    """Aggregate journey counts, distinct vehicles and durations per observed entry/exit pair."""
    return journeys.groupBy(*ROUTE_KEYS).agg(
        *alias_columns(
            n_journeys="count(*)",
            n_vehicles="count(DISTINCT vid)",
            min_duration_s="min(duration_s)",
            avg_duration_s="avg(duration_s)",
        )
    )


def count_interchanges(reports: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Count direct transitions from the travel lanes of one expressway to those of another.

    Ramp counts miss this traffic. Shared ids are excluded because they produce false transitions.
    """
    travel_lane_reports = reports.where(
        all_of(IN_TRAVEL_LANE, all_not_null("vid", "time_s", "xway"))
    )
    return (
        pair_consecutive_rows(
            travel_lane_reports, Ordering(("vid",), "time_s", ("xway",)), within_seconds
        )
        .where("earlier.xway != later.xway AND distance > 0")
        .groupBy("vid", *alias_columns(from_xway="earlier.xway", to_xway="later.xway"))
        .count()
        .join(find_shared_ids(reports, min_clashes=3), "vid", "left_anti")
        .groupBy("from_xway", "to_xway")
        .agg(*alias_columns(n_changes="sum(count)", n_vehicles="count(*)"))
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live feed's trips to a table, and return that table."""
    return write_table(
        sessionize_trips(read_reports(spark, data_dir)), scratch_path(spark, "trips")
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the live feed's journeys by entry ramp and exit ramp."""
    return summarize_routes(find_journeys(read_reports(spark, data_dir)))


def interchange_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live feed's mid-trip transitions between each pair of expressways."""
    return count_interchanges(read_reports(spark, data_dir))
