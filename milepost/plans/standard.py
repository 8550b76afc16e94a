"""The four standard results: exit counts, speeder lists, vehicle speeds and the fastest vehicle.

Each is defined once, as a ``ResultPlan``. The batch jobs, streaming jobs and input audits all
share these definitions, which keeps them consistent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from milepost.functions.predicates import (
    all_of,
    faster_than,
    in_direction,
    in_lane,
    in_segment,
    in_segments,
    all_not_null,
)
from milepost.operators.ordered import Ordering
from milepost.operators.speeds import (
    list_vehicles,
    compute_mean_speeds,
    get_fastest_vehicles,
    whole_mean_speeds,
)
from milepost.operators.tallies import (
    REPORT_COUNT_AGG,
    VEHICLE_SPEED_AGG,
    AggregateSpec,
)
from milepost.operators.windows import aggregate_windows, with_watermark
from milepost.parameters import (
    CENTRE_SPEED_CHECK,
    SpeedCheck,
    require_integers,
    require_multiple,
    require_positive,
)
from milepost.road import CENTRE_SEGMENT, EASTBOUND, EXIT_LANE, HOUR, PERIOD
from milepost.sources.csv_output import CsvLayout


@dataclass(frozen=True)
class WindowPlan:
    """The first stage of a job: its required fields, filter condition and windowed aggregation."""

    name: str
    fields: tuple[str, ...]
    condition: str
    keys: tuple[str, ...]
    seconds: int
    tally: AggregateSpec

    @property
    def readable(self) -> str:
        """SQL predicate for reports whose required fields are all non-null."""
        return all_not_null(*self.fields)

    @property
    def kept(self) -> str:
        """SQL predicate for reports that have all required fields and pass the job's filter."""
        return all_of(self.readable, self.condition)

    def tallies(self, reports: DataFrame, delay_seconds: int = 0) -> DataFrame:
        """Aggregate per key and window, using ``delay_seconds`` as a stream's watermark delay."""
        filtered = reports.where(self.kept)
        if filtered.isStreaming:
            filtered = with_watermark(filtered, self.seconds, delay_seconds)
        return aggregate_windows(
            filtered, self.seconds, self.keys, self.tally.aggregates()
        )


@dataclass(frozen=True)
class ResultPlan:
    """A result derived from a job's windowed aggregates, with its per-row time span and CSV layout.

    ``order`` is set if ``derive`` processes the aggregates ordered by their keys.
    """

    name: str
    description: str
    windows: WindowPlan
    span_seconds: int
    derive: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    layout: CsvLayout
    order: Ordering | None = None

    def spread(self, aggregates: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition aggregates so each task can merge and, if ``order`` is set, sort locally."""
        if self.order is None:
            return aggregates.repartition(
                num_partitions, *self.windows.keys, "window_start"
            )
        return self.order.cut(aggregates).repartition(
            num_partitions, *self.order.keys, "slice"
        )

    def finish(self, aggregates: DataFrame) -> DataFrame:
        """Derive the result rows from aggregates, which must cover complete time spans."""
        return self.derive(aggregates).selectExpr(*self.columns)

    def run(self, reports: DataFrame, delay_seconds: int = 0) -> DataFrame:
        """Run the plan on typed batch or streaming reports. Write streams in append mode."""
        return self.finish(self.windows.tallies(reports, delay_seconds))


# A result plan and its optional CSV output path.
Output = tuple[ResultPlan, str | None]


def exit_count_plan(lane: int = EXIT_LANE, window_seconds: int = HOUR) -> ResultPlan:
    """Build the plan that counts exit-lane reports per expressway and hour.

    It counts reports rather than distinct vehicles, and combines both directions.
    """
    require_integers(lane=lane)
    require_positive(window_seconds=window_seconds)
    layout = CsvLayout(("first_time", "xway", "lane", "n_reports"))
    return ResultPlan(
        name="exit_counts",
        description=f"reports in lane {lane} per {window_seconds} s",
        windows=WindowPlan(
            name="exit_counts",
            fields=("time_s", "xway", "lane"),
            condition=in_lane(lane),
            keys=("xway", "lane"),
            seconds=window_seconds,
            tally=REPORT_COUNT_AGG,
        ),
        span_seconds=window_seconds,
        derive=lambda aggregates: aggregates,
        columns=("window_start", *layout.columns),
        layout=layout,
    )


def stretch_predicate(check: SpeedCheck) -> str:
    """Return a SQL predicate for eastbound reports on the monitored stretch."""
    return all_of(
        in_direction(EASTBOUND), in_segments(check.start_segment, check.end_segment)
    )


def filter_speeders(aggregates: DataFrame, check: SpeedCheck) -> DataFrame:
    """Return one row per speeder and window. Unlike the speeder lists, this has no size limit."""
    return compute_mean_speeds(aggregates).where(faster_than(check.speed_limit))


def speeder_list_plan(check: SpeedCheck = CENTRE_SPEED_CHECK) -> ResultPlan:
    """Build the plan that lists eastbound speeders per window across all expressways.

    Windows without speeders produce no row.
    """
    layout = CsvLayout(
        ("first_time", "xway", "n_speeders", "vids"), single_file_order="first_time"
    )
    return ResultPlan(
        name="speeders",
        description=f"speeders of {check}",
        windows=WindowPlan(
            name="speeders",
            fields=("time_s", "vid", "spd", "xway", "dir", "seg"),
            condition=stretch_predicate(check),
            keys=("vid",),
            seconds=check.window_seconds,
            tally=VEHICLE_SPEED_AGG,
        ),
        span_seconds=check.window_seconds,
        derive=lambda aggregates: list_vehicles(
            filter_speeders(aggregates, check), check.window_seconds
        ),
        columns=("window_start", *layout.columns),
        layout=layout,
    )


def vehicle_speed_plan(
    segment: int = CENTRE_SEGMENT, window_seconds: int = HOUR
) -> ResultPlan:
    """Build the plan for each vehicle's integer hourly average speed in one segment.

    Expressways and directions are combined.
    """
    require_integers(segment=segment)
    require_positive(window_seconds=window_seconds)
    layout = CsvLayout(("vid", "xway", "avg_speed"))
    return ResultPlan(
        name="vehicle_speeds",
        description=f"vehicle speeds in segment {segment} per {window_seconds} s",
        windows=WindowPlan(
            name="segment_speeds",
            fields=("time_s", "vid", "spd", "xway", "seg"),
            condition=in_segment(segment),
            keys=("vid",),
            seconds=window_seconds,
            tally=VEHICLE_SPEED_AGG,
        ),
        span_seconds=window_seconds,
        derive=whole_mean_speeds,
        columns=("window_start", *layout.columns),
        layout=layout,
    )


def fastest_vehicle_plan(
    segment: int = CENTRE_SEGMENT,
    window_seconds: int = HOUR,
    period_seconds: int = PERIOD,
) -> ResultPlan:
    """Build the plan for a segment's fastest vehicle, by hourly average, per ten-hour period.

    The CSV's ``xway`` comes from the period's earliest vehicle; the fastest vehicle's expressway
    is in ``winner_xway``.
    """
    speed_plan = vehicle_speed_plan(segment, window_seconds)
    require_multiple(window_seconds, period_seconds=period_seconds)
    layout = CsvLayout(("vid", "xway", "max_avg_speed"))
    return ResultPlan(
        name="fastest_vehicles",
        description=f"highest per {period_seconds} s of the {speed_plan.description}",
        windows=speed_plan.windows,
        span_seconds=period_seconds,
        derive=lambda aggregates: get_fastest_vehicles(
            whole_mean_speeds(aggregates), period_seconds
        ),
        columns=("window_start", *layout.columns, "winner_xway"),
        layout=layout,
    )


EXIT_JOB = exit_count_plan().windows
SPEEDER_JOB = speeder_list_plan().windows
SEGMENT_JOB = vehicle_speed_plan().windows
STANDARD_JOBS = (EXIT_JOB, SPEEDER_JOB, SEGMENT_JOB)
