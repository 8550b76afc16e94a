"""Congestion tolls charged to vehicles for entering a congested segment."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import VALID_ROAD_REPORT
from milepost.functions.roads import upstream_segments
from milepost.functions.times import window_number
from milepost.operators.ordered import Ordering, with_predecessor, with_running_sum
from milepost.parameters import require_positive
from milepost.road import LOCATION_KEYS
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.tables import read_reports, write_table

_TRACK_ORDER = Ordering(("vid",), "time_s", LOCATION_KEYS)
# Affects performance only: shorter spans spread a skewed location over more tasks, while longer
# spans duplicate fewer rows across span boundaries.
_LOOKBACKS_PER_SPAN = 6


@dataclass(frozen=True)
class Tariff:
    """Toll settings: charge ``rate * n_vehicles ** 2`` when average speed is below ``slower_than``.

    Vehicle count and speed cover the last ``look_back_minutes`` complete minutes. The toll is
    waived if a vehicle was stopped during that time, in the same segment or up to
    ``waiver_segments`` downstream. A report after a gap of more than ``pause_seconds`` counts as
    a new segment entry.
    """

    rate: int = 2
    slower_than: int = 40
    look_back_minutes: int = 5
    waiver_segments: int = 4
    pause_seconds: int = 120

    def __post_init__(self) -> None:
        require_positive(
            look_back_minutes=self.look_back_minutes, pause_seconds=self.pause_seconds
        )


def compute_tolls(reports: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Return one row per segment entry, with its ``toll`` and the vehicle's running ``balance``."""
    valid_reports = reports.where(VALID_ROAD_REPORT)
    is_due = f"avg_speed < {tariff.slower_than:d} AND NOT waived"
    charges = _compute_lookback_stats(valid_reports, tariff).selectExpr(
        "*", f"IF({is_due}, {tariff.rate:d} * n_vehicles * n_vehicles, 0) AS toll"
    )
    return with_running_sum(materialize(charges), _TRACK_ORDER, "toll", "balance")


def _compute_lookback_stats(reports: DataFrame, tariff: Tariff) -> DataFrame:
    """Compute vehicle count, average speed and waiver flag over each segment entry's lookback.

    Each lookback sum is the difference of two running totals per location, which avoids copying
    every minute into each lookback that contains it. A vehicle's observations at most one lookback
    apart form a session. The vehicle count is the number of sessions started, minus those that
    ended before the lookback.
    """
    lookback_minutes = tariff.look_back_minutes
    presence_events = _build_presence_events(reports, tariff)
    speeds = _aggregate_minute_speeds(reports, tariff)
    partitioned = _partition_by_span(
        presence_events.unionByName(speeds, allowMissingColumns=True), lookback_minutes
    )
    vehicle_window = Window.partitionBy(*LOCATION_KEYS, "span", "vid").orderBy("minute")
    location_window = Window.partitionBy(*LOCATION_KEYS, "span").orderBy("minute")
    before_current_minute = location_window.rangeBetween(Window.unboundedPreceding, -1)
    before_lookback = location_window.rangeBetween(
        Window.unboundedPreceding, -1 - lookback_minutes
    )

    def is_session_boundary(adjacent_minute: Column) -> Column:
        gap = F.abs(adjacent_minute.over(vehicle_window) - F.col("minute"))
        return F.col("vid").isNotNull() & F.coalesce(
            gap > lookback_minutes, F.lit(True)
        )

    def sum_over_lookback(col_name: str) -> Column:
        total, zero = F.sum(col_name), F.lit(0)
        return F.coalesce(total.over(before_current_minute), zero) - F.coalesce(
            total.over(before_lookback), zero
        )

    session_flags = alias_columns(
        begins=is_session_boundary(F.lag("minute")),
        ends=is_session_boundary(F.lead("minute")),
    )
    lookback_stats = alias_columns(
        n_vehicles=F.count_if("begins").over(before_current_minute)
        - F.count_if("ends").over(before_lookback),
        avg_speed=F.try_divide(
            sum_over_lookback("speed_sum"), sum_over_lookback("n_reports")
        ),
        waived=sum_over_lookback("blocked") > 0,
    )
    return (
        partitioned.select("*", *session_flags)
        .select("*", *lookback_stats)
        .where(
            F.col("entered_s").isNotNull()
            & (F.col("span") == _span_index("minute", lookback_minutes))
        )
        .selectExpr(
            "vid",
            "entered_s AS time_s",
            *LOCATION_KEYS,
            "n_vehicles",
            "avg_speed",
            "waived",
        )
    )


def _build_presence_events(reports: DataFrame, tariff: Tariff) -> DataFrame:
    """Return one row per segment entry, with ``entered_s`` set, and one per later minute there."""
    same_location = " AND ".join(
        f"earlier.{key} = later.{key}" for key in LOCATION_KEYS
    )
    time_columns = alias_columns(
        minute=window_number(60, "later.time_s"),
        entered_s=f"IF({same_location}, NULL, later.time_s)",
    )
    in_new_minute = F.col("minute") != window_number(60, "earlier.time_s")
    return (
        with_predecessor(reports, _TRACK_ORDER, tariff.pause_seconds)
        .select("*", "later.*", *time_columns)
        .where(F.col("entered_s").isNotNull() | in_new_minute)
        .select(*LOCATION_KEYS, "minute", "vid", "entered_s")
    )


def _aggregate_minute_speeds(reports: DataFrame, tariff: Tariff) -> DataFrame:
    """Aggregate speeds per location and minute.

    A stopped vehicle marks its own segment and those upstream in the waiver range as ``blocked``.
    """
    upstream_range = f"blocked * {tariff.waiver_segments:d}"
    own_segment_measures = {
        col_name: f"IF(seen_from = seg, {col_name}, 0)"
        for col_name in ("n_reports", "speed_sum")
    }
    return (
        reports.groupBy(*LOCATION_KEYS, window_number(60).alias("minute"))
        .agg(
            *alias_columns(
                n_reports="count(*)", speed_sum="sum(spd)", blocked="max(int(spd = 0))"
            )
        )
        .withColumn("seen_from", F.explode(upstream_segments(upstream_range)))
        .select(
            "xway",
            "dir",
            "minute",
            "blocked",
            *alias_columns(**own_segment_measures, seg="seen_from"),
        )
    )


def _partition_by_span(rows: DataFrame, length: int) -> DataFrame:
    """Repartition rows by location and time ``span``.

    The last ``length`` minutes of each span are duplicated into the next to cover its lookback.
    """
    spans = F.sequence(
        _span_index("minute", length), _span_index(f"(minute + {length:d})", length)
    )
    # Each task sorts its rows twice, by vehicle and by minute, so double the partition count.
    num_partitions = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("span", F.explode(spans)).repartition(
        num_partitions, *LOCATION_KEYS, "span"
    )


def _span_index(minute: str, length: int) -> Column:
    return window_number(_LOOKBACKS_PER_SPAN * length, minute)


def run_tolls(
    reports: DataFrame, ledger_path: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Write the tolls as a new table and return it."""
    return write_table(compute_tolls(reports, tariff), ledger_path)


def congestion_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toll ledger for the live feed, with each vehicle's running balance."""
    return run_tolls(read_reports(spark, data_dir), scratch_path(spark, "toll-ledger"))
