"""Speeding analysis for a monitored stretch: by road, repeat offender, limit and vehicle class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, records
from milepost.functions.predicates import (
    VALID_DIRECTION,
    all_of,
    faster_than,
    in_segments,
    all_not_null,
)
from milepost.functions.vehicles import normalize_vehicle_class
from milepost.operators.windows import aggregate_windows
from milepost.parameters import CENTRE_SPEED_CHECK, SpeedCheck
from milepost.plans.standard import stretch_predicate
from milepost.sources.tables import read_reports, read_table


def compute_checked_speeds(reports: DataFrame, check: SpeedCheck) -> DataFrame:
    """Compute ``avg_speed`` and ``speeding`` per eastbound vehicle and window on the stretch."""
    stretch_reports = reports.where(
        all_of(stretch_predicate(check), all_not_null("time_s", "vid", "spd"))
    )
    speeds = aggregate_windows(
        stretch_reports,
        check.window_seconds,
        ["vid"],
        alias_columns(avg_speed="avg(spd)"),
    )
    return speeds.withColumn("speeding", F.expr(faster_than(check.speed_limit)))


def list_speeders_by_road(reports: DataFrame, check: SpeedCheck) -> DataFrame:
    """Return vehicle counts and sorted speeder ids per window, expressway and direction.

    A vehicle is evaluated separately on each expressway. Only speeder ids are collected, but each
    list is a single array value; use ``compute_checked_speeds`` to get individual rows if a window
    may have many millions of speeders.
    """
    in_stretch = all_of(
        in_segments(check.start_segment, check.end_segment), VALID_DIRECTION
    )
    speeds = aggregate_windows(
        reports.where(all_of(in_stretch, all_not_null("time_s", "vid", "spd", "xway"))),
        check.window_seconds,
        ["xway", "dir", "vid"],
        alias_columns(avg_speed="avg(spd)"),
    )
    speeder_id = F.when(F.expr(faster_than(check.speed_limit)), F.col("vid"))
    return speeds.groupBy("window_start", "xway", "dir").agg(
        *alias_columns(
            n_vehicles="count(*)",
            n_speeders=F.count(speeder_id),
            vids=F.sort_array(F.collect_list(speeder_id)),
        )
    )


def find_repeat_speeders(speeds: DataFrame, min_windows: int = 2) -> DataFrame:
    """Find vehicles that speed in at least ``min_windows`` windows, with their longest streak.

    ``speeds`` is the output of ``compute_checked_speeds``. A window at or below the limit ends a
    streak; a window with no reports from the vehicle does not.
    """
    vehicle_window = Window.partitionBy("vid").orderBy("window_start")
    return (
        speeds.withColumn("streak", F.count_if(~F.col("speeding")).over(vehicle_window))
        .groupBy("vid", "streak")
        .agg(
            *alias_columns(
                n_seen="count(*)",
                n_speeding="count_if(speeding)",
                first_window="min(IF(speeding, window_start, NULL))",
                last_window="max(IF(speeding, window_start, NULL))",
                top_speed="max(avg_speed)",
            )
        )
        .groupBy("vid")
        .agg(
            *alias_columns(
                n_hours_seen="sum(n_seen)",
                n_hours_speeding="sum(n_speeding)",
                first_window="min(first_window)",
                last_window="max(last_window)",
                max_avg_speed="max(top_speed)",
                longest_streak="max(n_speeding)",
            )
        )
        .where(F.col("n_hours_speeding") >= min_windows)
    )


def sweep_speed_limits(
    speeds: DataFrame, limits: Sequence[int] = range(40, 101, 5)
) -> DataFrame:
    """Count the rows, vehicles and windows from ``compute_checked_speeds`` that exceed each limit.

    A vehicle or window counts if and only if its maximum speed exceeds the limit, so one
    aggregation by vehicle, by window and by integer speed band covers all limits without a
    distinct count for each.
    """
    # Limits are integers, so all speeds in a band (n - 1, n] exceed the same limits.
    max_speeds = (
        speeds.withColumn("band", F.ceil("avg_speed"))
        .groupingSets(
            [["vid"], ["window_start"], ["band"]], "vid", "window_start", "band"
        )
        .agg(
            *alias_columns(
                avg_speed="max(avg_speed)", n="IF(grouping(band) = 0, count(*), 0)"
            )
        )
    )
    counts_by_limit = records(
        {
            "speed_limit": f"bigint({limit:d})",
            "n_speeding": f"coalesce(sum(IF({faster_than(limit)}, n, 0)), 0)",
            "n_speeders": f"count(IF({faster_than(limit)}, vid, NULL))",
            "n_windows": f"count(IF({faster_than(limit)}, window_start, NULL))",
        }
        for limit in limits
    )
    return (
        max_speeds.agg(*alias_columns(n_checked="sum(n)", outcomes=counts_by_limit))
        .select("n_checked", F.inline("outcomes"))
        .withColumn("speeding_share", F.try_divide("n_speeding", "n_checked"))
        .drop("n_checked")
    )


def summarize_by_vehicle_class(speeds: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate ``compute_checked_speeds`` output by registered class, defaulting to 'unknown'.

    The registry grows with the fleet, so it is joined to per-vehicle aggregates and not broadcast.
    """
    vehicle_stats = speeds.groupBy("vid").agg(
        *alias_columns(
            n_windows="count(*)",
            n_speeding="count_if(speeding)",
            speed_sum="sum(avg_speed)",
        )
    )
    return (
        vehicle_stats.join(vehicles, "vid", "left")
        .groupBy(
            F.coalesce(normalize_vehicle_class(), F.lit("unknown")).alias(
                "vehicle_class"
            )
        )
        .agg(
            *alias_columns(
                n_vehicles="count(*)",
                n_vehicle_hours="sum(n_windows)",
                n_speeding="sum(n_speeding)",
                n_speeders="count_if(n_speeding > 0)",
                avg_speed="sum(speed_sum) / sum(n_windows)",
            )
        )
    )


def speeders_by_expressway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly lists of city centre speeders per expressway and direction."""
    return list_speeders_by_road(read_reports(spark, data_dir), CENTRE_SPEED_CHECK)


def repeat_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that sped in the city centre in at least two hourly windows."""
    return find_repeat_speeders(
        compute_checked_speeds(read_reports(spark, data_dir), CENTRE_SPEED_CHECK)
    )


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city centre speeding counts for hypothetical limits from 40 to 100 mph."""
    return sweep_speed_limits(
        compute_checked_speeds(read_reports(spark, data_dir), CENTRE_SPEED_CHECK)
    )


def speeding_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city centre speeding statistics by vehicle class."""
    speeds = compute_checked_speeds(read_reports(spark, data_dir), CENTRE_SPEED_CHECK)
    return summarize_by_vehicle_class(speeds, read_table(spark, data_dir, "vehicles"))
