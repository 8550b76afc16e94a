"""Imputation of missing or invalid report speeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    ON_RAMP,
    VALID_POSITION,
    VALID_SPEED,
    all_not_null,
)
from milepost.functions.times import window_start
from milepost.road import FEET_PER_MILE, HOUR, REPORT_INTERVAL, MAX_SPEED
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_reports

_TRAFFIC_WINDOW_SECONDS = 900
# Sentinel for a missing direction, segment or position, since null join keys would not match.
_UNKNOWN = -1
_TRACK_KEYS = ["vid", "xway", "side"]
_LOCATION_KEYS = ["xway", "side", "mile", "on_ramp"]
_GAP_KEYS = [*_TRACK_KEYS, "mile", "on_ramp", "window_start", "time_s", "feet"]


def estimate_speeds(reports: DataFrame, hide: Column | None = None) -> DataFrame:
    """Return an ``estimate`` for each report whose speed is missing or invalid.

    The preferred estimate uses the distance to the vehicle's next report. The fallback averages its
    speeds in the minute before and after with the local traffic speed. Valid speeds for which
    ``hide`` is true are ``held_out``: they are estimated too, and never used as inputs.
    """
    has_valid_speed = F.expr(f"({VALID_SPEED}) IS TRUE")
    held_out = has_valid_speed & (F.lit(False) if hide is None else hide)
    prepared_reports = reports.where(all_not_null("time_s", "vid", "xway")).select(
        "*",
        *alias_columns(
            held_out=held_out,
            known=F.when(has_valid_speed & ~held_out, F.col("spd")),
            side=f"coalesce(dir, {_UNKNOWN})",
            mile=f"coalesce(seg, {_UNKNOWN})",
            feet=f"IF({VALID_POSITION}, pos, {_UNKNOWN})",
            on_ramp=f"({ON_RAMP}) IS TRUE",
        ),
        window_start(_TRAFFIC_WINDOW_SECONDS),
    )
    gaps = prepared_reports.where("known IS NULL")
    estimate_sql = f"""coalesce(travelled, (near_sum + traffic_speed) / (n_near + 1),
                            try_divide(near_sum, n_near), {MAX_SPEED / 2}D)"""
    estimates = (
        _compute_track_features(gaps.select(_GAP_KEYS).distinct(), prepared_reports)
        .join(
            _compute_traffic_speeds(prepared_reports),
            [*_LOCATION_KEYS, "window_start"],
            "left",
        )
        .selectExpr(*_GAP_KEYS, f"{estimate_sql} AS estimate")
    )
    # Materialize the estimates so AQE can split join partitions skewed by duplicate reports.
    return gaps.join(materialize(estimates), _GAP_KEYS).select(
        "time_s", "vid", "xway", "pos", "spd", "held_out", "estimate"
    )


def _compute_track_features(gaps: DataFrame, prepared_reports: DataFrame) -> DataFrame:
    """Compute features from the same vehicle's reports up to two intervals either side of each gap.

    Timestamps at which the id has several positions, or one too far from the gap to be reachable,
    are attributed to another device and ignored.
    """
    observations = (
        prepared_reports.groupBy(*_TRACK_KEYS, F.col("time_s").alias("seen_s"))
        .agg(
            *alias_columns(
                speed="avg(known)", seen_feet="min(feet)", furthest="max(feet)"
            )
        )
        .where("seen_feet = furthest")
    )
    offsets = (
        f"sequence({-2 * REPORT_INTERVAL}, {2 * REPORT_INTERVAL}, {REPORT_INTERVAL})"
    )
    distance_ft = f"abs(nullif(seen_feet, {_UNKNOWN}) - nullif(feet, {_UNKNOWN}))"
    neighbour_speed = f"IF(mph > {MAX_SPEED}, NULL, speed)"
    return (
        gaps.selectExpr("*", f"explode({offsets}) AS offset")
        .selectExpr("*", "try_add(time_s, offset) AS seen_s")
        .join(observations, [*_TRACK_KEYS, "seen_s"], "left")
        .selectExpr(
            "*",
            f"{distance_ft} / greatest(abs(offset), 1) * {HOUR} / {FEET_PER_MILE} AS mph",
        )
        .groupBy(_GAP_KEYS)
        .agg(
            *alias_columns(
                travelled=f"min(IF(offset = {REPORT_INTERVAL} AND mph <= {MAX_SPEED}, mph, NULL))",
                near_sum=f"coalesce(sum({neighbour_speed}), 0)",
                n_near=f"count({neighbour_speed})",
            )
        )
    )


def _compute_traffic_speeds(prepared_reports: DataFrame) -> DataFrame:
    """Average speeds per location and window, counting the location's mean as one extra report."""
    location_window = Window.partitionBy(_LOCATION_KEYS)
    location_mean = F.try_divide(
        F.sum("speed_sum").over(location_window), F.sum("n").over(location_window)
    )
    smoothed_speed = (F.col("speed_sum") + location_mean) / (F.col("n") + 1)
    return (
        prepared_reports.groupBy(*_LOCATION_KEYS, "window_start")
        .agg(*alias_columns(speed_sum="coalesce(sum(known), 0)", n="count(known)"))
        .select(*_LOCATION_KEYS, "window_start", smoothed_speed.alias("traffic_speed"))
    )


def impute_missing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds in the live feed, holding out every 97th second for evaluation."""
    return estimate_speeds(
        read_reports(spark, data_dir), hide=F.col("time_s") % 97 == 0
    )
