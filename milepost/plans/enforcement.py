"""Network-wide speed enforcement: monitored zones, posted limits and average-speed sections."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    VALID_POSITION,
    all_of,
    in_direction,
    all_not_null,
)
from milepost.operators.joins import join_ranges
from milepost.operators.ordered import Ordering, pair_consecutive_rows
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_integers
from milepost.road import EASTBOUND, FEET_PER_MILE, HOUR
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import read_reports, read_table, write_table

logger = logging.getLogger(__name__)

_MAX_BIGINT = 2**63 - 1
_ZONE_ERROR_SQL = f"""
    CASE WHEN NOT ({all_not_null("start_segment", "end_segment", "window_seconds", "speed_limit")})
         THEN 'missing_parameter'
         WHEN window_seconds <= 0 THEN 'window_not_positive'
         WHEN start_segment > end_segment THEN 'reversed_range' END"""


def unusable_zones(zones: DataFrame) -> DataFrame:
    """Return the zones that fail validation, with the reason in ``fault``."""
    return zones.selectExpr("*", f"{_ZONE_ERROR_SQL} AS fault").where(
        all_not_null("fault")
    )


def find_zone_speeders(
    reports: DataFrame, zones: DataFrame, invalid_zones_path: str | None = None
) -> DataFrame:
    """Find eastbound speeders per zone, using its segment range, window length and speed limit.

    All zones are evaluated in a single pass over the reports; overlapping zones are independent.
    Invalid zones are skipped, and written to a table at ``invalid_zones_path`` if it is given.
    """
    if invalid_zones_path:
        write_table(unusable_zones(zones), invalid_zones_path)
        logger.info("zones that cannot be checked are listed at %s", invalid_zones_path)
    zone_ranges = zones.where(f"{_ZONE_ERROR_SQL} IS NULL").withColumnsRenamed(
        {"start_segment": "low", "end_segment": "high"}
    )
    required_cols = ("time_s", "vid", "spd", "xway", "seg")
    eastbound = reports.where(
        all_of(in_direction(EASTBOUND), all_not_null(*required_cols))
    ).select(*required_cols)
    group_keys = ("zone_id", "window_start", "vid", "speed_limit")
    return (
        join_ranges(eastbound, zone_ranges, (), "seg", step=4)
        .selectExpr(
            "*", "try_subtract(time_s, pmod(time_s, window_seconds)) AS window_start"
        )
        # min() over a struct requires a sort, so pre-aggregate to reduce the rows to be sorted.
        .groupBy(*group_keys, "xway")
        .agg(
            *alias_columns(
                since="min(time_s)", speed_sum="sum(double(spd))", n="count(*)"
            )
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                first_time="min(since)",
                xway="min(struct(since, xway)).xway",
                avg_speed="sum(speed_sum) / sum(n)",
                n_reports="sum(n)",
            )
        )
        .where("avg_speed > speed_limit")
        .drop("speed_limit")
    )


def with_posted_limit(reports: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the ``speed_limit`` in effect at each report's location and time, and the ``excess``.

    A limit is valid until the next one for the same segment; timestamp ties resolve to the lowest
    limit. Reports with no matching limit are dropped. ``reports`` may be a streaming DataFrame.
    """
    segment_window = Window.partitionBy("xway", "seg").orderBy("low")
    limit_intervals = (
        limits.where(all_not_null("from_s", "speed_limit"))
        .groupBy("xway", "seg", *alias_columns(low="from_s"))
        .agg(*alias_columns(speed_limit="min(speed_limit)"))
        .withColumn(
            "high",
            F.coalesce(F.lead("low").over(segment_window) - 1, F.lit(_MAX_BIGINT)),
        )
    )
    return join_ranges(
        reports, limit_intervals, ["xway", "seg"], "time_s", step=3 * HOUR
    ).selectExpr(
        *reports.columns, "speed_limit", "try_subtract(spd, speed_limit) AS excess"
    )


def find_posted_limit_violations(
    reports: DataFrame, limits: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Find the vehicles that exceed the posted limits on average, per window."""
    required_cols = ("time_s", "vid", "spd", "xway", "seg")
    reports_with_limits = with_posted_limit(
        reports.select(*required_cols).where(all_not_null(*required_cols)), limits
    )
    agg_exprs = {
        "avg_excess": "avg(excess)",
        "n_reports": "count(*)",
        "n_over": "count_if(excess > 0)",
        "max_excess": "max(excess)",
    }
    return (
        aggregate_windows(
            reports_with_limits, window_seconds, ["vid"], alias_columns(**agg_exprs)
        )
        .where("avg_excess > 0")
        .select("window_start", "vid", *agg_exprs)
    )


def compute_section_speeds(
    reports: DataFrame,
    from_seg: int,
    to_seg: int,
    speed_limit: int,
    within_seconds: int = HOUR,
) -> DataFrame:
    """Compute eastbound speeds from the distance and time between two checkpoints, not ``spd``.

    Each row pairs a vehicle's last report at the first checkpoint with its next one at the second.
    """
    require_integers(from_seg=from_seg, to_seg=to_seg, speed_limit=speed_limit)
    at_checkpoint = all_of(
        in_direction(EASTBOUND),
        f"seg IN ({from_seg}, {to_seg})",
        all_not_null("time_s", "vid", "xway"),
        VALID_POSITION,
    )
    order = Ordering(("vid", "xway"), "time_s", ("seg", "pos"))
    return (
        pair_consecutive_rows(reports.where(at_checkpoint), order, within_seconds)
        .where(
            f"earlier.seg = {from_seg} AND later.seg = {to_seg} AND later.pos > earlier.pos"
        )
        .where("later.time_s > earlier.time_s")
        .selectExpr(
            "vid",
            "xway",
            "earlier.time_s AS start_s",
            "later.time_s AS end_s",
            "later.pos - earlier.pos AS distance_ft",
        )
        .selectExpr(
            "*",
            f"distance_ft / (end_s - start_s) * {HOUR} / {FEET_PER_MILE} AS measured_speed",
            f"distance_ft * {HOUR} > (end_s - start_s) * {speed_limit * FEET_PER_MILE} AS speeding",
        )
    )


def zone_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's speeders in every monitored zone."""
    zones = read_table(spark, data_dir, "speed_zones")
    return find_zone_speeders(
        read_reports(spark, data_dir), zones, scratch_path(spark, "unusable-zones")
    )


def posted_limit_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly posted-limit violations across the whole network."""
    limits = read_table(spark, data_dir, "posted_limits")
    return find_posted_limit_violations(read_reports(spark, data_dir), limits)


def section_speed_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check average speeds through the city centre (segments 45 to 55) against a 60 mph limit."""
    return compute_section_speeds(
        read_reports(spark, data_dir), from_seg=45, to_seg=55, speed_limit=60
    )
