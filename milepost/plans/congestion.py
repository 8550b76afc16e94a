"""Congestion analysis: incident impact, unusually slow hours, jams and congestion waves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, as_decimal
from milepost.functions.predicates import (
    ON_RAMP,
    VALID_DIRECTION,
    VALID_SEGMENT,
    VALID_SPEED,
    all_of,
    all_not_null,
)
from milepost.functions.roads import UPSTREAM_STEP
from milepost.operators.joins import join_ranges
from milepost.operators.regions import label_regions
from milepost.parameters import require_positive
from milepost.plans.speed_map import aggregate_cell_speeds
from milepost.road import DAY, HOUR, LOCATION_KEYS
from milepost.sources.tables import read_reports, read_table

# Length of the time slots used to track jams.
SLOT_SECONDS = 300
_JAM_KEYS = ("xway", "dir", "start_s", "first_seg")


def compare_incident_traffic(
    reports: DataFrame,
    incidents: DataFrame,
    reach_segments: int = 2,
    lead_seconds: int = 1_800,
) -> DataFrame:
    """Compare nearby traffic during each logged incident with the period just before it.

    Incidents with a missing location or no duration are dropped; those without traffic are kept.
    """
    require_positive(reach_segments=reach_segments, lead_seconds=lead_seconds)
    valid_incidents = incidents.where(
        all_of(all_not_null(*LOCATION_KEYS), "end_s > start_s")
    )
    incident_ranges = (
        valid_incidents.selectExpr(
            "*", f"explode(sequence(-{reach_segments}, {reach_segments})) AS away"
        )
        .withColumn("seg", F.try_add("seg", "away"))
        .select(
            "*",
            *alias_columns(
                low=f"try_subtract(start_s, {lead_seconds})", high="end_s - 1"
            ),
        )
    )
    traffic = reports.where(VALID_SPEED).select(*LOCATION_KEYS, "time_s", "vid", "spd")
    incident_metrics = (
        join_ranges(traffic, incident_ranges, LOCATION_KEYS, "time_s", step=HOUR)
        .selectExpr("*", "time_s >= start_s AS during")
        .groupBy("incident_id", "during", F.expr("IF(during, vid, NULL) AS vid"))
        .agg(*alias_columns(n="count(*)", speed_sum="sum(spd)"))
        .groupBy("incident_id")
        .agg(
            *alias_columns(
                n_before="sum(IF(during, 0, n))",
                n_during="sum(IF(during, n, 0))",
                speed_before="try_divide(sum(IF(during, 0, speed_sum)), sum(IF(during, 0, n)))",
                speed_during="try_divide(sum(IF(during, speed_sum, 0)), sum(IF(during, n, 0)))",
                n_vehicles="count(vid)",
            )
        )
    )
    return (
        valid_incidents.select("incident_id")
        .join(incident_metrics, "incident_id", "left")
        .fillna(0, ["n_before", "n_during", "n_vehicles"])
    )


def find_unusual_hours(reports: DataFrame) -> DataFrame:
    """Find hours when a location's mean speed was under half that of the same hour on other days."""
    same_hour = Window.partitionBy(*LOCATION_KEYS, F.pmod("window_start", F.lit(DAY)))
    return (
        aggregate_cell_speeds(reports, HOUR)
        .withColumns(
            {
                "n_usual": F.sum("n_reports").over(same_hour) - F.col("n_reports"),
                "usual_sum": F.sum("speed_sum").over(same_hour) - F.col("speed_sum"),
            }
        )
        # Cross-multiply in decimals so that rounding cannot make exactly half compare as less.
        .where(
            f"{as_decimal('2 * speed_sum')} * n_usual < {as_decimal('usual_sum')} * n_reports"
        )
        .selectExpr(
            "window_start",
            *LOCATION_KEYS,
            "avg_speed",
            "n_reports",
            "usual_sum / n_usual AS usual_speed",
            "n_usual",
        )
    )


def find_jam_cells(reports: DataFrame, speed_threshold: int = 30) -> DataFrame:
    """Return the slow cells (location and five-minute slot), each labelled with its jam.

    Slow cells on the same expressway and direction form one jam if adjacent in space and time,
    including diagonally. A jam is identified by its ``start_s`` and the ``first_seg`` of that slot.
    """
    slow_cells = (
        aggregate_cell_speeds(reports, SLOT_SECONDS)
        .where(f"speed_sum < {speed_threshold:d} * n_reports")
        .selectExpr(
            "xway",
            "dir",
            f"window_start div {SLOT_SECONDS} AS x",
            "seg AS y",
            "n_reports",
        )
        .where(all_not_null("x"))
    )
    return label_regions(slow_cells, ["xway", "dir"]).selectExpr(
        "xway",
        "dir",
        f"root_x * {SLOT_SECONDS} AS start_s",
        "root_y AS first_seg",
        f"x * {SLOT_SECONDS} AS window_start",
        "y AS seg",
        "n_reports",
    )


def summarize_jams(cells: DataFrame) -> DataFrame:
    """Return the duration, extent and size of each jam from ``find_jam_cells``."""
    return cells.groupBy(*_JAM_KEYS).agg(
        *alias_columns(
            end_s=f"try_add(max(window_start), {SLOT_SECONDS})",
            min_seg="min(seg)",
            max_seg="max(seg)",
            n_cells="count(*)",
            n_reports="sum(n_reports)",
        )
    )


def track_congestion_waves(
    cells: DataFrame, reports: DataFrame, memory_slots: int = 3
) -> DataFrame:
    """Return the jam tail's predicted and actual arrival times per jam, slot and upstream ramp.

    A rolling linear regression fits the tail position over the last ``memory_slots`` slots,
    including the current one; ``wave_mph`` is its slope and ``fit`` its R squared. The ``outlook``
    is 'growing', 'steady' or 'receding', or 'new' or 'off the road' when no fit is possible. A
    growing jam has a ``predicted_s``, computed without lookahead. ``actual_s`` is the first later
    slot in which the tail had reached the ramp, or null.

    Ramps are the segments in which ``reports`` show vehicles entering or leaving. A slot with no
    upstream ramp has a single row with a null ramp, so every jam appears.
    """
    require_positive(memory_slots=memory_slots)
    ramps = (
        reports.where(all_of(ON_RAMP, VALID_DIRECTION, VALID_SEGMENT))
        .groupBy("xway", "dir")
        .agg(*alias_columns(ramps=f"collect_set(seg * {UPSTREAM_STEP})"))
    )
    latest_first = Window.partitionBy(*_JAM_KEYS, "ramp").orderBy(F.desc("slot_s"))
    ramp_or_null = (
        "explode_outer(IF(array_max(ramps) > tail, ramps, ramps || array(NULL)))"
    )
    travel_seconds = f"bigint(round((ramp - tail) * {HOUR} / wave_mph))"
    return (
        _fit_tail_trends(cells, memory_slots)
        .join(ramps, ["xway", "dir"], "left")
        .withColumn("ramp", F.expr(ramp_or_null))
        .withColumn(
            "actual_s", F.expr("min(IF(tail >= ramp, slot_s, NULL))").over(latest_first)
        )
        .where("ramp > tail OR ramp IS NULL")
        .selectExpr(
            *_JAM_KEYS,
            "slot_s",
            f"tail * {UPSTREAM_STEP} AS tail_seg",
            "outlook",
            "wave_mph",
            "fit",
            f"ramp * {UPSTREAM_STEP} AS ramp_seg",
            f"IF(outlook = 'growing', try_add(slot_s, {travel_seconds}), NULL) AS predicted_s",
            "actual_s",
        )
    )


def _fit_tail_trends(cells: DataFrame, memory_slots: int) -> DataFrame:
    rolling_window = (
        Window.partitionBy(*_JAM_KEYS)
        .orderBy("slot_s")
        .rowsBetween(1 - memory_slots, 0)
    )
    is_valid_location = all_of(VALID_DIRECTION, VALID_SEGMENT)
    outlook = """CASE WHEN tail IS NULL THEN 'off the road' WHEN wave_mph IS NULL THEN 'new'
                      WHEN wave_mph > 0 THEN 'growing' WHEN wave_mph < 0 THEN 'receding'
                      ELSE 'steady' END"""
    return (
        cells.groupBy(*_JAM_KEYS, F.col("window_start").alias("slot_s"))
        .agg(
            *alias_columns(
                tail=f"max(IF({is_valid_location}, seg * {UPSTREAM_STEP}, NULL))"
            )
        )
        .selectExpr("*", f"(slot_s - start_s) / {HOUR} AS hours")
        .withColumn(
            "wave_mph", F.round(F.regr_slope("tail", "hours").over(rolling_window), 6)
        )
        .withColumn("fit", F.regr_r2("tail", "hours").over(rolling_window))
        .withColumn("outlook", F.expr(outlook))
    )


def incident_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speeds within two miles of each logged incident with the preceding half hour."""
    incidents = read_table(spark, data_dir, "incident_log")
    return compare_incident_traffic(read_reports(spark, data_dir), incidents)


def unusual_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment-hours of the live feed that were far slower than on other days."""
    return find_unusual_hours(read_reports(spark, data_dir))


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every jam (traffic below 30 mph) in the live feed."""
    return summarize_jams(find_jam_cells(read_reports(spark, data_dir)))


def congestion_wave_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ramp arrival times for each jam's tail in the live feed."""
    reports = read_reports(spark, data_dir)
    return track_congestion_waves(find_jam_cells(reports), reports)
