"""Individual steps of the standard jobs, run on the live feed to debug unexpected results.

The steps use the same predicates and operators as the jobs themselves.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.predicates import in_direction, in_lane, in_segment, in_segments
from milepost.functions.times import event_time
from milepost.operators.speeds import (
    compute_mean_speeds,
    get_fastest_vehicles,
    whole_mean_speeds,
)
from milepost.parameters import CENTRE_SPEED_CHECK
from milepost.plans.standard import (
    SEGMENT_JOB,
    SPEEDER_JOB,
    exit_count_plan,
    speeder_list_plan,
    filter_speeders,
    vehicle_speed_plan,
)
from milepost.road import CENTRE_SEGMENT, EASTBOUND, EXIT_LANE, PERIOD
from milepost.sources.tables import read_reports

_AVERAGE_COLUMNS = (
    "window_start",
    "first_time",
    "vid",
    "xway",
    "avg_speed",
    "seg",
    "n_reports",
)


def speeder_job_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeder job's required fields, dropping reports where any of them is null."""
    return (
        read_reports(spark, data_dir)
        .where(SPEEDER_JOB.readable)
        .select(*SPEEDER_JOB.fields)
    )


def timestamped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with an event-time timestamp column."""
    return read_reports(spark, data_dir).select(event_time(), "*")


def exit_lane_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from exit ramps."""
    return read_reports(spark, data_dir).where(in_lane(EXIT_LANE))


def city_centre_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from the monitored stretch around the city centre."""
    in_stretch = in_segments(
        CENTRE_SPEED_CHECK.start_segment, CENTRE_SPEED_CHECK.end_segment
    )
    return read_reports(spark, data_dir).where(in_stretch)


def eastbound_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from eastbound vehicles."""
    return read_reports(spark, data_dir).where(in_direction(EASTBOUND))


def central_segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from the central segment."""
    return read_reports(spark, data_dir).where(in_segment(CENTRE_SEGMENT))


def exit_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit report count and first report time per expressway and hour."""
    return exit_count_plan().run(read_reports(spark, data_dir))


def first_checked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checked vehicle's first report per hour, which determines speeder list order."""
    averages = compute_mean_speeds(SPEEDER_JOB.tallies(read_reports(spark, data_dir)))
    return averages.select("window_start", "vid", "first_time", "xway", "seg")


def speeding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly average speeds above the limit, one row per speeder list entry."""
    aggregates = SPEEDER_JOB.tallies(read_reports(spark, data_dir))
    return filter_speeders(aggregates, CENTRE_SPEED_CHECK).select(*_AVERAGE_COLUMNS)


def speeder_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeders aggregated into one row per hour."""
    return speeder_list_plan().run(read_reports(spark, data_dir))


def speeder_list_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's speeder ids as the string written to CSV."""
    return speeder_lists(spark, data_dir).select("window_start", "vids")


def segment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's integer hourly average in the central segment, with detail columns."""
    return whole_mean_speeds(SEGMENT_JOB.tallies(read_reports(spark, data_dir))).select(
        *_AVERAGE_COLUMNS
    )


def segment_average_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV columns of ``segment_averages``, without deduplicating across hours."""
    return segment_averages(spark, data_dir).select(
        *vehicle_speed_plan().layout.columns
    )


def segment_top_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of ``segment_averages`` per ten-hour period, with the candidate count."""
    return get_fastest_vehicles(segment_averages(spark, data_dir), PERIOD)
