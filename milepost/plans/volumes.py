"""Traffic volume metrics: reports, vehicles and miles per expressway and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    ON_EXIT_RAMP,
    VALID_POSITION,
    all_of,
    in_direction,
    all_not_null,
)
from milepost.functions.times import floor_to
from milepost.operators.windows import aggregate_windows
from milepost.road import EASTBOUND, FEET_PER_MILE, HOUR, PERIOD
from milepost.sources.tables import read_reports


def roll_up_traffic(reports: DataFrame) -> DataFrame:
    """Roll up report counts and mean speeds by lane, expressway, hour, ten-hour period and total.

    ``grain`` identifies each row's aggregation level; finer-grained columns are null. Means are
    weighted by report. The finest level is pre-aggregated so the rollup expands only those rows
    into the other four levels.
    """
    lane_stats = aggregate_windows(
        reports.where(all_not_null("time_s", "xway", "lane")),
        HOUR,
        ["xway", "lane"],
        alias_columns(
            first_time="min(time_s)",
            n_reports="count(*)",
            n_speeds="count(spd)",
            speed_sum="sum(CAST(spd AS DOUBLE))",
        ),
    )
    rollup_cols = ["period_start", "window_start", "xway", "lane"]
    return (
        lane_stats.withColumn("period_start", floor_to("window_start", PERIOD))
        .rollup(*rollup_cols)
        .agg(
            *alias_columns(
                grain="array('lane', 'xway', 'hour', 'period', 'total')[bit_count(grouping_id())]",
                first_time="min(first_time)",
                n_reports="sum(n_reports)",
                avg_speed="try_divide(sum(speed_sum), sum(n_speeds))",
            )
        )
        .select("grain", *rollup_cols, "first_time", "n_reports", "avg_speed")
    )


def count_vehicles(reports: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute exact report and distinct vehicle counts per expressway and window.

    Returns both overall counts and exit ramp counts.
    """
    per_vehicle = aggregate_windows(
        reports.where(all_not_null("time_s", "xway")),
        window_seconds,
        ["xway", "vid"],
        alias_columns(n="count(*)", n_exits=f"count_if({ON_EXIT_RAMP})"),
    )
    return per_vehicle.groupBy("window_start", "xway").agg(
        *alias_columns(
            n_reports="sum(n)",
            n_vehicles="count(vid)",
            n_exit_reports="sum(n_exits)",
            n_exit_vehicles="count(IF(n_exits > 0, vid, NULL))",
        )
    )


def measure_distances(
    reports: DataFrame, direction: int, window_seconds: int = HOUR
) -> DataFrame:
    """Aggregate miles travelled in one direction per expressway and window.

    A vehicle's distance is its maximum minus its minimum position in the window, so a single
    report gives 0.
    """
    is_valid = all_of(
        in_direction(direction), all_not_null("time_s", "vid", "xway"), VALID_POSITION
    )
    vehicle_distances = aggregate_windows(
        reports.where(is_valid),
        window_seconds,
        ["xway", "vid"],
        alias_columns(feet="max(pos) - min(pos)"),
    )
    return vehicle_distances.groupBy("window_start", "xway").agg(
        *alias_columns(
            n_vehicles="count(*)",
            total_miles=F.sum("feet") / FEET_PER_MILE,
            avg_miles=F.avg("feet") / FEET_PER_MILE,
            max_miles=F.max("feet") / FEET_PER_MILE,
        )
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the live feed from lane level to a grand total."""
    return roll_up_traffic(read_reports(spark, data_dir))


def hourly_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles and reports per expressway and hour in the live feed."""
    return count_vehicles(read_reports(spark, data_dir))


def eastbound_average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the distance travelled by eastbound vehicles per expressway and hour."""
    return measure_distances(read_reports(spark, data_dir), EASTBOUND)
