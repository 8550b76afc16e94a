"""Approximate distinct vehicle counts using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import all_not_null
from milepost.functions.times import floor_to
from milepost.operators.joins import cross_join_labels
from milepost.operators.windows import aggregate_windows
from milepost.road import HOUR, PERIOD
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import read_reports, write_table

_SPAN_AGGREGATES = {
    "n_reports": "sum(n_reports)",
    "n_vehicles": "hll_sketch_estimate(hll_union_agg(vehicles))",
}
_SKETCH_GROUPS = 256


def summarize_hours(reports: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Compute a report count and a HyperLogLog sketch of vehicle IDs per expressway and hour.

    With 13 precision bits, a sketch takes at most 8 kB and has a relative error of about 1%.
    """
    aggregates = alias_columns(
        n_reports="count(*)", vehicles=F.hll_sketch_agg("vid", precision_bits)
    )
    valid_df = reports.where(all_not_null("time_s", "vid", "xway"))
    return aggregate_windows(valid_df, HOUR, ["xway"], aggregates)


def estimate_span(summaries: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """Count reports and estimate distinct vehicles per expressway over a time range.

    Includes the hourly windows that start in ``[start_s, end_s)``.
    """
    in_range_df = summaries.where(
        f"window_start >= {start_s:d} AND window_start < {end_s:d}"
    )
    return in_range_df.groupBy("xway").agg(*alias_columns(**_SPAN_AGGREGATES))


def estimate_standard_spans(summaries: DataFrame) -> DataFrame:
    """Roll up report counts and distinct vehicle estimates per expressway.

    Results are returned at three grains: hour, ten-hour period and total.
    """
    grains_sql = "stack(3, 'hour', hour, 'period', period, 'total', NULL) AS (grain, window_start)"
    return (
        summaries.withColumnRenamed("window_start", "hour")
        .withColumn("period", floor_to("hour", PERIOD))
        .selectExpr(grains_sql, "xway", "n_reports", "vehicles")
        .groupBy("grain", "window_start", "xway")
        .agg(*alias_columns(**_SPAN_AGGREGATES))
    )


def estimate_overlaps(reports: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the vehicle intersection and union sizes for each pair of expressways.

    Theta sketches support intersection, so the join needs only one row per expressway rather than
    per vehicle. With 14 precision bits, both estimates have an error of about 1% of ``n_either``.
    """
    sketches = (
        reports.where(all_not_null("vid", "xway"))
        # Aggregate in two stages so no single task merges all sketches of a skewed expressway.
        .groupBy("xway", F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(F.theta_sketch_agg("vid", precision_bits).alias("fleet"))
        .groupBy("xway")
        .agg(F.theta_union_agg("fleet", precision_bits).alias("fleet"))
    )
    n_union = F.theta_sketch_estimate(
        F.theta_union("fleet_a", "fleet_b", precision_bits)
    )
    n_intersection = F.theta_sketch_estimate(F.theta_intersection("fleet_a", "fleet_b"))
    return (
        cross_join_labels(
            sketches.toDF("xway_a", "fleet_a"), sketches.toDF("xway_b", "fleet_b")
        )
        .where("xway_a < xway_b")
        .select(
            "xway_a",
            "xway_b",
            *alias_columns(n_shared=F.least(n_intersection, n_union), n_either=n_union),
        )
    )


def approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly summaries of the live feed and estimate vehicle counts from that table alone."""
    summaries = summarize_hours(read_reports(spark, data_dir))
    return estimate_standard_spans(
        write_table(summaries, scratch_path(spark, "hourly-vehicles"))
    )


def approx_shared_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vehicles shared by each pair of expressways in the live feed."""
    return estimate_overlaps(read_reports(spark, data_dir))
