"""Write the standard CSV results from typed reports, such as the live feed or a ``ReportStore``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.plans.standard import (
    ResultPlan,
    exit_count_plan,
    fastest_vehicle_plan,
    speeder_list_plan,
    vehicle_speed_plan,
)
from milepost.sources.files import SharedPath
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.tables import read_reports


def publish_results(
    reports: DataFrame, plans: Sequence[ResultPlan], output_dir: str
) -> list[DataFrame]:
    """Write each result as CSV to a new directory named after its plan, then read it back.

    Results of the same job share one set of aggregates.
    """
    spark = reports.sparkSession
    paths = [SharedPath(spark, output_dir) / plan.name for plan in plans]
    for path in paths:
        path.refuse_existing()
    aggregates = {
        job: materialize(job.tallies(reports))
        for job in {plan.windows for plan in plans}
    }
    published = []
    for plan, path in zip(plans, paths, strict=True):
        result = plan.finish(aggregates[plan.windows]).select(*plan.layout.columns)
        plan.layout.publish(result, str(path))
        published.append(spark.read.csv(str(path), schema=result.schema))
    return published


def _publish_feed_results(
    spark: SparkSession, data_dir: str, *plans: ResultPlan
) -> list[DataFrame]:
    return publish_results(
        read_reports(spark, data_dir), plans, scratch_path(spark, "results")
    )


def exit_count_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live feed's hourly exit counts to CSV files in parallel and return them."""
    return _publish_feed_results(spark, data_dir, exit_count_plan())[0]


def speeder_list_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live feed's speeder lists to a single CSV file and return them."""
    return _publish_feed_results(spark, data_dir, speeder_list_plan())[0]


def segment_speed_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both segment CSVs for the live feed and return their union, labelled by ``output``."""
    speeds, fastest = _publish_feed_results(
        spark, data_dir, vehicle_speed_plan(), fastest_vehicle_plan()
    )
    return speeds.selectExpr("'speeds' AS output", "*").union(
        fastest.selectExpr("'fastest'", "*")
    )
