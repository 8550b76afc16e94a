"""Write a standard result to a Parquet table with a single chained streaming query.

This is the cheapest way to keep a result up to date. It relies on Spark's watermark, which may
count a late report for one extra micro-batch during a backlog, and it never emits the last window.
``StandardStream`` is exact in both respects, and also writes CSV.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from milepost.plans.standard import (
    ResultPlan,
    exit_count_plan,
    fastest_vehicle_plan,
    speeder_list_plan,
    vehicle_speed_plan,
)
from milepost.sources.scratch import scratch_path
from milepost.streaming.feeds import live_feed
from milepost.streaming.job import StreamJob


class ResultTableStream(StreamJob):
    """Appends each result row once the watermark, delayed by ``delay_seconds``, passes it."""

    def __init__(
        self, stream: DataFrame, folder: str, plan: ResultPlan, delay_seconds: int = 0
    ) -> None:
        super().__init__(
            stream, folder, result=plan.description, delay_seconds=delay_seconds
        )
        self._name = plan.name
        self._rows = plan.run(stream, delay_seconds)

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the single writer, whose query has one stateful operator per aggregation."""
        return {self._name: self._append_to(self._name, self._rows)}

    def result(self) -> DataFrame:
        """Return the rows of all closed windows."""
        return self._appended(self._name, self._rows.schema)


def _run_closed_windows(
    spark: SparkSession, data_dir: str, plan: ResultPlan
) -> DataFrame:
    job = ResultTableStream(
        live_feed(spark, data_dir), scratch_path(spark, "closed"), plan
    )
    return job.catch_up().result()


def closed_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit counts for the hourly windows closed by the live feed's latest exit report."""
    return _run_closed_windows(spark, data_dir, exit_count_plan())


def closed_vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's average speed in the central segment per closed hour of the feed."""
    return _run_closed_windows(spark, data_dir, vehicle_speed_plan())


def closed_speeder_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city centre's speeder lists for the live feed's closed hourly windows."""
    return _run_closed_windows(spark, data_dir, speeder_list_plan())


def closed_fastest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the central segment's fastest vehicle per closed ten-hour period of the live feed."""
    return _run_closed_windows(spark, data_dir, fastest_vehicle_plan())
