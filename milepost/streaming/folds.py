"""Order-dependent folds over the closed windows of a stream.

A ``StandardStream`` passes each window to its plan once it has closed, with the reports from all
deliveries, so a fold uses the same aggregation tree in streaming as in batch.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans.folds import queue_plan, speeder_streak_plan
from milepost.sources.tables import read_reports
from milepost.streaming.standard import replay_result


def stream_queue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and count how often each vehicle enters a traffic queue per hour."""
    return replay_result(read_reports(spark, data_dir), queue_plan())


def stream_speeder_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and find the longest speeder streak through the centre per ten-hour window."""
    return replay_result(read_reports(spark, data_dir), speeder_streak_plan())
