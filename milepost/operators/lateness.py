"""Detection of late-arriving reports, based on their delivery batch numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup
from milepost.operators.tallies import LAST_TIME, AggregateSpec

LATEST_TIME_AGG = AggregateSpec(last_time=LAST_TIME)


def mark_late(df: DataFrame, batch_times: DataFrame, window_seconds: int) -> DataFrame:
    """Add the ``watermark`` of each row's ``batch_no`` and an ``is_late`` flag.

    ``batch_times`` holds the ``LATEST_TIME_AGG`` of each batch. A batch's watermark is the maximum
    event time of all earlier batches. A row is late if the watermark is at or past its window end.
    """
    # This unpartitioned window sorts only one row per batch, regardless of the number of reports.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = batch_times.select(
        "batch_no", F.max("last_time").over(prior_batches).alias("watermark")
    )
    return join_lookup(df, watermarks, ["batch_no"]).selectExpr(
        "*",
        f"(watermark >= try_add(window_start, {window_seconds:d})) IS TRUE AS is_late",
    )
