"""Day and hour partition keys for stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.road import DAY, HOUR

_MAX_STORAGE_TIME = 50_000 * DAY


def storage_day(time_expr: str) -> Column:
    """Return the day partition for a time expression.

    Negative times map to day -1 and far-future times are clamped to a maximum day, so faulty
    clocks cannot create unbounded partitions. The result is non-decreasing in time.
    """
    return _storage_partition(time_expr, DAY)


def storage_hour(time_expr: str) -> Column:
    """Return the hour partition for a time expression, clamped as in ``storage_day``."""
    return _storage_partition(time_expr, HOUR)


def collect_storage_days(df: DataFrame) -> set[int]:
    """Collect the distinct day partitions of ``time_s``."""
    return {day for (day,) in df.select(storage_day("time_s")).distinct().collect()}


def collect_storage_hours(
    df: DataFrame,
    start_col: str = "time_s",
    end_col: str = "time_s",
    before: int = 0,
    after: int = 0,
) -> set[int]:
    """Collect the hour partitions covering each row's ``[start_col - before, end_col + after]``.

    Offsets are in seconds. Only distinct hours are collected, and ``storage_hour`` bounds their
    number.
    """
    earliest = f"coalesce(try_subtract({start_col}, {before:d}), {start_col})"
    latest = f"coalesce(try_add({end_col}, {after:d}), {end_col})"
    hour_ranges = (
        df.select(storage_hour(earliest), storage_hour(latest)).distinct().collect()
    )
    return {hour for start, end in hour_ranges for hour in range(start, end + 1)}


def _storage_partition(time_expr: str, partition_seconds: int) -> Column:
    max_partition = _MAX_STORAGE_TIME // partition_seconds
    return F.expr(
        f"IF(({time_expr}) < 0, -1L, least(({time_expr}) div {partition_seconds}, {max_partition}L))"
    )
