"""Arithmetic on feed time, which is whole seconds since the feed began and may be negative."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_TIMESTAMP_SECONDS = 2**63 // 1_000_000


def floor_to(time: str, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds``, including for negative values.

    Returns null for the few smallest BIGINT values, where the result would overflow.
    """
    return F.expr(f"try_subtract({time}, pmod({time}, {seconds:d}))")


def window_start(seconds: int, time: str = "time_s") -> Column:
    """Return the start of the tumbling window containing ``time``, aliased as ``window_start``."""
    return floor_to(time, seconds).alias("window_start")


def window_number(seconds: int, time: str = "time_s") -> Column:
    """Return the tumbling window index of ``time``, counted from time zero. Never overflows."""
    return F.expr(f"{time} div {seconds:d} - int({time} % {seconds:d} < 0)")


def event_time(time: str = "time_s") -> Column:
    """Convert ``time`` from Unix epoch seconds to a timestamp, regardless of session time zone.

    Returns null for values outside the timestamp range.
    """
    in_range = f"{time} BETWEEN -{_MAX_TIMESTAMP_SECONDS} AND {_MAX_TIMESTAMP_SECONDS}"
    return F.expr(f"timestamp_seconds(IF({in_range}, {time}, NULL)) AS event_time")
