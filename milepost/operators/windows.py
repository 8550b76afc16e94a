"""Tumbling event-time windows, with one definition for batch and streaming DataFrames.

Windows are half-open and start at multiples of their length. An empty window produces no row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import floor_to, window_number, window_start
from milepost.parameters import require_positive

# Faulty clocks produce negative and huge times, while a Spark watermark starts at the Unix epoch
# and a timestamp has a limited range. ``stream_time`` is therefore a rescaled event time: one
# millisecond per tick, offset from the middle of that range.
_ORIGIN = 4_600_000_000_000_000
_TICK = "tick_seconds"


def with_watermark(
    stream: DataFrame, window_seconds: int, delay_seconds: int = 0
) -> DataFrame:
    """Add a watermark that closes windows once event time is ``delay_seconds`` past their end.

    Filter first: only the remaining rows advance the watermark. It is measured in ticks, the
    greatest common divisor of the window length and the delay. Ticks of 34 minutes or more can
    represent every 64-bit time. With shorter ones, a time millions of years off fails the stream.
    """
    tick_seconds = math.gcd(window_seconds, delay_seconds)
    ticks = window_number(tick_seconds)
    error_message = F.format_string(
        "time %d is beyond the watermark; use a StandardStream", "time_s"
    )
    valid_ticks = F.when(ticks.between(1 - _ORIGIN, _ORIGIN), ticks).otherwise(
        F.raise_error(error_message)
    )
    return (
        stream.withMetadata("time_s", {_TICK: tick_seconds})
        .withColumn("stream_time", F.timestamp_millis(valid_ticks + _ORIGIN))
        .withWatermark("stream_time", f"{delay_seconds // tick_seconds} milliseconds")
    )


def aggregate_windows(
    df: DataFrame,
    window_seconds: int,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    time: str = "time_s",
) -> DataFrame:
    """Return one row per key and window, with ``window_start`` and the given aggregates.

    Without keys there is one row per window. To roll windowed rows up into windows of the same
    length or a multiple of it, pass ``time="window_start"``. A stream needs a watermark from this
    module; its result also has the ``window`` column needed for such a chained aggregation.
    """
    require_positive(seconds=window_seconds)
    if not df.isStreaming:
        return df.groupBy(*keys, window_start(window_seconds, time)).agg(*aggregates)
    tick_seconds = df.schema[time].metadata.get(_TICK)
    if not tick_seconds or window_seconds % tick_seconds:
        raise ValueError(
            f"the stream has no watermark that fits windows of {window_seconds} seconds"
        )
    ticks = window_seconds // tick_seconds
    event_time_col = "window" if "window" in df.columns else "stream_time"
    return df.groupBy(
        *keys,
        floor_to(time, window_seconds).alias(
            "window_start", metadata={_TICK: tick_seconds}
        ),
        F.window(
            event_time_col,
            f"{ticks} milliseconds",
            startTime=f"{_ORIGIN % ticks} milliseconds",
        ),
    ).agg(*aggregates)
