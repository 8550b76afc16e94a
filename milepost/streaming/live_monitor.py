"""A live monitor of exit counts whose hourly windows close on processing time.

A watermark only advances when reports arrive, so in the standard job an idle feed leaves its last
window open and never emits it. Here each window emits a provisional count immediately, and a
timeout closes it once the hour and a grace period have elapsed, whether or not data arrives.
Timestamps reported by vehicles never trigger a close.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import all_not_null
from milepost.functions.times import window_start
from milepost.plans.standard import EXIT_JOB
from milepost.road import HOUR
from milepost.sources.files import SharedPath
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import bigint_schema
from milepost.streaming.feeds import live_feed
from milepost.streaming.job import StreamJob, stopping

_HOUR_KEY = ["window_start", "xway"]
_COUNT_COLUMNS = ("revision", "first_time", "n_reports")
_UPDATE_COLUMNS = [*_HOUR_KEY, *_COUNT_COLUMNS, "n_late", "is_final"]
_UPDATE_SCHEMA = f"{bigint_schema(*_UPDATE_COLUMNS[:-1])}, is_final BOOLEAN"
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class WallClock:
    """Closes each hourly window ``grace_seconds`` after it ends, measured from the feed's start.

    ``origin`` is the feed's start as a Unix timestamp, and defaults to when the monitor is first
    started. ``speed`` is feed seconds per wall-clock second: 1 when live, higher for simulations.
    """

    origin: float | None = None
    grace_seconds: float = 300
    speed: float = 1

    def update(
        self, key: tuple[int, int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update or close one expressway's hourly window; reports after it closes count as late."""
        deadline = self.origin + (int(key[0]) + HOUR) / self.speed + self.grace_seconds
        remaining_ms = round(1_000 * deadline) - state.getCurrentProcessingTimeMs()
        revision, first_time, n_reports = (
            state.get if state.exists else (0, math.inf, 0)
        )
        for batch in () if state.hasTimedOut else batches:
            n_reports += int(batch["n"].sum())
            first_time = min(first_time, int(batch["first_time"].min()))
        update = (revision + 1, first_time, n_reports, 0)
        if remaining_ms > 0:
            state.update(update[:-1])
            # A corrupt event time can put the deadline beyond the maximum supported timeout.
            state.setTimeoutDuration(min(remaining_ms, 2**62))
        elif state.exists:
            state.remove()
        else:
            update = (0, None, 0, n_reports)
        yield pd.DataFrame(
            [(*key, *update, remaining_ms <= 0)], columns=_UPDATE_COLUMNS
        )


def _preaggregate_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count reports before the shuffle; Spark forbids aggregating before ``applyInPandasWithState``."""
    for batch in batches:
        times_by_window = batch.groupby(_HOUR_KEY, as_index=False)["time_s"]
        yield times_by_window.agg(first_time="min", n="count")


class ExitMonitor(StreamJob):
    """Appends every change in an hourly window's count or status to the ``updates`` table.

    The state is one small row per expressway and open window. The wall clock alone determines
    whether a window has closed, so closed windows are evicted from the state.
    """

    def __init__(
        self, stream: DataFrame, folder: str, clock: WallClock = WallClock()
    ) -> None:
        super().__init__(stream, folder, clock=repr(clock))
        self._clock = clock

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer. It runs on every trigger, so use an interval of a few seconds."""
        counts = (
            self.stream.where(EXIT_JOB.kept)
            .select(window_start(HOUR), "xway", "time_s")
            .where(all_not_null("window_start"))
            .mapInPandas(
                _preaggregate_counts, bigint_schema(*_HOUR_KEY, "first_time", "n")
            )
        )
        origin_path = SharedPath(self.spark, self.folder) / "origin.json"
        if not origin_path.exists():
            origin_path.publish_json(
                time.time() if self._clock.origin is None else self._clock.origin
            )
        updates = counts.groupBy(*_HOUR_KEY).applyInPandasWithState(
            replace(self._clock, origin=origin_path.read_json()).update,
            _UPDATE_SCHEMA,
            bigint_schema(*_COUNT_COLUMNS),
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        return {"updates": self._append_to("updates", updates)}

    def updates(self) -> DataFrame:
        """Return every emitted count; ``revision`` starts at 1, and is 0 for late-report rows."""
        return self._appended("updates", _UPDATE_SCHEMA)

    def result(self) -> DataFrame:
        """Return the latest count for each expressway and hour, with its ``is_final`` flag."""
        aggregates = alias_columns(
            latest=f"max(struct({', '.join(_COUNT_COLUMNS)}))",
            n_late="sum(n_late)",
            is_final="any(is_final)",
        )
        latest_counts = self.updates().groupBy(*_HOUR_KEY).agg(*aggregates)
        return latest_counts.select(*_HOUR_KEY, "latest.*", "n_late", "is_final")

    def catch_up(self) -> Self:
        """Process all available data, close any expired windows, then stop."""
        return self._run(until_closed=False)

    def finish(self) -> Self:
        """Like ``catch_up``, but wait until every window has timed out and closed."""
        return self._run(until_closed=True)

    def _run(self, until_closed: bool) -> Self:
        """Run the query and stop it explicitly; with timeouts, it never terminates on its own."""
        (active_query,) = self.start(interval="1 second")
        with stopping(active_query) as query:
            batch_id = _wait_for_idle_batch(query, after=-1)
            while until_closed and not self.result().where("NOT is_final").isEmpty():
                batch_id = _wait_for_idle_batch(query, after=batch_id)
        return self


def _wait_for_idle_batch(query: StreamingQuery, after: int) -> int:
    while query.isActive:
        progress = query.lastProgress
        if progress and progress.batchId > after and progress.numInputRows == 0:
            return progress.batchId
        time.sleep(_POLL_SECONDS)
    raise query.exception() or RuntimeError(
        "the monitor was stopped while hours were open"
    )


def live_exit_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on the live feed, closing all windows after five seconds; return the counts."""
    clock = WallClock(grace_seconds=5, speed=math.inf)
    job = ExitMonitor(
        live_feed(spark, data_dir), scratch_path(spark, "exit-monitor"), clock
    )
    return job.finish().result()
