"""Audit the streaming exit count: which reports it drops, and when its hourly windows close.

Spark counts the rows dropped by its watermark but does not expose them. These jobs derive the
watermark from each report's ``batch_no``, so the results are the same whether deliveries are split
across micro-batches, processed one at a time or processed as a backlog. Deliveries must arrive in
order; a report that arrives after a later delivery could change stored results, and fails the stream.
"""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.expressions import alias_columns
from milepost.functions.times import window_start
from milepost.operators.lateness import LATEST_TIME_AGG, mark_late
from milepost.operators.ordered import Ordering, with_preceding_aggregates
from milepost.operators.windows import aggregate_windows
from milepost.plans.standard import EXIT_JOB, WindowPlan
from milepost.sources.append_table import AppendTable
from milepost.sources.scratch import materialize
from milepost.sources.tables import bigint_schema, read_reports
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import run_replay

_LATE_COLUMNS = ("batch_no", "time_s", "vid", "xway", "window_start", "watermark")
_WINDOW_SCHEMA = bigint_schema(
    "window_start", "batch_no", "n_reports", "closed_batch_no", "latest_batch_no"
)
# The latest delivery may be incomplete, so it can still add reports to the windows it closes.
_IS_FINAL = "(closed_batch_no < latest_batch_no) IS TRUE"


class LateReportStream(StreamJob):
    """Appends each report that a job drops as late to a side table, with its watermark on arrival."""

    def __init__(
        self, stream: DataFrame, folder: str, job: WindowPlan = EXIT_JOB
    ) -> None:
        super().__init__(stream, folder, kept=job.kept, window_seconds=job.seconds)
        self._job = job
        self._clock = AppendTable(
            self.spark, f"{folder}/clock", bigint_schema("batch_no", "last_time")
        )
        self._late = AppendTable(
            self.spark, f"{folder}/late_reports", bigint_schema(*_LATE_COLUMNS)
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer over the reports that pass the job's filter."""
        filtered_reports = self.stream.where(self._job.kept).select(
            "batch_no", "time_s", "vid", "xway", window_start(self._job.seconds)
        )
        return {
            "late_reports": filtered_reports.writeStream.foreachBatch(self._set_aside)
        }

    def result(self) -> DataFrame:
        """Return the late reports so far, including duplicates."""
        return self._late.read()

    def _set_aside(self, reports: DataFrame, batch_id: int) -> None:
        delivery_times = reports.groupBy("batch_no").agg(*LATEST_TIME_AGG.aggregates())
        if batch_id:
            previous_times = self._clock.read(batch_id - 1)
            if (
                latest_batch_no := _require_batch_order(
                    previous_times.select("batch_no"), reports
                )
            ) is not None:
                # The latest delivery may be incomplete; compact all earlier ones into a single row.
                compacted_batch_no = (
                    f"greatest(batch_no, try_subtract({latest_batch_no}L, 1))"
                )
                delivery_times = delivery_times.union(
                    previous_times.selectExpr(compacted_batch_no, "last_time")
                )
        self._clock.append(batch_id, LATEST_TIME_AGG.merge(delivery_times))
        flagged_reports = mark_late(
            reports, self._clock.read(batch_id), self._job.seconds
        )
        self._late.append(
            batch_id, flagged_reports.where("is_late").select(*_LATE_COLUMNS)
        )


class WindowClosingStream(StreamJob):
    """Records each window of a job once, with its report count and the batch that closed it."""

    def __init__(
        self, stream: DataFrame, folder: str, job: WindowPlan = EXIT_JOB
    ) -> None:
        super().__init__(stream, folder, kept=job.kept, window_seconds=job.seconds)
        self._job = job
        # Each micro-batch stores the windows it finalized, plus the open ones to carry forward.
        self._windows = AppendTable(self.spark, f"{folder}/windows", _WINDOW_SCHEMA)
        self._flushed = AppendTable(self.spark, f"{folder}/flushed", _WINDOW_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer over the reports that pass the job's filter."""
        filtered_reports = self.stream.where(self._job.kept).select(
            "batch_no", "time_s"
        )
        return {"closings": filtered_reports.writeStream.foreachBatch(self._close)}

    def result(self) -> DataFrame:
        """Return the windows finalized so far, marking those no batch closed as ``flushed``."""
        return (
            self._windows.read()
            .where(_IS_FINAL)
            .union(self._flushed.read())
            .selectExpr(
                "* EXCEPT (batch_no, latest_batch_no)",
                "closed_batch_no IS NULL flushed",
            )
        )

    def finish(self) -> Self:
        """Process all available data, then flush the remaining windows at end of input."""
        self.catch_up()
        if batch_ids := self._windows.loads():
            self._flushed.append(0, self._still_open(batch_ids[-1]))
        return self

    def _still_open(self, batch_id: int) -> DataFrame:
        return self._windows.read(batch_id).where(f"NOT ({_IS_FINAL})")

    def _close(self, reports: DataFrame, batch_id: int) -> None:
        window_seconds = self._job.seconds
        aggregates = alias_columns(n_reports="count(*)", latest_batch_no="batch_no")
        counts = aggregate_windows(reports, window_seconds, ["batch_no"], aggregates)
        if batch_id:
            open_windows = self._still_open(batch_id - 1).drop("closed_batch_no")
            _require_batch_order(open_windows.select("latest_batch_no"), reports)
            counts = counts.unionByName(open_windows)
        counts = materialize(
            counts.selectExpr("*", f"~(window_start div {window_seconds}) AS age")
        )
        # A window closes after the first batch that contains a report from any later window.
        windows = (
            with_preceding_aggregates(
                counts, Ordering((), "age"), closed_batch_no=("min", "batch_no")
            )
            .where("closed_batch_no IS NULL OR batch_no <= closed_batch_no")
            .groupBy("window_start", "closed_batch_no")
            .agg(*alias_columns(batch_no="min(batch_no)", n_reports="sum(n_reports)"))
        )
        (latest_batch_no,) = counts.select(F.max("latest_batch_no")).first()
        latest_batch_col = F.lit(latest_batch_no).cast("bigint")
        self._windows.append(
            batch_id, windows.withColumn("latest_batch_no", latest_batch_col)
        )


def _require_batch_order(
    audited_batches: DataFrame, new_reports: DataFrame
) -> int | None:
    """Return the latest audited batch number, raising if a new report is from an earlier batch."""
    (latest_batch_no,) = audited_batches.select(F.max(*audited_batches.columns)).first()
    if (
        latest_batch_no is not None
        and not new_reports.where(F.col("batch_no") < latest_batch_no).isEmpty()
    ):
        raise ValueError(
            f"reports of a batch before {latest_batch_no} came after that one was audited"
        )
    return latest_batch_no


def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the reports that arrive too late for the streaming exit count."""
    return run_replay(read_reports(spark, data_dir), LateReportStream)


def stream_window_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return when each hourly window of the streaming exit count is finalized."""
    return run_replay(read_reports(spark, data_dir), WindowClosingStream)
