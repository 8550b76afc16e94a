"""Streaming windowed aggregations: each window is emitted once, when a later report closes it."""

import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from typing import ClassVar, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.concurrency import run_concurrently
from milepost.operators.joins import join_lookup
from milepost.operators.tallies import LAST_TIME
from milepost.plans.one_pass import SinglePassAggregator
from milepost.plans.standard import (
    Output,
    ResultPlan,
    exit_count_plan,
    fastest_vehicle_plan,
    speeder_list_plan,
    vehicle_speed_plan,
)
from milepost.road import HOUR
from milepost.sources.append_table import AppendTable
from milepost.sources.files import SharedPath
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import empty_dataframe, read_reports, read_table
from milepost.streaming.clock import MIN_WATERMARK, WatermarkTracker, WatermarkState
from milepost.streaming.feeds import live_feed, limit_partition_size
from milepost.streaming.job import StreamJob, scale_shuffle_partitions
from milepost.streaming.replay import Replay

_CUTOFF_SCHEMA = pa.schema(
    {"arrival": pa.int64(), "delivery": pa.string(), "open_from": pa.int64()}
)
# A fold yields nearly one partial aggregate per report, so merge parallelism scales with the count.
# Target rows per task: the lower bound while cores are idle, the upper bound once all are busy.
_FEWEST_TALLIES, _MOST_TALLIES = 20_000, 500_000


class StandardStream(StreamJob):
    """Runs one windowed job, with one or more outputs, on a stream of typed reports or raw lines.

    A report is dropped as late if an earlier delivery closed its window. Deliveries are identified
    by the ``delivery`` or ``batch_no`` column, falling back to the micro-batch. Unlike with Spark's
    built-in watermark, processing a backlog after a restart therefore matches an uninterrupted run,
    for any 64-bit event time. Set ``in_parts`` if a delivery may span several micro-batches.

    Each micro-batch is read once and stored as partial aggregates. These are merged into result
    rows when their windows close, so state is append-only. If an output has a path, its rows are
    also appended there as headerless CSV, in ``load=N`` directories.
    """

    # Extra grouping columns that keep partial aggregates separate until their window closes.
    _origin: ClassVar[tuple[str, ...]] = ("delivery",)

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        outputs: Sequence[Output],
        delay_seconds: int = 0,
        in_parts: bool = False,
    ) -> None:
        jobs = {plan.windows for plan, _ in outputs}
        if len(jobs) != 1:
            raise ValueError(
                "the outputs must be results of one job with one set of parameters"
            )
        if delay_seconds < 0:
            raise ValueError(
                f"delay_seconds must not be negative, but is {delay_seconds}"
            )
        for plan, csv_path in outputs:
            has_run = SharedPath(stream.sparkSession, f"{folder}/{plan.name}").exists()
            if csv_path and not has_run:
                SharedPath(stream.sparkSession, csv_path).refuse_existing()
        descriptions = [plan.description for plan, _ in outputs]
        super().__init__(
            _with_delivery(stream), folder, results=descriptions, delay=delay_seconds
        )
        (job,) = jobs
        self._job = replace(job, tally=job.tally.plus(last_time=LAST_TIME))
        self._outputs = outputs
        self._delay = delay_seconds
        self._pass = (
            SinglePassAggregator([self._job], self._origin)
            if "line" in stream.columns
            else None
        )
        self._clock = WatermarkTracker(
            SharedPath(self.spark, folder) / "clock", in_parts
        )
        empty_groups = self._reduce(empty_dataframe(self.spark, self.stream.schema), 0)
        self._arrivals = AppendTable(
            self.spark, f"{folder}/arrivals", empty_groups.schema
        )
        empty_partials = self._tallies(empty_groups)
        self._results = [
            AppendTable(
                self.spark,
                f"{folder}/{plan.name}",
                self._rows(plan, empty_partials, 1).schema,
            )
            for plan, _ in outputs
        ]

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the single writer that feeds all outputs and the quarantine."""
        input_df = self.stream if self._pass else self._kept_reports()
        return {"windows": input_df.writeStream.foreachBatch(self._take)}

    def result(self, output: int = 0) -> DataFrame:
        """Return the rows emitted so far for the given output, including ``window_start``."""
        return self._results[output].read()

    def quarantine(self) -> DataFrame:
        """Return the raw lines that failed to parse, each with its file and line number."""
        if not self._pass:
            raise ValueError("only a stream of raw lines has a quarantine")
        return self._pass.rejected(self._arrivals.read())

    def catch_up(self) -> Self:
        """Process all available input and stop. Typed reports are read in small partitions."""
        # Text is less compact, and small partitions would cost a task for every few uploads.
        with nullcontext() if self._pass else limit_partition_size(self.spark):
            return super().catch_up()

    def finish(self) -> Self:
        """Mark the end of the input and emit all open windows. Later reports are ignored.

        The job's query must not be running.
        """
        self.catch_up()
        self._emit(self._clock.end(), closing_time=None)
        return self

    def _kept_reports(self) -> DataFrame:
        return self.stream.where(self._job.kept).select("delivery", *self._job.fields)

    def _reduce(self, rows: DataFrame, batch_id: int) -> DataFrame:
        job_by_origin = replace(self._job, keys=(*self._origin, *self._job.keys))
        groups = self._pass.groups(rows) if self._pass else job_by_origin.tallies(rows)
        return groups.withColumn("arrival", F.lit(batch_id).cast("bigint"))

    def _tallies(self, groups: DataFrame) -> DataFrame:
        return (
            self._pass.tallies(groups, self._job, "arrival") if self._pass else groups
        )

    def _rows(self, plan: ResultPlan, partials: DataFrame, n_tasks: int) -> DataFrame:
        """Merge partial aggregates into result rows, shuffling first as few combine map-side."""
        job = self._job
        unmerged = partials.select(*job.keys, "window_start", *job.tally.names)
        return plan.finish(job.tally.merge(plan.spread(unmerged, n_tasks)))

    def _tasks_for(self, n_partials: int) -> int:
        cores = min(
            self.spark.sparkContext.defaultParallelism, n_partials // _FEWEST_TALLIES
        )
        return max(1, cores, math.ceil(n_partials / _MOST_TALLIES))

    def _take(self, rows: DataFrame, batch_id: int) -> None:
        with scale_shuffle_partitions(rows):
            self._arrivals.append(batch_id, self._reduce(rows, batch_id))
        if self._clock.has_ended:
            return
        if not self._clock.has_read(batch_id):
            self._admit(batch_id)
        self._emit(batch_id, self._clock.reading(batch_id).closing_time)

    def _admit(self, batch_id: int) -> None:
        max_times = (
            self._tallies(self._arrivals.read(batch_id))
            .groupBy("delivery")
            .max("last_time")
        )
        self._clock.advance(batch_id, dict(max_times.collect()))

    def _emit(self, batch_id: int, closing_time: int | None) -> None:
        """Publish newly closed windows, or all open windows if ``closing_time`` is ``None``."""
        indices = range(len(self._outputs))
        run_concurrently(
            self.spark,
            *(partial(self._publish, i, batch_id, closing_time) for i in indices),
        )

    def _publish(self, output: int, batch_id: int, closing_time: int | None) -> None:
        (plan, csv_path), table = self._outputs[output], self._results[output]
        start = self._open_from(
            self._clock.reading(batch_id - 1).closing_time, plan.span_seconds
        )
        is_due = F.col("last_time") >= start
        if closing_time is not None:
            if (end := self._open_from(closing_time, plan.span_seconds)) <= start:
                return
            is_due &= F.col("last_time") < end
        states = {}
        scan_id = batch_id if self._clock.has_read(batch_id) else batch_id - 1
        while (
            scan_id >= 0
            and (state := self._clock.reading(scan_id)).latest_time >= start
        ):
            states[scan_id] = state
            scan_id -= 1
        closed_partials = self._judged(states).where(is_due & ~F.col("is_late"))
        n_tasks = self._tasks_for(self._arrivals.read(*states).where(is_due).count())
        table.append(batch_id, self._rows(plan, closed_partials, n_tasks))
        if csv_path:
            stored = table.read(batch_id)
            folder = SharedPath(self.spark, csv_path) / f"load={batch_id}"
            if not folder.exists() and not stored.isEmpty():
                plan.layout.publish(stored, str(folder))

    def _judged(self, states: Mapping[int, WatermarkState]) -> DataFrame:
        """Return the partial aggregates of the given micro-batches with an ``is_late`` flag."""
        cutoffs = [
            dict(
                zip(
                    _CUTOFF_SCHEMA.names,
                    (batch_id, delivery, self._open_from(watermark, self._job.seconds)),
                )
            )
            for batch_id, state in states.items()
            for delivery, watermark in state.watermarks.items()
        ]
        cutoffs_df = self.spark.createDataFrame(
            pa.Table.from_pylist(cutoffs, _CUTOFF_SCHEMA)
        )
        partials = self._tallies(self._arrivals.read(*states))
        joined = join_lookup(partials, cutoffs_df, ["arrival", "delivery"])
        return joined.selectExpr("*", "last_time < open_from AS is_late")

    def _open_from(self, watermark: int, seconds: int) -> int:
        """Return the start of the earliest window of this length still open at the watermark."""
        return max((watermark - self._delay) // seconds * seconds, MIN_WATERMARK)


def _with_delivery(stream: DataFrame) -> DataFrame:
    column_names = (name for name in ("delivery", "batch_no") if name in stream.columns)
    id_columns = [F.col(name).cast("string") for name in column_names]
    return stream.withColumn("delivery", F.coalesce(*id_columns, F.lit("")))


def replay_job(
    recorded: DataFrame, folder: str, outputs: Sequence[Output], delay_seconds: int = 0
) -> StandardStream:
    """Run a job to completion by replaying recorded reports or lines in ``batch_no`` order.

    After an interruption, the same call resumes where it left off.
    """
    if "line" not in recorded.columns:
        # Apply the job's filter early to avoid copying reports that cannot affect the result.
        recorded = recorded.where(outputs[0][0].windows.kept)
    replay = Replay(recorded, f"{folder}/replay")
    return replay.play(StandardStream(replay.stream(), folder, outputs, delay_seconds))


def replay_result(
    recorded: DataFrame, plan: ResultPlan, delay_seconds: int = 0
) -> DataFrame:
    """Run ``replay_job`` in a new scratch directory and return the result, also written as CSV."""
    folder = scratch_path(recorded.sparkSession, "stream")
    return replay_job(
        recorded, folder, [(plan, f"{folder}/csv")], delay_seconds
    ).result()


def stream_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exits per hour while the archived uploads are replayed as text files."""
    return replay_result(read_table(spark, data_dir, "report_lines"), exit_count_plan())


def stream_eastbound_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hour's speeders in the city centre while the live feed is replayed."""
    return replay_result(read_reports(spark, data_dir), speeder_list_plan())


def stream_segment_vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each vehicle's hourly average speed in the central segment from the replayed feed."""
    return replay_result(read_reports(spark, data_dir), vehicle_speed_plan())


def stream_segment_fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the central segment's fastest vehicle per ten hours while the live feed is replayed."""
    return replay_result(read_reports(spark, data_dir), fastest_vehicle_plan())


def patient_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exits per hour while the live feed is replayed, with a four-hour watermark delay."""
    return replay_result(
        read_reports(spark, data_dir), exit_count_plan(), delay_seconds=4 * HOUR
    )


def backlog_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exits with the whole live feed as one bounded delivery, so no report is late."""
    backlog = live_feed(spark, data_dir).drop("batch_no")
    job = StandardStream(
        backlog, scratch_path(spark, "stream"), [(exit_count_plan(), None)]
    )
    return job.finish().result()
