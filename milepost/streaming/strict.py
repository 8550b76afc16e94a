"""Standard streaming jobs in strict mode: a malformed line fails the job that depends on it."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.concurrency import run_concurrently
from milepost.functions.expressions import alias_columns
from milepost.operators.joins import join_lookup
from milepost.operators.tallies import LAST_TIME
from milepost.plans.one_pass import SinglePassAggregator
from milepost.plans.standard import (
    Output,
    ResultPlan,
    WindowPlan,
    exit_count_plan,
    fastest_vehicle_plan,
    speeder_list_plan,
    vehicle_speed_plan,
)
from milepost.sources.append_table import AppendTable
from milepost.sources.lines import NORMALIZED_LINE_SQL, file_name_of
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.tables import empty_dataframe, read_table
from milepost.streaming.feeds import limit_listing_parallelism
from milepost.streaming.job import StreamJob, scale_shuffle_partitions
from milepost.streaming.replay import Replay
from milepost.streaming.standard import StandardStream

_FILE_KEYS = ["delivery", "file_name"]
_ORIGIN_COLUMNS = ("delivery", "path")
_BAD_LINE_SCHEMA = "delivery STRING, file_name STRING, line_no BIGINT, line STRING"


class StrictStream(StandardStream):
    """A ``StandardStream`` over text files that rejects any micro-batch with a malformed line.

    The query fails before publishing and reports the line, even if the job's filter would have
    dropped it. It fails on every restart until ``withdraw`` excludes the ``offending_files``, then
    resumes as if they had never arrived. Exclusion affects only this job and leaves files in place.
    """

    _origin = _ORIGIN_COLUMNS

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        outputs: Sequence[Output],
        delay_seconds: int = 0,
        in_parts: bool = False,
    ) -> None:
        if "path" not in stream.columns:
            raise ValueError("a strict stream reads text files")
        self._withdrawn = AppendTable(
            stream.sparkSession,
            f"{folder}/withdrawn",
            "delivery STRING, file_name STRING",
        )
        self._faults = AppendTable(
            stream.sparkSession, f"{folder}/faults", _BAD_LINE_SCHEMA
        )
        super().__init__(stream, folder, outputs, delay_seconds, in_parts)

    def offending_files(self) -> DataFrame:
        """Return the files blocking the job, each with its first bad ``line`` and ``line_no``."""
        return self._offending(*self._arrivals.loads()[-1:])

    def withdraw(self, files: DataFrame | None = None) -> bool:
        """Exclude all ``offending_files``, or only those whose ``file_name`` appears in ``files``.

        Return ``False`` if no file was excluded.
        """
        to_exclude = self.offending_files()
        if files is not None:
            to_exclude = to_exclude.join(
                files.select("file_name").hint("merge"), "file_name", "left_semi"
            )
        load_id = self._withdrawn.next_load()
        self._withdrawn.append(load_id, to_exclude.select(_FILE_KEYS))
        return not self._withdrawn.read(load_id).isEmpty()

    def deliveries(self) -> DataFrame:
        """Return each processed delivery's first bad line and its line counts by outcome."""
        states = {
            batch_id: self._clock.reading(batch_id) for batch_id in self._clock.loads()
        }
        groups = self._arrivals.read().where(F.col("arrival") < len(states))
        files_by_delivery = self._pass.files(groups).groupBy("delivery")
        error_aggs = alias_columns(
            fault="min(struct(file_name, line_no, line)) FILTER (WHERE line_no IS NOT NULL)",
            n_withdrawn="sum(IF(line_no IS NULL, 0, n_lines))",
        )
        lateness_aggs = alias_columns(
            n_late="sum(IF(is_late, n_reports, 0))",
            n_counted="sum(IF(is_late, 0, n_reports))",
        )
        report_counts = self._judged(states).groupBy("delivery").agg(*lateness_aggs)
        return (
            files_by_delivery.agg(*error_aggs)
            .join(report_counts.hint("merge"), "delivery", "left")
            .select("delivery", "fault.*", "n_withdrawn", "n_late", "n_counted")
            .fillna(0, ["n_late", "n_counted"])
        )

    def _offending(self, *batch_ids: int) -> DataFrame:
        return self._not_withdrawn(self._faulty(*batch_ids))

    def _faulty(self, *batch_ids: int) -> DataFrame:
        """Return files with a bad line. They are recorded when their batch is first validated."""
        if set(batch_ids) <= set(self._faults.loads()):
            return self._faults.read(*batch_ids)
        files = self._pass.files(self._arrivals.read(*batch_ids))
        return files.where("line_no IS NOT NULL").drop("n_lines")

    def _not_withdrawn(self, df: DataFrame) -> DataFrame:
        # The table of excluded files only grows, so avoid rebroadcasting it at every step.
        return df.join(self._withdrawn.read().hint("merge"), _FILE_KEYS, "left_anti")

    def _tallies(self, groups: DataFrame) -> DataFrame:
        partials = super()._tallies(groups)
        if not self._withdrawn.loads():
            return partials
        return self._not_withdrawn(
            partials.withColumn("file_name", file_name_of("path"))
        )

    def _admit(self, batch_id: int) -> None:
        self._faults.append(batch_id, self._faulty(batch_id))
        if error := self._offending(batch_id).orderBy(_FILE_KEYS).first():
            raise ValueError(
                f"unreadable report line {error.line_no} in {error.file_name}: {error.line}"
            )
        super()._admit(batch_id)


class SharedScanStream(StreamJob):
    """Reads and parses incoming text files once for several strict jobs, tolerating bad lines.

    It stores the ``SinglePassAggregator`` output for each micro-batch. Each job reads that table
    as a ``StrictConsumerStream`` with its own query, so a failed job does not block the others.
    """

    def __init__(
        self, stream: DataFrame, folder: str, plans: Sequence[ResultPlan]
    ) -> None:
        if not set(_ORIGIN_COLUMNS) <= set(stream.columns):
            raise ValueError("a shared pass reads deliveries of text files")
        self._jobs = [plan.windows for plan in plans]
        if len({job.name for job in self._jobs}) < len(plans):
            raise ValueError("give one result of each job, and jobs of different names")
        super().__init__(stream, folder, results=[plan.description for plan in plans])
        jobs_with_last_time = [
            replace(job, tally=job.tally.plus(last_time=LAST_TIME))
            for job in self._jobs
        ]
        self._pass = SinglePassAggregator(jobs_with_last_time, _ORIGIN_COLUMNS)
        self._schema = self._pass.groups(
            empty_dataframe(self.spark, stream.schema)
        ).schema
        self._groups = AppendTable(self.spark, self._table_path("groups"), self._schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the single writer, which processes all input lines."""
        return {"groups": self.stream.writeStream.foreachBatch(self._take)}

    def result(self) -> DataFrame:
        """Return the aggregated groups stored so far for all jobs."""
        return self._groups.read()

    def groups_of(self, job: WindowPlan) -> DataFrame:
        """Return a stream of the aggregated groups stored for the given job."""
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        stored = reader.parquet(self._table_path("groups"))
        return self._pass.groups_of(stored, self._jobs.index(job))

    def _take(self, lines: DataFrame, batch_id: int) -> None:
        with scale_shuffle_partitions(lines):
            self._groups.append(batch_id, self._pass.groups(lines))


class StrictConsumerStream(StrictStream):
    """A ``StrictStream`` that consumes files already parsed by a ``SharedScanStream``."""

    def __init__(
        self,
        shared_scan: SharedScanStream,
        folder: str,
        outputs: Sequence[Output],
        delay_seconds: int = 0,
        in_parts: bool = False,
    ) -> None:
        super().__init__(shared_scan.stream, folder, outputs, delay_seconds, in_parts)
        self._groups = shared_scan.groups_of(outputs[0][0].windows)

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the single writer, which processes this job's groups from the shared scan."""
        return {"windows": self._groups.writeStream.foreachBatch(self._take)}

    def _reduce(self, rows: DataFrame, batch_id: int) -> DataFrame:
        if "line" in rows.columns:
            return super()._reduce(rows, batch_id)
        return rows.withColumn("arrival", F.lit(batch_id).cast("bigint"))


def push_through(job: StrictStream) -> None:
    """Process all available input, excluding the offending files and retrying on each failure."""
    while True:
        try:
            job.catch_up()
            return
        except StreamingQueryException:
            if not job.withdraw():
                raise


def stream_strict_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads through the three jobs in strict mode and report what each dropped."""
    archive = read_table(spark, data_dir, "report_lines")
    folder = scratch_path(spark, "strict")
    replay = Replay(archive, f"{folder}/replay")
    jobs = {}
    segment_plans = [vehicle_speed_plan(), fastest_vehicle_plan()]
    plans_by_job = ([exit_count_plan()], [speeder_list_plan()], segment_plans)
    shared_scan = SharedScanStream(
        replay.stream(), f"{folder}/lines", [plans[0] for plans in plans_by_job]
    )
    for plans in plans_by_job:
        name, outputs = plans[0].windows.name, [
            (p, f"{folder}/csv/{p.name}") for p in plans
        ]
        jobs[name] = StrictConsumerStream(shared_scan, f"{folder}/{name}", outputs)
    with limit_listing_parallelism(spark):
        while replay.deliver():
            shared_scan.catch_up()
            run_concurrently(
                spark, *(partial(push_through, job) for job in jobs.values())
            )
        run_concurrently(spark, *(job.finish for job in jobs.values()))
    batch_no = "bigint(substring_index(delivery, '=', -1)) AS batch_no"
    logs = (
        jobs[name].deliveries().selectExpr(f"'{name}' AS job", batch_no, "*")
        for name in jobs
    )
    return _with_archive_line_numbers(
        materialize(reduce(DataFrame.union, logs)), archive
    )


def _with_archive_line_numbers(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Look up each bad line's number in the archive, where numbering may have gaps."""
    join_keys = ["batch_no", "file_name", "line"]
    # There is at most one file name per job and delivery. Filtering on them prunes the scan.
    file_names = {name for (name,) in log.select("file_name").dropna().collect()}
    archive = archive.where(F.col("file_name").isin(file_names))
    bad_lines = join_lookup(
        archive.withColumn("line", F.expr(NORMALIZED_LINE_SQL)),
        log.select(join_keys),
        join_keys,
    )
    line_numbers = bad_lines.groupBy(join_keys).agg(
        *alias_columns(bad_line_no="min(line_no)")
    )
    return log.join(line_numbers, join_keys, "left").selectExpr(
        "job",
        "batch_no",
        "file_name bad_file",
        "bad_line_no",
        "n_withdrawn",
        "n_late",
        "n_counted",
    )
