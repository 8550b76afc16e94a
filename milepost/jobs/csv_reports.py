"""Standard batch jobs that read raw report lines and write CSV.

Each job makes a single pass over ``input_path``, which holds headerless text files or a Parquet
archive of their lines. Required fields are validated on every line, including filtered-out lines.
With ``strict=True`` a malformed line fails the run before anything is written. Otherwise malformed
lines go to a Parquet table at ``quarantine_path``, which defaults to a new directory under
``spark.checkpoint.dir`` whose name is logged. An output is written only if its path is given, and
existing outputs are never overwritten.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import run_concurrently
from milepost.functions.expressions import alias_columns
from milepost.functions.times import window_start
from milepost.parameters import CENTRE_SPEED_CHECK, SpeedCheck
from milepost.plans.one_pass import SinglePassAggregator
from milepost.plans.standard import (
    Output,
    exit_count_plan,
    fastest_vehicle_plan,
    speeder_list_plan,
    vehicle_speed_plan,
)
from milepost.road import CENTRE_SEGMENT, EXIT_LANE, HOUR, PERIOD
from milepost.sources.files import SharedPath
from milepost.sources.lines import read_unnumbered
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.tables import table_path

logger = logging.getLogger(__name__)

_RECEIPT_FILE = "_receipt.json"


def run_exit_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    *,
    lane: int = EXIT_LANE,
    window_seconds: int = HOUR,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Count exit-lane reports per expressway and hour. CSV: ``first_time,xway,lane,n_reports``."""
    outputs = [(exit_count_plan(lane, window_seconds), output_path)]
    return CsvRun(spark, input_path, strict, quarantine_path).produce(outputs)[0]


def run_speeders(
    spark: SparkSession,
    input_path: str,
    check: SpeedCheck,
    output_path: str | None = None,
    *,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """List each window's eastbound speeders. One CSV file: ``first_time,xway,n_speeders,vids``."""
    outputs = [(speeder_list_plan(check), output_path)]
    return CsvRun(spark, input_path, strict, quarantine_path).produce(outputs)[0]


def run_segment_speeds(
    spark: SparkSession,
    input_path: str,
    segment: int,
    speeds_path: str | None = None,
    fastest_path: str | None = None,
    *,
    window_seconds: int = HOUR,
    period_seconds: int = PERIOD,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Average each vehicle's speed in a segment per hour, and find the fastest per ten hours.

    Both results come from the same averages. CSV: ``vid,xway,avg_speed`` at ``speeds_path`` and
    ``vid,xway,max_avg_speed`` at ``fastest_path``.
    """
    outputs = [
        (vehicle_speed_plan(segment, window_seconds), speeds_path),
        (fastest_vehicle_plan(segment, window_seconds, period_seconds), fastest_path),
    ]
    speeds, fastest = CsvRun(spark, input_path, strict, quarantine_path).produce(
        outputs
    )
    return speeds, fastest


def run_all(
    spark: SparkSession,
    input_path: str,
    check: SpeedCheck,
    segment: int,
    *,
    exits_path: str | None = None,
    speeders_path: str | None = None,
    speeds_path: str | None = None,
    fastest_path: str | None = None,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Run all three jobs in a single pass over the input and return an hourly summary.

    To resume an interrupted run, call again with the same arguments: completed outputs are skipped
    and missing ones are written. An existing path with any other content raises an error.
    """
    outputs = [
        (exit_count_plan(), exits_path),
        (speeder_list_plan(check), speeders_path),
        (vehicle_speed_plan(segment), speeds_path),
        (fastest_vehicle_plan(segment), fastest_path),
    ]
    run = CsvRun(spark, input_path, strict, quarantine_path, resume=True)
    exits, speeders, speeds, _ = run.produce(outputs)
    return _build_hourly_summary(exits, speeders, speeds)


@dataclass(frozen=True)
class CsvRun:
    """Computes any number of results in a single pass over raw lines.

    Each output directory gets a receipt file recording its input and content. With ``resume``, an
    existing directory with a matching receipt is skipped instead of raising an error.
    """

    spark: SparkSession
    input_path: str
    strict: bool = False
    quarantine_path: str | None = None
    resume: bool = False

    def produce(self, outputs: Sequence[Output]) -> list[DataFrame]:
        """Return each plan's result, also writing it as CSV if it has an output path."""
        jobs = list(dict.fromkeys(plan.windows for plan, _ in outputs))
        plans_by_path = {path: plan for plan, path in outputs if path}
        descriptions = [(path, plan.description) for plan, path in outputs if path]
        if not self.strict:
            quarantine = self.quarantine_path or scratch_path(self.spark, "quarantine")
            descriptions.append(
                (quarantine, f"lines rejected by {[job.name for job in jobs]}")
            )
        receipts = self._still_to_write(descriptions)

        aggregator = SinglePassAggregator(jobs)
        lines = read_unnumbered(self.spark, self.input_path)
        groups = materialize(aggregator.groups(lines, self.strict))
        results = {
            plan: plan.finish(aggregator.tallies(groups, plan.windows))
            for plan, _ in outputs
        }

        def write_output(path: str) -> None:
            with SharedPath(self.spark, path).publishing() as staging_path:
                if plan := plans_by_path.get(path):
                    plan.layout.write(results[plan], str(staging_path))
                else:
                    aggregator.rejected(groups).write.parquet(str(staging_path))
                (staging_path / _RECEIPT_FILE).publish_json(receipts[path])
            logger.info("wrote the %s to %s", receipts[path]["content"], path)

        run_concurrently(
            self.spark, *(partial(write_output, path) for path in receipts)
        )
        return [results[plan] for plan, _ in outputs]

    def _still_to_write(
        self, descriptions: Sequence[tuple[str, str]]
    ) -> dict[str, dict]:
        """Return receipts for pending outputs by path. Raise if one of those paths exists."""
        receipts = {
            path: {"input": self.input_path, "content": text}
            for path, text in descriptions
        }
        if len(receipts) < len(descriptions):
            raise ValueError("every output needs a path of its own")
        pending = {
            path: receipt
            for path, receipt in receipts.items()
            if not self._kept(path, receipt)
        }
        for path in pending:
            SharedPath(self.spark, path).refuse_existing()
        return pending

    def _kept(self, path: str, receipt: dict) -> bool:
        receipt_path = SharedPath(self.spark, path) / _RECEIPT_FILE
        return (
            self.resume
            and receipt_path.exists()
            and receipt_path.read_json() == receipt
        )


def _build_hourly_summary(
    exits: DataFrame, speeders: DataFrame, speeds: DataFrame
) -> DataFrame:
    return (
        exits.select("window_start", "n_reports")
        .unionByName(
            speeders.select("window_start", "n_speeders"), allowMissingColumns=True
        )
        .unionByName(
            speeds.select("window_start", "avg_speed"), allowMissingColumns=True
        )
        .groupBy(window_start(HOUR, "window_start"))
        .agg(
            *alias_columns(
                n_exit_reports="coalesce(sum(n_reports), 0)",
                n_speeders="coalesce(sum(n_speeders), 0)",
                n_segment_vehicles="count(avg_speed)",
                max_avg_speed="max(avg_speed)",
            )
        )
    )


def hourly_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exit count job on the archived uploads."""
    archive = table_path(data_dir, "report_lines")
    return run_exit_counts(spark, archive, scratch_path(spark, "exit-counts"))


def eastbound_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speeder job for the city centre on the archived uploads."""
    archive = table_path(data_dir, "report_lines")
    return run_speeders(
        spark, archive, CENTRE_SPEED_CHECK, scratch_path(spark, "speeders")
    )


def segment_vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segment job with both outputs on the archived uploads; return the averages."""
    archive = table_path(data_dir, "report_lines")
    output_dir = scratch_path(spark, "segment")
    speeds, _ = run_segment_speeds(
        spark, archive, CENTRE_SEGMENT, f"{output_dir}/speeds", f"{output_dir}/fastest"
    )
    return speeds


def segment_fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segment job on the archived uploads, writing only the fastest vehicles."""
    archive = table_path(data_dir, "report_lines")
    _, fastest = run_segment_speeds(
        spark, archive, CENTRE_SEGMENT, fastest_path=scratch_path(spark, "fastest")
    )
    return fastest


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four CSV outputs for the archived uploads and return their hourly summary."""
    output_dir = scratch_path(spark, "all-reports")
    return run_all(
        spark,
        table_path(data_dir, "report_lines"),
        CENTRE_SPEED_CHECK,
        CENTRE_SEGMENT,
        exits_path=f"{output_dir}/exits",
        speeders_path=f"{output_dir}/speeders",
        speeds_path=f"{output_dir}/speeds",
        fastest_path=f"{output_dir}/fastest",
        quarantine_path=f"{output_dir}/quarantine",
    )
