"""Merge uploaded files into the reports table, deduplicating against the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.functions.predicates import all_not_null
from milepost.operators.joins import find_new_records
from milepost.operators.parsing import parse_lines
from milepost.road import REPORT_FIELDS, REQUIRED_FIELDS
from milepost.sources.append_table import AppendTable
from milepost.sources.days import collect_storage_days, storage_day
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.tables import LINE_SCHEMA, REPORT_SCHEMA, read_reports, read_table

_HAS_REQUIRED_FIELDS = all_not_null(*REQUIRED_FIELDS)


class MergedReports:
    """A persisted copy of the live feed, partitioned by day and backfilled from uploads.

    The table is append-only. Each merge writes its new reports as one atomic load, so after an
    interruption they are either fully committed, and skipped by the rerun, or absent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.reports = AppendTable(
            spark, f"{path}/reports", f"{REPORT_SCHEMA}, day BIGINT"
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", LINE_SCHEMA)

    def seed(self, feed: DataFrame) -> None:
        """Write the live feed as the initial load, unless that load already exists."""
        self._store(0, feed)

    def merge(self, archive: DataFrame) -> DataFrame:
        """Parse archived lines, then insert and return the reports not already in the table.

        Reports are matched on all fields except ``pos``, and only against their day partitions.
        Duplicate new lines keep the minimum ``pos`` and ``batch_no``. Inserted rows have a null
        ``received_s`` because they never passed through a collector.
        """
        raw = f"IF({_HAS_REQUIRED_FIELDS}, NULL, struct(file_name, line_no, batch_no, line)) AS raw"
        parsed = materialize(
            parse_lines(archive).selectExpr(*REPORT_FIELDS, "batch_no", raw)
        )
        load_id = self.reports.next_load()
        run_concurrently(
            archive.sparkSession,
            lambda: self._insert(
                load_id, parsed.where(_HAS_REQUIRED_FIELDS).drop("raw")
            ),
            lambda: self._set_aside(parsed.where(all_not_null("raw")).select("raw.*")),
        )
        return self.reports.read(load_id).drop("received_s", "day")

    def _insert(self, load_id: int, reports: DataFrame) -> None:
        existing = self.reports.read().where(
            F.col("day").isin(collect_storage_days(reports))
        )
        new_reports = find_new_records(reports, existing, REQUIRED_FIELDS)
        self._store(
            load_id, new_reports.withColumn("received_s", F.lit(None).cast("bigint"))
        )

    def _store(self, load_id: int, reports: DataFrame) -> None:
        self.reports.append(
            load_id, reports.withColumn("day", storage_day("time_s")), ["day"]
        )

    def _set_aside(self, rejected: DataFrame) -> None:
        load_id = self.quarantine.next_load()
        if load_id:
            rejected = rejected.join(
                self.quarantine.read(), ["file_name", "line_no"], "left_anti"
            )
        self.quarantine.append(load_id, rejected)


def merge_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived uploads into a copy of the live feed, and return the inserted reports."""
    merged = MergedReports(spark, scratch_path(spark, "merged-reports"))
    merged.seed(read_reports(spark, data_dir))
    return merged.merge(read_table(spark, data_dir, "report_lines"))
