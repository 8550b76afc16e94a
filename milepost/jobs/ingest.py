"""Ingest raw report lines into a typed table and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.predicates import all_not_null
from milepost.functions.times import window_start
from milepost.operators.parsing import explain_rejections, parse_lines
from milepost.operators.tallies import AggregateSpec
from milepost.road import HOUR, REPORT_FIELDS, REQUIRED_FIELDS
from milepost.sources.append_table import AppendTable
from milepost.sources.days import storage_day
from milepost.sources.files import SharedPath
from milepost.sources.lines import read_lines, read_new_files, steady_splits
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import bigint_schema, table_path, write_table

_TYPED_COLUMNS = ("line_no", *REPORT_FIELDS, "window_start")
_LINE_SCHEMA = f"file_name STRING, {bigint_schema(*_TYPED_COLUMNS)}, line STRING, accepted BOOLEAN, day BIGINT"
_FILE_STATS_AGG = AggregateSpec(
    n_lines=("sum", "1L"),
    n_accepted=("sum", "IF(accepted, 1L, 0L)"),
    n_rejected=("sum", "IF(accepted, 0L, 1L)"),
    min_time=("min", "IF(accepted, time_s, NULL)"),
    max_time=("max", "IF(accepted, time_s, NULL)"),
)


class ReportStore:
    """Stores typed reports, quarantined lines and a manifest of their source files.

    Accepted and rejected lines are two partitions of one table under ``lines``. A load therefore
    parses its input once, needs no shuffle, and commits both partitions atomically. Reports are
    further partitioned by day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._lines = AppendTable(spark, f"{path}/lines", _LINE_SCHEMA)
        self._files = AppendTable(
            spark,
            f"{path}/manifest",
            f"file_name STRING, {bigint_schema(*_FILE_STATS_AGG.names)}",
        )

    def load_new_files(self, input_path: str, *, strict: bool = False) -> None:
        """Load the files under ``input_path`` that are not yet in the manifest."""
        spark = self._spark
        load_id = self._lines.next_load()
        with steady_splits(spark):
            if not load_id:
                self.load(load_id, read_lines(spark, input_path), strict=strict)
            elif not (
                lines := read_new_files(spark, input_path, self.manifest())
            ).isEmpty():
                self.load(load_id, lines, strict=strict)

    def load(self, load_id: int, lines: DataFrame, *, strict: bool = False) -> None:
        """Append the lines under ``load_id``, unless that load already exists.

        With ``strict``, a malformed line fails the load and nothing is committed.
        """
        parsed = parse_lines(lines, insist_on=REQUIRED_FIELDS if strict else ())
        is_accepted = F.expr(all_not_null(*REQUIRED_FIELDS))
        classified = parsed.select(
            "file_name",
            "line_no",
            *REPORT_FIELDS,
            window_start(HOUR),
            F.when(~is_accepted, F.col("line")).alias("line"),
            is_accepted.alias("accepted"),
            F.when(is_accepted, storage_day("time_s")).alias("day"),
        )
        self._lines.append(load_id, classified, partition_by=("accepted", "day"))
        self._complete_manifest()

    def reports(
        self, from_s: int | None = None, until_s: int | None = None
    ) -> DataFrame:
        """Return the typed reports from ``from_s`` (inclusive) to ``until_s`` (exclusive).

        Partition pruning limits the scan to days that overlap the range.
        """
        reports = self._lines.read().where("accepted")
        day, time = F.col("day"), F.col("time_s")
        if from_s is not None:
            reports = reports.where(
                (day >= storage_day(f"{from_s:d}")) & (time >= from_s)
            )
        if until_s is not None:
            reports = reports.where(
                (day <= storage_day(f"{until_s - 1:d}")) & (time < until_s)
            )
        return reports.select("file_name", *_TYPED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file names and line numbers."""
        return (
            self._lines.read()
            .where("NOT accepted")
            .select("file_name", "line_no", "line")
        )

    def manifest(self) -> DataFrame:
        """Return total, accepted and rejected line counts and the time range per loaded file."""
        self._complete_manifest()
        return _FILE_STATS_AGG.merge(self._files.read())

    def _complete_manifest(self) -> None:
        """Add file stats for loads missing from the manifest, including interrupted runs."""
        for load_id in set(self._lines.loads()) - set(self._files.loads()):
            file_stats = (
                self._lines.read(load_id)
                .groupBy("file_name")
                .agg(*_FILE_STATS_AGG.aggregates())
            )
            self._files.append(load_id, file_stats)


def run_ingest(
    spark: SparkSession, input_path: str, store_path: str, *, strict: bool = False
) -> ReportStore:
    """Incrementally load new files under ``input_path`` into the store at ``store_path``."""
    SharedPath(spark, store_path).dedicate(job="run_ingest")
    store = ReportStore(spark, store_path)
    store.load_new_files(input_path, strict=strict)
    return store


def run_rejection_report(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return a table of rejected lines, each with its first parse error."""
    with steady_splits(spark):
        return write_table(
            explain_rejections(read_lines(spark, input_path)), quarantine_path
        )


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived uploads into a new store and return its typed reports."""
    archive = table_path(data_dir, "report_lines")
    return run_ingest(spark, archive, scratch_path(spark, "report-store")).reports()


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed line in the archived uploads with its rejection reason."""
    archive = table_path(data_dir, "report_lines")
    return run_rejection_report(spark, archive, scratch_path(spark, "quarantine"))
