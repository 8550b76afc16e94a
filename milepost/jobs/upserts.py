"""Tables maintained by batch upserts, so that late-arriving reports update existing rows.

Each batch is written as one partial aggregate per key, and the aggregates are merged on read.
Batches may arrive in any order, and reapplying a batch is a no-op.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import ON_EXIT_RAMP, all_of, in_segment, all_not_null
from milepost.functions.times import window_number, window_start
from milepost.operators.joins import join_lookup
from milepost.operators.speeds import FASTEST_FIRST
from milepost.operators.tallies import (
    REPORT_COUNT_AGG,
    TIMED_SPEED_AGG,
    WHOLE_MEAN_SPEED,
    AggregateSpec,
)
from milepost.parameters import require_integers
from milepost.road import CENTRE_SEGMENT, HOUR, PERIOD, LOCATION_KEYS
from milepost.sources.days import storage_day, storage_hour
from milepost.sources.files import SharedPath
from milepost.sources.scratch import scratch_path
from milepost.sources.stored_table import MergeOnReadTable
from milepost.sources.tables import (
    REPORT_SCHEMA,
    empty_dataframe,
    read_reports,
    write_table,
)


class UpsertTable(ABC):
    """A persisted aggregate of all applied batches. Subclasses define metrics and partitioning."""

    tally: ClassVar[AggregateSpec]

    def __init__(self, spark: SparkSession, path: str, **parameters: int) -> None:
        SharedPath(spark, path).dedicate(table=type(self).__name__, **parameters)
        self._spark = spark
        schema = (
            self._changes(empty_dataframe(spark, REPORT_SCHEMA)).drop("batch_no").schema
        )
        self.stored = MergeOnReadTable(
            spark, path, schema, self._part(), self.tally.merge
        )

    def apply_batch(self, batch_no: int, reports: DataFrame) -> None:
        """Upsert the reports with the given ``batch_no``."""
        changes = self._changes(reports.where(f"batch_no = {batch_no:d}"))
        self._apply(batch_no, changes.drop("batch_no"))

    def apply_all(self, reports: DataFrame) -> None:
        """Upsert all unapplied batches sequentially, scanning the reports only once."""
        for batch_range in self._applied():
            reports = reports.where(
                ~F.col("batch_no").between(batch_range[0], batch_range[-1])
            )
        path = scratch_path(self._spark, "changes")
        changes = write_table(self._changes(reports), path, partition_by=["batch_no"])
        for batch_no in SharedPath(self._spark, path).partition_numbers("batch_no"):
            self._apply(
                batch_no, changes.where(f"batch_no = {batch_no}").drop("batch_no")
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows."""

    @abstractmethod
    def _changes(self, reports: DataFrame) -> DataFrame:
        """Compute one partial aggregate per ``batch_no`` and key."""

    @abstractmethod
    def _part(self) -> Column:
        """Return the table's partition expression."""

    def _apply(self, batch_no: int, changes: DataFrame) -> None:
        self.stored.add(batch_no, changes)

    def _applied(self) -> list[range]:
        return self.stored.batches


class ExitCountTable(UpsertTable):
    """Exit report counts per expressway and hour, with the batches that contributed to each."""

    _shown = REPORT_COUNT_AGG.plus(
        first_batch_no=("min", "batch_no"), last_batch_no=("max", "batch_no")
    )
    tally = _shown.plus(n_batches=("sum", "n_batches"))

    def read(self) -> DataFrame:
        """Return the current counts and the number of revisions to each."""
        return self.stored.read().selectExpr(
            "* EXCEPT (n_batches)", "n_batches - 1 AS n_revisions"
        )

    def _changes(self, reports: DataFrame) -> DataFrame:
        return (
            reports.where(all_of(ON_EXIT_RAMP, all_not_null("time_s", "xway")))
            .groupBy("batch_no", window_start(HOUR), "xway")
            .agg(*self._shown.aggregates(), *alias_columns(n_batches="1L"))
        )

    def _part(self) -> Column:
        return storage_day("window_start")


class SegmentSpeedTable(UpsertTable):
    """Integer hourly average speed per vehicle in one segment, flagging each period's fastest.

    A small secondary table holds the fastest vehicle per hour. A batch recomputes only the hours
    it affects, and each period's fastest vehicle is selected from its ten hourly results.
    """

    tally = TIMED_SPEED_AGG.plus(last_batch_no=("max", "batch_no"))

    def __init__(self, spark: SparkSession, path: str, segment: int) -> None:
        require_integers(segment=segment)
        self._segment = segment
        super().__init__(spark, path, segment=segment)
        schema = self._lead((), 0).schema
        merge_latest = AggregateSpec(lead=("max", "lead")).merge
        day = storage_day("window_start")
        self._leaders = MergeOnReadTable(
            spark, f"{path}/leaders", schema, day, merge_latest
        )

    def read(self) -> DataFrame:
        """Return the current averages, with ``is_fastest`` set on one row per period."""
        period = window_number(PERIOD, "first_time").alias("period")
        hourly_fastest = self._leaders.read().selectExpr(
            "lead.rank", "lead.rank.first_time"
        )
        period_fastest = hourly_fastest.groupBy(period).agg(
            *alias_columns(winner="min(rank)")
        )
        averages = self._averages(None).select("*", period)
        return join_lookup(averages, period_fastest, ["period"], "left").selectExpr(
            "window_start",
            "vid",
            "first_time",
            "n_reports",
            "avg_speed",
            "last_batch_no",
            f"winner <=> {FASTEST_FIRST} AS is_fastest",
        )

    def _changes(self, reports: DataFrame) -> DataFrame:
        return (
            reports.where(
                all_of(in_segment(self._segment), all_not_null("time_s", "vid", "spd"))
            )
            .groupBy("batch_no", window_start(HOUR), "vid")
            .agg(*self.tally.aggregates())
        )

    def _part(self) -> Column:
        return storage_hour("window_start")

    def _apply(self, batch_no: int, changes: DataFrame) -> None:
        super()._apply(batch_no, changes)
        revision = sum(map(len, self._applied()))
        self._leaders.add(batch_no, self._lead(self.stored.parts_of(changes), revision))

    def _applied(self) -> list[range]:
        return self._leaders.batches

    def _averages(self, hours: Collection[str] | None) -> DataFrame:
        return self.stored.read(hours).selectExpr(
            "*", f"{WHOLE_MEAN_SPEED} AS avg_speed"
        )

    def _lead(self, hours: Collection[str], revision: int) -> DataFrame:
        fastest_expr = f"struct({revision}L AS revision, min({FASTEST_FIRST}) AS rank)"
        return (
            self._averages(hours)
            .groupBy("window_start")
            .agg(*alias_columns(lead=fastest_expr))
        )


class LastPositionTable(UpsertTable):
    """The latest report per vehicle by event time, so late data never overwrites newer data."""

    tally = REPORT_COUNT_AGG.plus(
        latest=("max", "struct(time_s, received_s, xway, dir, seg, spd)")
    )

    def read(self) -> DataFrame:
        """Return the last known position of each vehicle."""
        latest_cols = (f"latest.{name}" for name in ("time_s", *LOCATION_KEYS, "spd"))
        return self.stored.read().select("vid", *latest_cols, *REPORT_COUNT_AGG.names)

    def _changes(self, reports: DataFrame) -> DataFrame:
        valid_reports = reports.where(all_not_null("vid", "time_s", *LOCATION_KEYS))
        return valid_reports.groupBy("batch_no", "vid").agg(*self.tally.aggregates())

    def _part(self) -> Column:
        return F.lit("fleet")


def _replay_batches(table: UpsertTable, reports: DataFrame) -> DataFrame:
    table.apply_all(reports)
    return table.read()


def upsert_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed's batches into a new table of hourly exit counts."""
    table = ExitCountTable(spark, scratch_path(spark, "exit-counts"))
    return _replay_batches(table, read_reports(spark, data_dir))


def upsert_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed's batches into a new table of hourly central-segment average speeds."""
    table = SegmentSpeedTable(
        spark, scratch_path(spark, "segment-speeds"), CENTRE_SEGMENT
    )
    return _replay_batches(table, read_reports(spark, data_dir))


def upsert_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed's batches into a new table of last known positions."""
    table = LastPositionTable(spark, scratch_path(spark, "last-positions"))
    return _replay_batches(table, read_reports(spark, data_dir))
