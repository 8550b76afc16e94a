"""Warnings for moving vehicles approaching a location where another vehicle recently stopped.

Joining reports to all nearby standstills would be quadratic in traffic volume. The two vehicles
received first are enough to tell whether any other vehicle's report arrived in time, so standstills
are limited to two per location, second and delivery. They are then collected into a bounded array
per location and time bucket, and each report joins one such array for each segment ahead of it.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import VALID_ROAD_REPORT
from milepost.functions.roads import upstream_segments
from milepost.parameters import require_positive
from milepost.road import HOUR, LOCATION_KEYS
from milepost.sources.days import collect_storage_hours, storage_hour
from milepost.sources.scratch import cached
from milepost.sources.stored_table import DistinctTable, MergeOnReadTable
from milepost.sources.tables import bigint_schema, read_reports
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import run_replay

_EVENT_KEYS = (*LOCATION_KEYS, "time_s", "batch_no")
_OBSERVATION_COLUMNS = (*_EVENT_KEYS, "vid", "received_s")
_WARNING_COLUMNS = ("vid", "time_s", *LOCATION_KEYS, "blocked_seg")
_HOURS_SCHEMA = pa.schema({"time_s": pa.int64()})


class StandstillWarningStream(StreamJob):
    """Appends one deduplicated warning per moving report and blocked segment ahead of it.

    A segment is blocked if another vehicle reported speed 0 there, in the same direction, at most
    ``within_seconds`` earlier, and that report was neither received nor delivered after this one.
    No report is dropped as late. Deliveries must arrive in order, but may span micro-batches:
    moving reports are partitioned by delivery, so a standstill in a later part still matches them.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        within_seconds: int = 60,
        segments_ahead: int = 4,
    ) -> None:
        require_positive(within_seconds=within_seconds, segments_ahead=segments_ahead)
        super().__init__(
            stream, folder, within_seconds=within_seconds, ahead=segments_ahead
        )
        self._within = within_seconds
        self._ahead = segments_ahead
        schema = bigint_schema(*_OBSERVATION_COLUMNS)
        hour = storage_hour("time_s")
        self._standstills = MergeOnReadTable(
            self.spark, f"{folder}/standstills", schema, hour
        )
        self._moving = MergeOnReadTable(
            self.spark, f"{folder}/moving", schema, F.col("batch_no")
        )
        self._warnings = DistinctTable(
            self.spark, f"{folder}/warnings", _WARNING_COLUMNS, ["batch_no"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the single writer, which processes valid reports from travel lanes."""
        valid_reports = self.stream.where(VALID_ROAD_REPORT).select(
            *_OBSERVATION_COLUMNS, "spd"
        )
        return {"warnings": valid_reports.writeStream.foreachBatch(self._warn)}

    def result(self) -> DataFrame:
        """Return the warnings so far, each with the first ``batch_no`` that triggered it."""
        return self._warnings.read()

    def _warn(self, reports: DataFrame, batch_id: int) -> None:
        """Store the micro-batch and collect its storage hours in one scan, and add its warnings."""
        if self._moving.holds(batch_id):
            return
        is_moving = F.col("spd") > 0
        observation = Observation()
        hour_starts = F.collect_set(F.when(is_moving, storage_hour("time_s") * HOUR))
        observed = reports.observe(observation, hour_starts.alias("time_s"))
        with self._moving.sifting(batch_id, observed, is_moving) as (moving, stopped):
            hours = self.spark.createDataFrame(pa.table(observation.get, _HOURS_SCHEMA))
            self._add_warnings(batch_id, moving, stopped, hours)

    def _add_warnings(
        self, batch_id: int, moving: DataFrame, stopped: DataFrame, hours: DataFrame
    ) -> None:
        """Store the micro-batch's standstills and append any new warnings.

        ``hours`` holds the start time of each storage hour that contains a moving report.
        """
        self._standstills.add(batch_id, _keep_first_two_vehicles(stopped))
        candidate_standstills = self._standstills.read(
            collect_storage_hours(hours, before=self._within)
        )
        previous_moving = self._moving.read(self._moving.parts_of(stopped))
        warnings_df = (
            self._meet(moving, candidate_standstills)
            .unionByName(self._meet(previous_moving, _keep_first_two_vehicles(stopped)))
            .groupBy(*_WARNING_COLUMNS)
            .agg(*alias_columns(batch_no="min(batch_no)"))
        )
        with cached(warnings_df):
            self._warnings.add(batch_id, self._warnings.new_among(warnings_df))

    def _meet(self, moving: DataFrame, standstills: DataFrame) -> DataFrame:
        """Join moving reports to standstills ahead, with one row per report and ``blocked_seg``."""
        bucket_sql = f"time_s div {self._within}"
        blockages = (
            standstills.selectExpr(
                "*", f"explode(array({bucket_sql}, try_add({bucket_sql}, 1))) AS slot"
            )
            .groupBy(*LOCATION_KEYS, "slot")
            .agg(
                *alias_columns(
                    blockers="collect_list(struct(vid, time_s, batch_no, received_s))"
                )
            )
            .withColumn("blocked_seg", F.col("seg"))
            .withColumn("seg", F.explode(upstream_segments(self._ahead)))
        )
        should_warn = f"""other.vid != vid AND time_s - other.time_s BETWEEN 1 AND {self._within}
                    AND other.batch_no <= batch_no AND other.received_s <= received_s"""
        # Force a sort-merge join: Spark estimates the size of exploded rows from their compressed
        # files, and would broadcast far too many.
        bucketed = moving.withColumn("slot", F.expr(bucket_sql))
        joined = bucketed.join(blockages.hint("merge"), [*LOCATION_KEYS, "slot"])
        return joined.where(f"exists(blockers, other -> {should_warn})").drop(
            "slot", "blockers"
        )


def _keep_first_two_vehicles(standstills: DataFrame) -> DataFrame:
    arrival_window = Window.partitionBy(*_EVENT_KEYS).orderBy("received_s", "vid")
    return (
        standstills.groupBy(*_EVENT_KEYS, "vid")
        .agg(*alias_columns(received_s="min(received_s)"))
        .withColumn("rank", F.row_number().over(arrival_window))
        .where("rank <= 2")
        .drop("rank")
    )


def stream_standstill_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn the replayed feed's vehicles of standstills up to four segments ahead of them."""
    return run_replay(read_reports(spark, data_dir), StandstillWarningStream)
