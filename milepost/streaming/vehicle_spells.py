"""Streaming sessionization per vehicle: reporting sessions and standstills.

An arbitrarily late report can extend a session or merge two. Spark's session windows would drop it
once the watermark has passed, so sessions are persisted in a state table and merged there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.predicates import IN_TRAVEL_LANE, all_of, all_not_null
from milepost.operators.spells import SessionSpec
from milepost.operators.tallies import AggregateSpec
from milepost.parameters import require_positive
from milepost.road import MAX_JOURNEY_SECONDS
from milepost.sources.days import collect_storage_hours, storage_hour
from milepost.sources.scratch import cached
from milepost.sources.stored_table import DistinctTable, MergeOnReadTable
from milepost.sources.tables import empty_dataframe, read_reports
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import run_replay

_N_REPORTS = ("count(*)", "sum(n_reports)")
_POSITION_KEYS = ("vid", "xway", "dir", "pos")
_LONG_SESSIONS = "long"


class SessionWindowStream(StreamJob):
    """Maintains sessions partitioned by start hour, with a separate partition for rare long ones.

    Each micro-batch reads only the sessions for its own keys in the hours it can affect. It writes
    new sessions with a ``sign`` of 1 and retracts the sessions they replace with a ``sign`` of -1.
    """

    def __init__(
        self, stream: DataFrame, folder: str, spells: SessionSpec, **parameters: int
    ) -> None:
        super().__init__(stream, folder, gap_seconds=spells.gap_seconds, **parameters)
        self._spells = spells
        schema = _with_sign(
            spells.pieces(empty_dataframe(self.spark, stream.schema)), 1
        ).schema
        is_short = F.try_subtract("end_s", "start_s") <= MAX_JOURNEY_SECONDS
        partition = F.when(is_short, storage_hour("start_s").cast("string")).otherwise(
            _LONG_SESSIONS
        )
        self.table = MergeOnReadTable(
            self.spark, f"{folder}/spells", schema, partition, _compute_net_changes
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the single writer, which merges each micro-batch into the stored sessions."""
        return {"spells": self.stream.writeStream.foreachBatch(self._extend)}

    def result(self) -> DataFrame:
        """Return all sessions so far, including those that may still be extended."""
        return self.table.read().drop("sign")

    def _extend(self, reports: DataFrame, batch_id: int) -> None:
        gap = self._spells.gap_seconds
        with cached(self._spells.pieces(reports)) as partial_sessions:
            hours = collect_storage_hours(
                partial_sessions, "start_s", "end_s", gap + MAX_JOURNEY_SECONDS, gap
            )
            keys = partial_sessions.select(*self._spells.keys)
            existing = self.table.read([*hours, _LONG_SESSIONS], keys).drop("sign")
            merged = self._spells.join(partial_sessions.unionByName(existing))
            self.table.add(
                batch_id,
                _compute_net_changes(
                    _with_sign(merged, 1).unionByName(_with_sign(existing, -1))
                ),
            )


def _with_sign(spells: DataFrame, sign: int) -> DataFrame:
    return spells.withColumn("sign", F.lit(sign).cast("bigint"))


def _compute_net_changes(spells: DataFrame) -> DataFrame:
    return AggregateSpec(sign=("sum", "sign")).merge(spells).where("sign != 0")


class SessionStream(SessionWindowStream):
    """Computes speed statistics per vehicle session, split at gaps longer than ``gap_seconds``."""

    def __init__(self, stream: DataFrame, folder: str, gap_seconds: int = 300) -> None:
        measures = {
            "n_reports": _N_REPORTS,
            "speed_sum": ("sum(double(spd))", "sum(speed_sum)"),
            "max_speed": ("max(spd)", "max(max_speed)"),
        }
        required_columns = ("vid", "time_s", "spd")
        reports = stream.where(all_not_null(*required_columns)).select(
            *required_columns
        )
        super().__init__(reports, folder, SessionSpec(("vid",), gap_seconds, measures))

    def result(self) -> DataFrame:
        """Return all sessions so far, including those that may still be extended."""
        sessions = self.table.read().withColumn(
            "avg_speed", F.expr("speed_sum / n_reports")
        )
        return sessions.select(
            "vid", "start_s", "end_s", "n_reports", "avg_speed", "max_speed"
        )


class StandstillStream(SessionWindowStream):
    """Raises alerts for vehicles that repeatedly report speed 0 at one position in a travel lane.

    A standstill is a session of distinct report times at most ``gap_seconds`` apart. It raises an
    alert at the time of report number ``alert_after``.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        gap_seconds: int = 60,
        alert_after: int = 4,
    ) -> None:
        require_positive(alert_after=alert_after)
        self._alert_after = alert_after
        first_times = (
            f"slice(sort_array(collect_list(time_s)), 1, {alert_after})",
            f"slice(sort_array(flatten(collect_list(first_times))), 1, {alert_after})",
        )
        is_stopped = all_of(
            "spd = 0", IN_TRAVEL_LANE, all_not_null("time_s", *_POSITION_KEYS)
        )
        reports = stream.where(is_stopped).select(*_POSITION_KEYS, "time_s")
        measures = {"n_reports": _N_REPORTS, "first_times": first_times}
        session_spec = SessionSpec(_POSITION_KEYS, gap_seconds, measures)
        super().__init__(reports, folder, session_spec, alert_after=alert_after)
        self._seen = DistinctTable(self.spark, f"{folder}/seen", reports.columns)

    def result(self) -> DataFrame:
        """Return the alerts so far, including those whose standstills may still be extended."""
        alert_time_sql = f"element_at(first_times, {self._alert_after}) AS alert_s"
        return (
            self.table.read()
            .where(F.col("n_reports") >= self._alert_after)
            .selectExpr(
                *_POSITION_KEYS, "start_s", alert_time_sql, "end_s", "n_reports"
            )
        )

    def _extend(self, reports: DataFrame, batch_id: int) -> None:
        with cached(reports), cached(self._seen.new_among(reports)) as new_reports:
            # Write sessions first: after a crash in between, a retry still sees the reports as new.
            super()._extend(new_reports, batch_id)
            self._seen.add(batch_id, new_reports)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the replayed feed by vehicle, splitting at gaps longer than five minutes."""
    return run_replay(read_reports(spark, data_dir), SessionStream)


def stream_stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles in the replayed feed that stopped in a travel lane for four or more reports."""
    return run_replay(read_reports(spark, data_dir), StandstillStream)
