"""Match entries to exits on a stream where they can arrive in either order and with any delay.

A stream-stream join would pair an entry with every exit in the time range, which for a shared
vehicle ID is most of the feed, and could not retract a match. Instead, each entry looks up its next
exit in event-time order, and a stored table holds the best match so far. A micro-batch reads only
its own vehicles' events for the hours in range, and writes only new events and improved matches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    ON_ENTRY_RAMP,
    ON_EXIT_RAMP,
    ON_RAMP,
    all_of,
    all_not_null,
)
from milepost.operators.ordered import Ordering, with_preceding_aggregates
from milepost.operators.tallies import AggregateSpec
from milepost.parameters import require_positive
from milepost.road import MAX_JOURNEY_SECONDS
from milepost.sources.days import collect_storage_hours, storage_hour
from milepost.sources.scratch import cached
from milepost.sources.stored_table import MergeOnReadTable
from milepost.sources.tables import bigint_schema, read_reports
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import run_replay

_EVENT_COLUMNS = ("vid", "time_s", "lane", "xway", "seg")
_EXIT_TYPE = f"STRUCT<{bigint_schema('time_s', 'xway', 'seg')}>"
_SCHEMA = f"{bigint_schema(*_EVENT_COLUMNS)}, next_exit {_EXIT_TYPE}"
# A report's age is the bitwise NOT of its time, which reverses the sort order and cannot overflow.
_LATEST_FIRST = Ordering(("vid",), "age")
_BEST_MATCH = AggregateSpec(next_exit=("min", "next_exit"))


class RampMatchStream(StreamJob):
    """Maintains a table of distinct ramp reports, matching each entry to its vehicle's next exit."""

    def __init__(
        self, stream: DataFrame, folder: str, within_seconds: int = MAX_JOURNEY_SECONDS
    ) -> None:
        require_positive(within_seconds=within_seconds)
        super().__init__(stream, folder, within_seconds=within_seconds)
        self._within_seconds = within_seconds
        self.table = MergeOnReadTable(
            self.spark,
            f"{folder}/ramps",
            _SCHEMA,
            storage_hour("time_s"),
            _BEST_MATCH.merge,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer over the ramp reports."""
        events = self.stream.where(
            all_of(ON_RAMP, all_not_null(*_EVENT_COLUMNS))
        ).select(*_EVENT_COLUMNS)
        return {"matches": events.writeStream.foreachBatch(self._add)}

    def result(self) -> DataFrame:
        """Return one row per entry so far; the exit columns are null for unmatched entries."""
        return (
            self.table.read()
            .where(ON_ENTRY_RAMP)
            .selectExpr(
                "vid",
                "time_s AS entry_s",
                "xway AS entry_xway",
                "seg AS entry_seg",
                "next_exit.time_s AS exit_s",
                "next_exit.xway AS exit_xway",
                "next_exit.seg AS exit_seg",
                "next_exit.time_s - time_s AS duration_s",
            )
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        within_seconds = self._within_seconds
        with cached(events):
            hours = collect_storage_hours(
                events, before=within_seconds, after=within_seconds
            )
            stored_events = self.table.read(hours, events.select("vid")).withColumn(
                "is_old", F.lit(True)
            )
            combined_events = stored_events.unionByName(
                events, allowMissingColumns=True
            )
            self.table.add(batch_id, self._changes(combined_events))

    def _changes(self, events: DataFrame) -> DataFrame:
        distinct_events = events.groupBy(*_EVENT_COLUMNS).agg(
            *alias_columns(
                stored_exit="min(next_exit)",
                is_new="max(is_old) IS NULL",
                age="~time_s",
            )
        )
        exit_report = f"IF({ON_EXIT_RAMP}, struct(time_s, xway, seg), NULL)"
        in_time_range = f"try_subtract(found.time_s, time_s) <= {self._within_seconds}"
        # The stored match may be in an hour partition that was not read, so keep it as a candidate.
        best_match = (
            f"least(stored_exit, IF({ON_ENTRY_RAMP} AND {in_time_range}, found, NULL))"
        )
        return (
            with_preceding_aggregates(
                distinct_events, _LATEST_FIRST, found=("min", exit_report)
            )
            .withColumn("next_exit", F.expr(best_match))
            .where("is_new OR next_exit IS DISTINCT FROM stored_exit")
            .select(*_EVENT_COLUMNS, "next_exit")
        )


def stream_entry_exit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and match each entry to the same vehicle's next exit within two hours."""
    return run_replay(read_reports(spark, data_dir), RampMatchStream)
