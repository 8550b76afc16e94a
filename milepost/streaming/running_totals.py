"""Windowed totals that include every report, however late it arrives.

Windows never close, so Spark's state store would grow without bound. The totals are kept in a stored
table instead, to which each micro-batch appends partial aggregates without reading existing ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.predicates import is_valid_traffic_report
from milepost.operators.tallies import N_REPORTS, REPORT_COUNT_AGG, AggregateSpec
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_multiple
from milepost.plans.standard import EXIT_JOB
from milepost.road import HOUR, LOCATION_KEYS, REPORT_FIELDS
from milepost.sources.days import storage_day
from milepost.sources.scratch import cached
from milepost.sources.stored_table import DistinctTable, MergeOnReadTable
from milepost.sources.tables import bigint_schema, read_reports
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import run_replay

_SPEED_TALLY = AggregateSpec(
    n_reports=N_REPORTS, speed_sum=("sum", "spd"), min_speed=("min", "spd")
)


def _window_table(
    spark: SparkSession, path: str, agg_spec: AggregateSpec, *keys: str
) -> MergeOnReadTable:
    schema = bigint_schema("window_start", *keys, *agg_spec.names)
    return MergeOnReadTable(
        spark, path, schema, storage_day("window_start"), agg_spec.merge
    )


class SlidingSpeedStream(StreamJob):
    """Maintains each location's mean and minimum speed over windows that slide by ``step_seconds``."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        window_seconds: int = 900,
        step_seconds: int = 300,
    ) -> None:
        require_multiple(step_seconds, window_seconds=window_seconds)
        super().__init__(
            stream, folder, window_seconds=window_seconds, step_seconds=step_seconds
        )
        self._window_seconds = window_seconds
        self._step_seconds = step_seconds
        self.table = _window_table(
            self.spark, f"{folder}/speeds", _SPEED_TALLY, *LOCATION_KEYS
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer over the reports from travel lanes."""
        traffic = self.stream.where(
            is_valid_traffic_report("time_s", *LOCATION_KEYS)
        ).select("time_s", *LOCATION_KEYS, "spd")
        return {"speeds": traffic.writeStream.foreachBatch(self._add)}

    def result(self) -> DataFrame:
        """Return the current aggregates for every window."""
        return self.table.read().selectExpr(
            "window_start",
            *LOCATION_KEYS,
            "n_reports",
            "speed_sum / n_reports AS avg_speed",
            "min_speed",
        )

    def _add(self, reports: DataFrame, batch_id: int) -> None:
        # Aggregate each step once, then explode the aggregates, not the raw reports, into windows.
        step = self._step_seconds
        offsets_expr = (
            f"explode(sequence(0L, {self._window_seconds - step}, {step})) AS lead"
        )
        partial_aggregates = (
            aggregate_windows(reports, step, LOCATION_KEYS, _SPEED_TALLY.aggregates())
            .selectExpr("*", offsets_expr)
            .selectExpr(
                "try_subtract(window_start, lead) AS window_start",
                *LOCATION_KEYS,
                *_SPEED_TALLY.names,
            )
        )
        self.table.add(batch_id, _SPEED_TALLY.merge(partial_aggregates))


class DistinctExitStream(StreamJob):
    """Maintains hourly counts of deduplicated exit reports per expressway.

    Duplicates are detected after any delay, so a second table stores every distinct exit report.
    """

    def __init__(self, stream: DataFrame, folder: str) -> None:
        super().__init__(stream, folder)
        self._seen = DistinctTable(self.spark, f"{folder}/seen", REPORT_FIELDS)
        self.table = _window_table(
            self.spark, f"{folder}/counts", REPORT_COUNT_AGG, "xway"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer over the exit reports."""
        exits = self.stream.where(EXIT_JOB.kept).select(*REPORT_FIELDS)
        return {"counts": exits.writeStream.foreachBatch(self._add)}

    def result(self) -> DataFrame:
        """Return the current hourly counts."""
        return self.table.read()

    def _add(self, reports: DataFrame, batch_id: int) -> None:
        with cached(reports), cached(self._seen.new_among(reports)) as new_reports:
            counts = aggregate_windows(
                new_reports, HOUR, ["xway"], REPORT_COUNT_AGG.aggregates()
            )
            # Write counts first: if the job stops between writes, a retry still sees the reports as new.
            self.table.add(batch_id, counts)
            self._seen.add(batch_id, new_reports)


def stream_sliding_segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return segment speeds over 15-minute windows that slide by five minutes."""
    return run_replay(read_reports(spark, data_dir), SlidingSpeedStream)


def stream_distinct_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return hourly exit counts, excluding duplicate reports."""
    return run_replay(read_reports(spark, data_dir), DistinctExitStream)
