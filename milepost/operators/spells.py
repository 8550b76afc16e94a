"""Sessionization: grouping each key's reports into sessions separated by an inactivity gap."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.times import window_start
from milepost.parameters import require_positive


@dataclass(frozen=True)
class SessionSpec:
    """The keys, maximum gap between consecutive reports, and measures that define a session.

    Each measure is a pair of SQL aggregates: one over reports, and one that combines the measure's
    values when sessions are merged. A session row has the keys, ``start_s``, ``end_s`` and the
    measures.
    """

    keys: tuple[str, ...]
    gap_seconds: int
    measures: Mapping[str, tuple[str, str]]

    def __post_init__(self) -> None:
        require_positive(gap_seconds=self.gap_seconds)

    def pieces(self, reports: DataFrame) -> DataFrame:
        """Build partial sessions to merge later, one per key and window of ``gap_seconds``.

        Such a window cannot contain a session break, so a plain aggregation is enough. It reduces
        even the most skewed key to at most one row per window.
        """
        report_aggs = {
            name: report_expr for name, (report_expr, _) in self.measures.items()
        }
        return (
            reports.groupBy(*self.keys, window_start(self.gap_seconds))
            .agg(
                *alias_columns(
                    start_s="min(time_s)", end_s="max(time_s)", **report_aggs
                )
            )
            .drop("window_start")
        )

    def join(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``gap_seconds`` apart."""
        key_window = Window.partitionBy(*self.keys).orderBy("start_s", "end_s")
        max_prior_end = F.max("end_s").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.expr(f"start_s > try_add(reach, {self.gap_seconds})")
        merge_aggs = {
            name: merge_expr for name, (_, merge_expr) in self.measures.items()
        }
        return (
            sessions.withColumn("reach", max_prior_end)
            .withColumn("spell", F.count_if(is_new_session).over(key_window))
            .groupBy(*self.keys, "spell")
            .agg(
                *alias_columns(start_s="min(start_s)", end_s="max(end_s)", **merge_aggs)
            )
            .drop("spell")
        )
