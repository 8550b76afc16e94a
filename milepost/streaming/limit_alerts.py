"""Alerts for individual reports that are far above the posted speed limit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from milepost.functions.predicates import VALID_SPEED, all_of, all_not_null
from milepost.plans.enforcement import with_posted_limit
from milepost.sources.scratch import cached
from milepost.sources.stored_table import DistinctTable
from milepost.sources.tables import read_reports, read_table
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import run_replay

_REPORT_COLUMNS = ("vid", "time_s", "xway", "seg", "spd")


class LimitAlertStream(StreamJob):
    """Appends one alert per distinct report that is more than ``tolerance`` mph above its limit.

    The limit is the one in effect at the report's event time, however late the report arrives.
    Deduplication runs after the filter, so only the alerts themselves need to be stored.
    """

    def __init__(
        self, stream: DataFrame, folder: str, limits: DataFrame, tolerance: int = 20
    ) -> None:
        super().__init__(stream, folder, tolerance=tolerance)
        reports = stream.where(
            all_of(all_not_null(*_REPORT_COLUMNS), VALID_SPEED)
        ).select(*_REPORT_COLUMNS)
        self._offences = with_posted_limit(reports, limits).where(
            f"excess > {tolerance:d}"
        )
        self._alerts = DistinctTable(
            self.spark, f"{folder}/alerts", self._offences.columns
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer that joins the stream to the limits and appends new alerts."""
        return {"alerts": self._offences.writeStream.foreachBatch(self._raise_alerts)}

    def result(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerts.read()

    def _raise_alerts(self, offences: DataFrame, batch_id: int) -> None:
        with cached(offences):
            self._alerts.add(batch_id, self._alerts.new_among(offences))


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the reports that are more than 20 mph above the posted limit."""
    limits = read_table(spark, data_dir, "posted_limits")
    return run_replay(
        read_reports(spark, data_dir), partial(LimitAlertStream, limits=limits)
    )
