"""Replay a recorded feed through a streaming job, preserving its original deliveries."""

import threading
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from milepost.session import session_settings
from milepost.sources.files import SharedPath
from milepost.sources.lines import restore_files
from milepost.sources.scratch import scratch_path
from milepost.streaming.feeds import (
    limit_listing_parallelism,
    line_stream,
    report_stream,
    limit_partition_size,
)
from milepost.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

# A task writes directly to its delivery partitions, and sorts only if it needs more writers than this.
# A row being sorted takes over ten times its Parquet size, so input partitions are also kept small.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_COPY_LOCK = threading.Lock()


class Replay:
    """Stages recorded deliveries in ``folder`` and moves them to its inbox incrementally.

    Data with a ``line`` column is replayed as text files and other data as Parquet, ``per_step``
    deliveries at a time. Recreating a replay on the same folder resumes with the pending deliveries.
    """

    def __init__(
        self, recorded_feed: DataFrame, folder: str, per_step: int = 4
    ) -> None:
        self._spark = recorded_feed.sparkSession
        self._per_step = per_step
        self._is_text = "line" in recorded_feed.columns
        root = SharedPath(self._spark, folder)
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        self._inbox.make_folder()
        if self._waiting.exists():
            return
        with self._waiting.publishing() as temp_path:
            if self._is_text:
                restore_files(recorded_feed, str(temp_path))
            else:
                reports = recorded_feed.withColumn(
                    "delivery", recorded_feed["batch_no"]
                )
                spark = self._spark
                with _COPY_LOCK, limit_partition_size(spark), session_settings(
                    spark, _COPY_SETTINGS
                ):
                    reports.write.partitionBy("delivery").parquet(str(temp_path))

    def stream(self) -> DataFrame:
        """Stream the lines or reports that arrive in the inbox."""
        return (line_stream if self._is_text else report_stream)(
            self._spark, str(self._inbox)
        )

    def deliver(self) -> bool:
        """Move the next deliveries into the inbox. Return ``False`` if none were pending."""
        partition_names = self._still_waiting()[: self._per_step]
        for name in partition_names:
            (self._waiting / name).move_to(self._inbox / name)
        return bool(partition_names)

    def play(self, job: Job) -> Job:
        """Run a job on this replay's ``stream`` to completion, restarting it for each step."""
        with limit_listing_parallelism(self._spark):
            while self.deliver() and self._still_waiting():
                job.catch_up()
            return job.finish()

    def _still_waiting(self) -> list[str]:
        partition_col = "batch_no" if self._is_text else "delivery"
        return [
            f"{partition_col}={number}"
            for number in self._waiting.partition_numbers(partition_col)
        ]


def run_replay(
    reports: DataFrame, job_factory: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    """Create a job in a new scratch folder, replay the reports through it and return its result."""
    folder = scratch_path(reports.sparkSession, "stream")
    replay = Replay(reports, f"{folder}/replay")
    return replay.play(job_factory(replay.stream(), folder)).result()
