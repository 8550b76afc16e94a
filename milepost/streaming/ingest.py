"""Continuous ingestion of report files, loading each line exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from milepost.jobs.ingest import ReportStore
from milepost.sources.lines import number_lines
from milepost.sources.tables import read_table
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import run_replay


class IngestStream(StreamJob):
    """Ingests a ``line_stream`` into a dedicated ``store``, one load per micro-batch."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        super().__init__(stream, folder)
        self.store = ReportStore(self.spark, folder)

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return a single writer that populates the typed table, the quarantine and the manifest."""
        return {"ingest": self.stream.writeStream.foreachBatch(self._load)}

    def result(self) -> DataFrame:
        """Return the manifest of the files loaded so far."""
        return self.store.manifest()

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        self.store.load(batch_id, number_lines(lines))


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived uploads as text files, ingest them and return the manifest."""
    return run_replay(read_table(spark, data_dir, "report_lines"), IngestStream)
