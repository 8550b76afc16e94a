"""Base class for streaming jobs: checkpoint and table storage, and ongoing or catch-up runs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from milepost.session import is_local, session_settings
from milepost.sources.files import SharedPath

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# State grows with the number of vehicles, so keep it off-heap and use changelog checkpointing.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted disk, the default checkpoint file manager spawns several shell processes per rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """One or more streaming queries that persist all their state in ``folder``.

    To resume after a stop, recreate the job with the same stream and folder. Reusing the folder
    with different ``parameters`` is an error.
    """

    def __init__(self, stream: DataFrame, folder: str, **parameters: object) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        SharedPath(self.spark, folder).dedicate(job=type(self).__name__, **parameters)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, in dependency order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(self, interval: str = "0 seconds") -> list[StreamingQuery]:
        """Start and return the queries, which run until they are stopped."""
        return [
            self._start(name, writer.trigger(processingTime=interval))
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> Self:
        """Process all available data, then stop."""
        for name, writer in self.writers().items():
            with stopping(
                self._start(name, writer.trigger(availableNow=True))
            ) as query:
                query.awaitTermination()
        return self

    def finish(self) -> Self:
        """Like ``catch_up``, but also flush any pending output because the input has ended."""
        return self.catch_up()

    def _append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to a table in the job's folder."""
        return df.writeStream.format("parquet").option("path", self._table_path(table))

    def _appended(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the rows that ``_append_to`` has written to the table so far."""
        return self.spark.read.schema(schema).parquet(self._table_path(table))

    def _table_path(self, table: str) -> str:
        path = SharedPath(self.spark, self.folder) / table
        path.make_folder()
        return str(path)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = SharedPath(self.spark, self.folder) / f"checkpoints/{name}"
        defaults = _DEFAULTS | (
            _MOUNTED_DISK_DEFAULTS if checkpoint.scheme == "file" else {}
        )
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        if is_local(self.spark):
            # Each state partition costs a task and a commit in every micro-batch, even when empty.
            cores = self.spark.sparkContext.defaultParallelism
            settings[_SHUFFLE_PARTITIONS_KEY] = str(
                min(int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), cores)
            )
        # A query copies the session's settings when it starts, so they can be restored immediately.
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.option("checkpointLocation", str(checkpoint)).start()


def scale_shuffle_partitions(micro_batch: DataFrame) -> AbstractContextManager[None]:
    """Temporarily use at least as many shuffle partitions as the micro-batch has input partitions.

    Otherwise a stream keeps its initial partition count, regardless of the backlog size. Only the
    query's own copy of the session is changed.
    """
    spark = micro_batch.sparkSession
    n_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), micro_batch.rdd.getNumPartitions()
    )
    return session_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)})


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the context exits, even on an exception."""
    try:
        yield query
    finally:
        query.stop()
