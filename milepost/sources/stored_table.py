"""Incrementally updated Parquet tables with exactly-once batch commits."""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.operators.joins import semi_join, find_new_records
from milepost.sources.days import collect_storage_hours, storage_hour
from milepost.sources.files import SharedPath
from milepost.sources.tables import bigint_schema, empty_dataframe

_PARTITION_COLUMN = "stored_part"
_FILTERED_OUT = "sifted-out"


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Inclusive ranges of committed batch IDs, so an unbounded stream needs only one pair.
    batches: list[list[int]] = field(default_factory=list)


class MergeOnReadTable:
    """A table that stores each batch as a delta and merges the deltas at read time.

    ``merge`` reduces stored rows and changes to the current rows, and must be associative and
    commutative. ``partition_expr`` gives a row's partition, such as its hour; rows that merge must
    share a partition. A partition with more than ``most_folders`` directories is compacted into
    one.

    Changes are written to new directories, then committed by a small version file listing the
    current directories and applied batches. Changes are invisible until that file exists, so
    retries after a failure are idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        most_folders: int = 24,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = schema
        self._part_of = partition_expr.cast("string")
        self._merge = merge
        self._most_folders = most_folders
        self._version = _TableVersion()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest table version to pick up commits from other instances."""
        versions_dir = self._root / "versions"
        if version_files := versions_dir.names():
            self._version = _TableVersion(
                **(versions_dir / version_files[-1]).read_json()
            )

    @property
    def parts(self) -> list[str]:
        """The non-empty partitions."""
        return sorted(self._version.folders)

    @property
    def batches(self) -> list[range]:
        """The contiguous ranges of committed batch IDs, in ascending order."""
        return [range(start, end + 1) for start, end in self._version.batches]

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(batch_id in batch_range for batch_range in self.batches)

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``."""
        return {
            partition for (partition,) in df.select(self._part_of).distinct().collect()
        }

    def read(
        self,
        partitions: Collection[str | int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions and keys."""
        selected = self.parts if partitions is None else sorted(map(str, partitions))
        data_dirs = [
            data_dir
            for partition in selected
            for data_dir in self._version.folders.get(partition, ())
        ]
        if not data_dirs:
            return empty_dataframe(self._spark, self._schema)
        df = self._scan(self._spark, data_dirs)
        return self._merge(df if keys is None else semi_join(df, keys)).select(
            df.columns
        )

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Commit the changes atomically, unless the batch is already committed."""
        self.replace(batch_id, (), changes)
        self._compact()

    @contextmanager
    def sifting(
        self, batch_id: int, df: DataFrame, condition: Column
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Stage rows matching ``condition`` and commit them as in ``add`` if the block succeeds.

        Matching and filtered-out rows are written to separate files in one pass and yielded as two
        DataFrames. The filtered-out files are afterwards reported by ``unused_folders``.
        """
        spark = df.sparkSession
        partition_expr = F.when(condition, self._part_of).otherwise(_FILTERED_OUT)
        staged_dirs = self._write(
            df.select(
                *empty_dataframe(spark, self._schema).columns,
                partition_expr.alias(_PARTITION_COLUMN),
            )
        )
        excluded_dirs = (
            [staged_dirs.pop(_FILTERED_OUT)] if _FILTERED_OUT in staged_dirs else []
        )
        yield self._scan(spark, staged_dirs.values()), self._scan(spark, excluded_dirs)
        if not self.holds(batch_id):
            self._publish((), staged_dirs, _with_batch(self._version.batches, batch_id))
        self._compact()

    def replace(
        self, batch_id: int, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Atomically clear ``partitions`` and add ``df``, unless the batch is already committed."""
        if not self.holds(batch_id):
            self._commit(partitions, df, _with_batch(self._version.batches, batch_id))

    def unused_folders(self) -> list[str]:
        """List directories left by replaced partitions and aborted writes, for a retention job.

        Call this only while no writer is active, and do not delete the directories until readers
        of older versions have finished.
        """
        data_root = self._root / "data"
        active_dirs = set().union(*self._version.folders.values())
        all_dirs = (
            f"data/{write_id}/{partition}"
            for write_id in data_root.names()
            for partition in (data_root / write_id).names()
        )
        return [
            str(self._root / data_dir)
            for data_dir in all_dirs
            if data_dir not in active_dirs
        ]

    def _scan(self, spark: SparkSession, data_dirs: Collection[str]) -> DataFrame:
        if not data_dirs:
            return empty_dataframe(spark, self._schema)
        paths = (str(self._root / data_dir) for data_dir in data_dirs)
        return spark.read.schema(self._schema).parquet(*paths, recursiveFileLookup=True)

    def _compact(self) -> None:
        partition_dirs = self._version.folders
        if to_compact := [
            partition
            for partition in partition_dirs
            if len(partition_dirs[partition]) > self._most_folders
        ]:
            self._commit(to_compact, self.read(to_compact), self._version.batches)

    def _commit(
        self,
        replaced_partitions: Collection[str],
        df: DataFrame,
        batch_ranges: list[list[int]],
    ) -> None:
        self._publish(
            replaced_partitions,
            self._write(df.withColumn(_PARTITION_COLUMN, self._part_of)),
            batch_ranges,
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write rows that include the partition column; return each partition's new directory."""
        output_dir = f"data/{self._version.number + 1:010d}-{uuid.uuid4().hex}"
        df.write.partitionBy(_PARTITION_COLUMN).parquet(str(self._root / output_dir))
        names = (self._root / output_dir).names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{output_dir}/{name}"
            for name in names
        }

    def _publish(
        self,
        replaced_partitions: Collection[str],
        staged_dirs: dict[str, str],
        batch_ranges: list[list[int]],
    ) -> None:
        version_number = self._version.number + 1
        partition_dirs = {
            partition: dirs
            for partition, dirs in self._version.folders.items()
            if partition not in replaced_partitions
        }
        for partition, data_dir in staged_dirs.items():
            partition_dirs[partition] = [*partition_dirs.get(partition, ()), data_dir]
        version = _TableVersion(version_number, partition_dirs, batch_ranges)
        (self._root / f"versions/{version_number:010d}.json").publish_json(
            asdict(version)
        )
        self._version = version


class DistinctTable(MergeOnReadTable):
    """A deduplication table of BIGINT columns, partitioned by the hour of ``time_s``.

    Streaming ``dropDuplicates`` would send all duplicates of a hot key to one task, and its state
    would grow unbounded without a watermark. This table deduplicates before the shuffle and
    compares each batch only with stored rows that have matching ``time_s`` values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        value_cols: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark, path, bigint_schema(*keys, *value_cols), storage_hour("time_s")
        )
        self._keys = keys

    def new_among(self, df: DataFrame) -> DataFrame:
        """Return one row per key not yet stored (null-safe), with its minimum non-key values."""
        hours = collect_storage_hours(df) if self.parts else ()
        return find_new_records(df, self.read(hours, df.select("time_s")), self._keys)


def _with_batch(batch_ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted([*batch_ranges, [batch_id, batch_id]]):
        if merged and merged[-1][1] + 1 == start:
            start = merged.pop()[0]
        merged.append([start, end])
    return merged
