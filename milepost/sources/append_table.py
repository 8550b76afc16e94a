"""Append-only Parquet tables with atomic, exactly-once loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.sources.files import SharedPath


class AppendTable:
    """A standard partitioned table with one ``load=N`` directory per load.

    Each load is committed by an atomic rename, and existing loads are skipped. This makes retries
    after a failure idempotent, as ``foreachBatch`` requires.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = schema
        self._root.make_folder()

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return self._root.partition_numbers("load")

    def next_load(self) -> int:
        """Return the highest committed load ID plus one, or 0 if there are no loads."""
        return max(self.loads(), default=-1) + 1

    def append(
        self, load_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append ``df`` under ``load_id``. Return ``False`` if that load already exists."""
        load_dir = self._root / f"load={load_id}"
        if load_dir.exists():
            return False
        with load_dir.publishing() as staging_path:
            df.write.partitionBy(*partition_by).parquet(str(staging_path))
        return True

    def read(self, *load_ids: int) -> DataFrame:
        """Read the given loads, or all loads if none are specified."""
        paths = [str(self._root / f"load={load_id}") for load_id in load_ids] or [
            str(self._root)
        ]
        reader = self._spark.read.schema(self._schema).option(
            "basePath", str(self._root)
        )
        return reader.parquet(*paths).drop("load")
