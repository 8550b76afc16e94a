"""Headerless CSV outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from milepost.sources.files import SharedPath


@dataclass(frozen=True)
class CsvLayout:
    """The ordered columns of a CSV output.

    If ``single_file_order`` is set, the output is a single file sorted by that column. One task
    writes it, so use this for results with one row per window, not per report or vehicle.
    """

    columns: tuple[str, ...]
    single_file_order: str | None = None

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` directly to a new directory, without staging."""
        if self.single_file_order:
            df = df.repartition(1).sortWithinPartitions(self.single_file_order)
        df.select(*self.columns).write.option("timeZone", "UTC").csv(path)

    def publish(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to ``path`` atomically. Raise ``FileExistsError`` if the path exists."""
        with SharedPath(df.sparkSession, path).publishing() as staging_path:
            self.write(df, str(staging_path))
