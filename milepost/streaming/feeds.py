"""Streaming sources for files that arrive in a folder.

Move completed files, or whole folders of them, into place: Spark reads any file as soon as it is
visible. Extra ``options`` are passed to the file source. ``maxBytesPerTrigger`` and
``maxFilesPerTrigger`` process a backlog incrementally, oldest file first, and may split a delivery
across micro-batches.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import session_settings
from milepost.sources.files import SharedPath
from milepost.sources.lines import TEXT_OPTIONS, is_archive, with_origin
from milepost.sources.tables import LINE_SCHEMA, REPORT_SCHEMA, table_path

_MAX_PARTITION_BYTES = 16 * 2**20
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def report_stream(spark: SparkSession, path: str, **options: int | str) -> DataFrame:
    """Stream typed reports from the Parquet files under ``path``."""
    reader = spark.readStream.options(recursiveFileLookup=True, **options)
    return reader.schema(REPORT_SCHEMA).parquet(_to_stream_source_path(spark, path))


def line_stream(spark: SparkSession, path: str, **options: int | str) -> DataFrame:
    """Stream the raw lines under ``path``: archive rows, or ``with_origin`` rows for text files.

    Text lines also get a ``delivery`` column: the immediate subfolder of ``path`` containing their
    file or, for a file directly under ``path``, its modification time in milliseconds.
    """
    reader = spark.readStream.options(**TEXT_OPTIONS, **options)
    if is_archive(path):
        return reader.schema(LINE_SCHEMA).parquet(_to_stream_source_path(spark, path))
    file_path = F.col("_metadata.file_path")
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    top_level_path = F.substring_index(
        file_path, "/", SharedPath(spark, path).uri.count("/") + 2
    )
    delivery = F.when(
        top_level_path == file_path, modified_ms.cast("string")
    ).otherwise(top_level_path)
    return with_origin(
        reader.text(_to_stream_source_path(spark, path)), delivery.alias("delivery")
    )


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the position reports in ``data_dir``."""
    return report_stream(spark, table_path(data_dir, "position_reports"))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core, unless the session sets its own limit.

    By default Spark launches a task per file or folder at every stream start and micro-batch, and
    each task result sent to the driver is many times larger than the path it lists.
    """
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    overrides = {config_key: str(spark.sparkContext.defaultParallelism)}
    return session_settings(
        spark, {} if spark.conf.get(config_key, None) else overrides
    )


def limit_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file and shuffle partition sizes at 16 MB, keeping any smaller setting.

    A report is ten times larger in memory than in Parquet. A stream partitions each micro-batch
    using the session that created it, so keep the context open for the lifetime of the query.
    """
    current_sizes = {key: spark.conf.get(key, None) for key in _PARTITION_SIZE_SETTINGS}
    keys_to_cap = [
        key
        for key, size in current_sizes.items()
        if not size or _parse_byte_size(size) > _MAX_PARTITION_BYTES
    ]
    return session_settings(
        spark, dict.fromkeys(keys_to_cap, str(_MAX_PARTITION_BYTES))
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1_024 ** "bkmgtp".index(unit or "b")


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since Spark only streams from folders and globs."""
    if not SharedPath(spark, path).is_file():
        return path
    parent, separator, filename = path.rpartition("/")
    return f"{parent}{separator}{{{filename}}}"
