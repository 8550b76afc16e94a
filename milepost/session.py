"""Spark sessions for the command line, tests and notebooks. Any other session works too."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each task writes only a few day partitions at a time, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording the Python call site costs several JVM round trips per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_session(app_name: str = "milepost") -> SparkSession:
    """Get or create a session that takes its master and resources from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    merged_conf = {**_SETTINGS, **local_conf, **(settings or {})}
    builder = SparkSession.builder.master(f"local[{cores}]").appName("milepost")
    return builder.config(map=merged_conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
