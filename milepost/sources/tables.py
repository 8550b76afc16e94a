"""Explicit schemas and I/O helpers for the Parquet tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.road import REPORT_FIELDS
from milepost.sources.files import SharedPath


def bigint_schema(*columns: str) -> str:
    """Build a DDL schema string of BIGINT columns."""
    return ", ".join(f"{column} BIGINT" for column in columns)


REPORT_SCHEMA = bigint_schema(*REPORT_FIELDS, "received_s", "batch_no")
LINE_SCHEMA = "file_name STRING, line_no BIGINT, batch_no BIGINT, line STRING"

SCHEMAS = {
    "position_reports": REPORT_SCHEMA,
    "report_lines": LINE_SCHEMA,
    "vehicles": "vid BIGINT, vehicle_class STRING",
    "speed_zones": bigint_schema(
        "zone_id", "start_segment", "end_segment", "window_seconds", "speed_limit"
    ),
    "posted_limits": bigint_schema("xway", "seg", "from_s", "speed_limit"),
    "incident_log": bigint_schema(
        "incident_id", "xway", "dir", "seg", "start_s", "end_s"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed: one unvalidated row per position report received."""
    return read_table(spark, data_dir, "position_reports")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    ddl = schema if isinstance(schema, str) else schema.toDDL().replace(" NOT NULL", "")
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{ddl}>>))")
        .limit(0)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table atomically and read it back. Fail if the path already exists."""
    spark = rows.sparkSession
    with SharedPath(spark, path).publishing() as staging_path:
        rows.write.partitionBy(*partition_by).parquet(str(staging_path))
    return spark.read.schema(rows.schema).parquet(path)
