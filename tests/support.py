"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {"BIGINT": pa.int64(), "STRING": pa.string()}
_DEFAULT_REPORT = {
    "vid": 1,
    "spd": 50,
    "xway": 0,
    "lane": 1,
    "dir": 0,
    "seg": 50,
    "pos": 264_000,
}


def make_report(time_s: int | None, **fields: int | None) -> dict:
    """Build a position report, using defaults for unspecified fields."""
    return {
        "time_s": time_s,
        **_DEFAULT_REPORT,
        "received_s": 0,
        "batch_no": 0,
        **fields,
    }


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table of BIGINT and STRING columns from dicts or positional rows."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable, table_or_schema: str = "position_reports"
) -> DataFrame:
    """Build a DataFrame using a named input table's schema or a DDL schema string."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS.get(table_or_schema, table_or_schema), rows)
    )


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def delete_last_commits(job_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        batch_ids = [
            int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
        ]
        for name in (
            f"{max(batch_ids, default=0)}",
            f".{max(batch_ids, default=0)}.crc",
        ):
            (commits_dir / name).unlink(missing_ok=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def read_csv_lines(output_dir: Path | str) -> list[str]:
    """Return the sorted lines of all published CSV files under ``output_dir``."""
    files = [
        path
        for path in Path(output_dir).rglob("*.csv")
        if not any(part.startswith(".") for part in path.relative_to(output_dir).parts)
    ]
    return sorted(line for path in files for line in path.read_text().splitlines())


def _normalize_value(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, since their trailing digits may differ."""
    exact = [(value is None, 0 if isinstance(value, float) else value) for value in row]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
