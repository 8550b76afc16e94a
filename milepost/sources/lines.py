"""Read raw report lines from headerless text files or a Parquet archive of such files.

An archive has one row per line with ``file_name``, ``line_no``, ``batch_no`` and ``line``. Large
text uploads may be multipart: the files in an ``upload=NAME.parts`` directory are read in name
order as the single file ``NAME``. Lines end with LF or CRLF; any other carriage return is treated
as line content.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.operators.joins import join_lookup
from milepost.session import session_settings
from milepost.sources.scratch import materialize
from milepost.sources.tables import LINE_SCHEMA, empty_dataframe

TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# Columns identifying an input split: the range of a text file read by one task.
SPLIT_KEYS = ("path", "split_start")
# SQL that sanitizes a line for text output. An embedded line feed would end the line and a leading
# BOM would be dropped; substituting U+FFFD ensures the affected field still fails to parse.
NORMALIZED_LINE_SQL = r"""IF(contains(line, '\n') OR startswith(line, '\uFEFF'),
                 regexp_replace(line, '\n|^\uFEFF', '\uFFFD'), line)"""


def is_archive(path: str) -> bool:
    """Return whether the path is an archive, based on its ``.parquet`` suffix."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``file_name``, ``line_no`` and ``line``.

    A path ending in ``.parquet`` is an archive; any other is a text file, a directory or a glob.
    Numbering text lines requires a second pass, so on a cluster both read and consume the result
    inside ``steady_splits``.
    """
    return number_lines(read_unnumbered(spark, path))


def read_unnumbered(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read an archive, or text with ``with_origin`` metadata, without triggering a scan."""
    if is_archive(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path).drop("batch_no")
    return with_origin(spark.read.options(**TEXT_OPTIONS).text(path))


def read_new_files(spark: SparkSession, path: str, known_files: DataFrame) -> DataFrame:
    """Read lines as in ``read_lines``, skipping any ``file_name`` in ``known_files``.

    Known text files are only listed, never opened.
    """
    known_files = known_files.select("file_name", F.lit(True).alias("is_known"))
    if is_archive(path):
        lines = join_lookup(read_lines(spark, path), known_files, ["file_name"], "left")
        return lines.where("is_known IS NULL").drop("is_known")
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files = listing.select(
        "path", file_name_of("_metadata.file_path").alias("file_name")
    )
    new_files = (
        files.join(known_files, "file_name", "left_anti").select("path").collect()
    )
    if not new_files:
        return empty_dataframe(spark, LINE_SCHEMA).drop("batch_no")
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path) for (file_path,) in new_files
    ]
    return number_lines(
        with_origin(spark.read.options(**TEXT_OPTIONS).text(escaped_paths))
    )


def with_origin(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each text row as ``line``, with its source ``path`` and ``split_start``."""
    source_cols = alias_columns(
        path="_metadata.file_path", split_start="_metadata.file_block_start"
    )
    line_cols = alias_columns(
        line=r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return text_df.select(*source_cols, *line_cols, *extra_cols)


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign file names and 1-based line numbers to the output of ``with_origin``.

    A task reads its split sequentially, so row IDs give line offsets within the split. The first
    pass computes one row of statistics per split, from which the second derives each split's line
    offset. This keeps large files distributed across tasks. The input must come directly from the
    scan, before any filter or shuffle. Archive rows are already numbered.
    """
    if "line_no" not in lines.columns:
        indexed_df = lines.selectExpr("*", "monotonically_increasing_id() AS row_id")
        splits = indexed_df.groupBy(*SPLIT_KEYS).agg(
            *alias_columns(first_id="min(row_id)", n_lines="count(*)")
        )
        lines = locate_lines(indexed_df, materialize(splits))
    return lines.select("file_name", "line_no", "line")


def locate_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``line_no`` using ``row_id`` and each split's first ID and size."""
    splits = locate_splits(splits.select(*SPLIT_KEYS, "first_id", "n_lines"))
    line_no = """IF(row_id - first_id BETWEEN 0 AND n_lines - 1, n_before + row_id - first_id + 1,
                    raise_error('two passes split the input differently; use steady_splits'))"""
    return join_lookup(lines, splits, SPLIT_KEYS, "left").withColumn(
        "line_no", F.expr(line_no)
    )


def locate_splits(splits: DataFrame) -> DataFrame:
    """Add each split's ``file_name`` and its line offset within that file, ``n_before``."""
    file_window = Window.partitionBy("file_name").orderBy(*SPLIT_KEYS)
    splits = splits.withColumn("file_name", file_name_of("path"))
    return splits.withColumn(
        "n_before", F.sum("n_lines").over(file_window) - F.col("n_lines")
    )


def steady_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep input splits deterministic within a ``with`` block, even under dynamic allocation."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(conf_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return session_settings(spark, {conf_key: min_partitions})


def restore_files(archive: DataFrame, path: str) -> None:
    """Export an archive as text files in ``batch_no=N/upload=NAME.parts`` directories."""
    sort_cols = ["batch_no", "upload", "line_no"]
    (
        archive.selectExpr(
            "batch_no", "concat(file_name, '.parts') AS upload", "line_no", "line"
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr("batch_no", "upload", f"{NORMALIZED_LINE_SQL} AS line")
        .write.partitionBy("batch_no", "upload")
        .text(path, lineSep="\r\n")
    )


def file_name_of(uri_col: str) -> Column:
    """Return the logical file name: the upload name if multipart, otherwise the decoded URI."""
    path = _percent_decode(uri_col)
    upload_name = _percent_decode(
        rf"regexp_extract({path}, r'/upload=([^/]*)\.parts/[^/]+$', 1)"
    )
    return F.expr(
        rf"IF({path} RLIKE r'/upload=[^/]*\.parts/[^/]+$', {upload_name}, {path})"
    )


def _percent_decode(expr: str) -> str:
    """Return SQL that percent-decodes a path. Unlike in a query string, plus signs are literal."""
    return f"url_decode(replace({expr}, '+', '%2B'))"
