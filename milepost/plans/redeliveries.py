"""Detect files re-uploaded in full or in part under another name, which would be double-counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, as_decimal
from milepost.operators.joins import join_lookup, with_group_measures
from milepost.operators.ordered import with_preceding_aggregates
from milepost.plans.input_audit import FILE_ORDER
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

# Fifteen hex digits is the maximum that always fits in a signed 64-bit integer.
_HASH_CHUNK_DIGITS = 15


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as a previously delivered file.

    Among identical files, ``original_file`` is chosen by earliest batch, then by file name.
    A cheap order-independent fingerprint rules out nearly all files; only the remaining
    candidates' lines are shuffled, numbered and hashed with SHA-256.
    """
    candidates = materialize(_find_duplicate_candidates(lines))
    file_digests = materialize(
        _compute_file_digests(join_lookup(lines, candidates, ["file_name"]))
    )
    earliest_file_agg = ("min", "struct(first_batch_no, file_name)")
    return (
        with_group_measures(
            file_digests, ["digest"], "file_name", original=earliest_file_agg
        )
        .selectExpr("file_name", "original.file_name AS original_file", "n_lines")
        .where("file_name != original_file")
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive digest of each file.

    Each line is hashed with its index, so the hashes can be summed in any order across tasks.
    """
    chunk_starts = range(1, 4 * _HASH_CHUNK_DIGITS, _HASH_CHUNK_DIGITS)
    chunks = (
        as_decimal(f"conv(substr(hash, {start}, {_HASH_CHUNK_DIGITS}), 16, 10)")
        for start in chunk_starts
    )
    digest = F.array(*(F.expr(f"sum({chunk})") for chunk in chunks))
    return (
        with_preceding_aggregates(lines, FILE_ORDER, n_above=("sum", "1L"))
        .withColumn("hash", F.sha2(F.concat_ws(":", "n_above", "line"), 256))
        .groupBy("file_name")
        .agg(
            *alias_columns(
                n_lines="count(*)", first_batch_no="min(batch_no)", digest=digest
            )
        )
    )


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    fingerprints = lines.groupBy("file_name").agg(
        *alias_columns(fingerprint="xxhash64(count(*), bit_xor(xxhash64(line)))")
    )
    with_counts = with_group_measures(
        fingerprints, ["fingerprint"], "file_name", n_alike=("sum", "1L")
    )
    return with_counts.where("n_alike > 1").select("file_name")


def find_truncated_files(lines: DataFrame) -> DataFrame:
    """Find files whose lines are a prefix of a longer file, e.g. after an interrupted upload.

    ``longer_file`` is the longest match, with ties broken by file name. Only files that share
    their first line are examined. Each of their prefixes gets a 128-bit digest, so files are
    matched with an equi-join instead of pairwise comparison.
    """
    file_stats = lines.groupBy("file_name").agg(
        *alias_columns(opening="min_by(xxhash64(line), line_no)", n_lines="count(*)")
    )
    with_length_bounds = with_group_measures(
        file_stats,
        ["opening"],
        "file_name",
        shortest=("min", "n_lines"),
        longest=("max", "n_lines"),
    )
    candidates = materialize(
        with_length_bounds.where("shortest < longest").select("file_name", "n_lines")
    )
    prefix_digests = materialize(
        _compute_prefix_digests(join_lookup(lines, candidates, ["file_name"]))
    )
    longest_file_by_prefix = (
        prefix_digests.where("NOT is_whole")
        .groupBy("digest")
        .agg(*alias_columns(longer_file="min(struct(-n_lines, file_name)).file_name"))
    )
    return (
        prefix_digests.where("is_whole")
        .join(longest_file_by_prefix, "digest")
        .select("file_name", "longer_file", "n_lines")
    )


def _compute_prefix_digests(lines: DataFrame) -> DataFrame:
    """Compute, for each line, a digest of its file up to and including that line."""
    numbered = with_preceding_aggregates(lines, FILE_ORDER, n_above=("sum", "1L"))
    hashes = alias_columns(
        a=as_decimal("xxhash64(1, n_above, line)"),
        b=as_decimal("xxhash64(2, n_above, line)"),
    )
    hashed = materialize(
        numbered.select("file_name", "line_no", "n_lines", "n_above", *hashes)
    )
    return with_preceding_aggregates(
        hashed, FILE_ORDER, sum_a=("sum", "a"), sum_b=("sum", "b")
    ).selectExpr(
        "file_name",
        "n_lines",
        "n_above + 1 = n_lines AS is_whole",
        "array(sum_a + a, sum_b + b) AS digest",
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived uploads that duplicate another upload and would inflate counts."""
    return find_duplicate_files(read_table(spark, data_dir, "report_lines"))


def broken_off_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived uploads that are truncated copies of another upload."""
    return find_truncated_files(read_table(spark, data_dir, "report_lines"))
