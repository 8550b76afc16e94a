"""Parsing of raw report lines into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, records
from milepost.functions.fields import field_parse_error, is_integer, is_unpadded
from milepost.functions.predicates import all_not_null
from milepost.road import REPORT_FIELDS, REQUIRED_FIELDS


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str] = REPORT_FIELDS,
    *,
    insist_on: Sequence[str] = (),
) -> DataFrame:
    """Add the named fields of each ``line`` as BIGINT columns to a batch or streaming DataFrame.

    A valid field is an optional sign and ASCII digits, with no quoting or padding; anything else
    becomes null. Other fields are not validated. If a field in ``insist_on`` cannot be parsed, the
    job fails and reports the file and line, even if a later filter would have dropped that line.
    """
    field_exprs = {
        name: f"IF(unpadded OR {is_integer(_text(name))}, try_cast({_text(name)} AS BIGINT), NULL)"
        for name in fields
    }
    record = F.array(F.struct(*fields))
    if insist_on:
        source_col = "file_name" if "file_name" in lines.columns else "path"
        error_message = F.format_string(
            "unreadable report line in %s: %s", source_col, "line"
        )
        record = F.when(F.expr(all_not_null(*insist_on)), record).otherwise(
            F.raise_error(error_message)
        )
    # A generator blocks predicate pushdown. Without the inline, each filter on a field
    # would be rewritten to split and match the line again.
    return (
        lines.select(
            "*", *alias_columns(texts=_split_line(fields), unpadded=is_unpadded("line"))
        )
        .select("*", *alias_columns(**field_exprs))
        .select(*lines.columns, F.inline(record))
    )


def explain_rejections(
    lines: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the lines in which any of ``fields`` fails to parse.

    ``field_name`` and ``reason`` describe the leftmost error, and ``n_faults`` counts all errors.
    """
    field_checks = records(
        {
            "field_name": F.lit(name.removesuffix("_s")),
            "reason": field_parse_error(_text(name)),
        }
        for name in sorted(fields, key=REPORT_FIELDS.index)
    )
    summary_cols = alias_columns(
        field_name="faults[0].field_name",
        reason="faults[0].reason",
        n_faults="bigint(size(faults))",
    )
    return (
        parse_lines(lines, fields)
        .where(f"NOT ({all_not_null(*fields)})")
        .withColumn("texts", _split_line(fields))
        .withColumn(
            "faults", F.filter(field_checks, lambda check: check["reason"].isNotNull())
        )
        .select(*lines.columns, *summary_cols)
    )


def _split_line(fields: Sequence[str]) -> Column:
    """Split ``line`` on commas, stopping after the last requested field."""
    return F.split("line", ",", max(map(REPORT_FIELDS.index, fields)) + 2)


def _text(name: str) -> str:
    return f"get(texts, {REPORT_FIELDS.index(name)})"
