"""Helpers for expressions given as either a Column or a Spark SQL string."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert the expression to a Column."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword: ``agg(*alias_columns(n_reports="count(*)"))``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def records(rows: Iterable[Mapping[str, Expression]]) -> Column:
    """Build an array with one struct per mapping, which ``inline`` can expand into rows.

    Within a single aggregation this yields a fixed set of output rows, even when counts are zero.
    """
    return F.array(*(F.struct(*alias_columns(**row)) for row in rows))


def as_decimal(number: str) -> str:
    """Return SQL casting a BIGINT to decimal, for exact sums and products without overflow."""
    return f"CAST({number} AS DECIMAL(20, 0))"
