"""Reference SQL for the built-in queries."""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(query: Callable) -> str:
    """Return the DuckDB statement that produces the same rows as ``query``.

    The file is named after the query and stored in the ``sql`` directory next to its module. It
    expects the input tables as views and is written for clarity, not for scale.
    """
    return _sql_path(query).read_text(encoding="utf-8")


def has_equivalent_sql(query: Callable) -> bool:
    """Return whether ``query`` has reference SQL. Approximate queries and ML models do not."""
    return _sql_path(query).exists()


def _sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
