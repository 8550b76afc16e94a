"""Expressions for vehicle ids and classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_vehicle_list(vids: str) -> Column:
    """Format an array of ids as a string, preserving order: ``[ 7 - 3 ]``, or ``[ 7 ]`` for one."""
    return F.expr(
        f"concat('[ ', array_join(CAST({vids} AS ARRAY<STRING>), ' - '), ' ]')"
    )


def normalize_vehicle_class(vehicle_class: str = "vehicle_class") -> Column:
    """Trim and lowercase a registry vehicle class, returning null if the result is empty."""
    return F.expr(f"nullif(lower(trim({vehicle_class})), '')")
