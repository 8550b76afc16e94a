"""Expressions for the direction of travel along an expressway."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.road import EASTBOUND

# Segment offset for one step upstream. Multiplying by it makes segment numbers increase upstream.
UPSTREAM_STEP = f"IF(dir = {EASTBOUND}, -1, 1)"


def upstream_segments(num_segments: int | str) -> Column:
    """Return an array of the row's ``seg`` and the next ``num_segments`` segments upstream."""
    return F.expr(f"sequence(seg, seg + {UPSTREAM_STEP} * ({num_segments}))")
