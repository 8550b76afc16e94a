"""Mergeable aggregates that can be computed on any subset of the rows and combined later."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame

from milepost.functions.expressions import alias_columns

Measure = tuple[Literal["sum", "min", "max"], str]


class AggregateSpec:
    """Named measures, each a sum, minimum or maximum of a SQL expression.

    These functions give the same result when applied to their own partial aggregates. A batch job,
    a stream and an upsert can therefore share one definition, and state is one row per group.
    """

    def __init__(self, **measures: Measure) -> None:
        self._measures = measures

    @classmethod
    def union(cls, specs: Iterable[AggregateSpec]) -> AggregateSpec:
        """Combine the measures of several specs. A shared name must refer to the same measure."""
        return cls(
            **{
                name: measure
                for spec in specs
                for name, measure in spec._measures.items()
            }
        )

    @property
    def names(self) -> list[str]:
        """The names of the measures."""
        return list(self._measures)

    def plus(self, **measures: Measure) -> AggregateSpec:
        """Return a copy of this spec with additional measures."""
        return AggregateSpec(**self._measures, **measures)

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that compute the measures from raw rows."""
        return alias_columns(
            **{name: f"{func}({expr})" for name, (func, expr) in self._measures.items()}
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates, grouping by all non-measure columns."""
        keys = [column for column in partials.columns if column not in self._measures]
        merge_aggs = alias_columns(
            **{name: f"{func}({name})" for name, (func, _) in self._measures.items()}
        )
        return partials.groupBy(*keys).agg(*merge_aggs)


N_REPORTS: Measure = ("sum", "1L")
FIRST_TIME: Measure = ("min", "time_s")
LAST_TIME: Measure = ("max", "time_s")
# Arrival order is nondeterministic in a parallel job; "first" is by time, expressway and segment.
FIRST_REPORT: Measure = ("min", "struct(time_s AS first_time, xway, seg)")

REPORT_COUNT_AGG = AggregateSpec(first_time=FIRST_TIME, n_reports=N_REPORTS)

# Speeds are not range-checked, so their sum may overflow 64 bits. Summing the high and low halves
# separately is exact, and twice as fast as summing decimals.
_SPLIT_BASE = 2**32
SPEED_AGG = AggregateSpec(
    speed_low=("sum", f"spd % {_SPLIT_BASE}"),
    speed_high=("sum", f"spd div {_SPLIT_BASE}"),
    n_reports=N_REPORTS,
)
TIMED_SPEED_AGG = SPEED_AGG.plus(first_time=FIRST_TIME)
VEHICLE_SPEED_AGG = SPEED_AGG.plus(first_report=FIRST_REPORT)

# The sum, mean and integer mean of a SPEED_AGG result. The integer mean is truncated toward zero.
SPEED_SUM = f"(speed_high * {_SPLIT_BASE}D + speed_low)"
MEAN_SPEED = f"{SPEED_SUM} / n_reports"
WHOLE_MEAN_SPEED = f"""IF(speed_high = 0, speed_low div n_reports,
                          (speed_high * {_SPLIT_BASE}BD + speed_low) div n_reports)"""
