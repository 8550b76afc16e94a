"""Segment speed statistics: percentiles, an outlier-trimmed mean and an imputed speed map."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    VALID_SEGMENT,
    is_valid_traffic_report,
    all_not_null,
)
from milepost.operators.trimming import mark_outliers
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_positive
from milepost.road import HOUR, LOCATION_KEYS, REPORT_INTERVAL, NUM_SEGMENTS
from milepost.sources.tables import read_reports


def aggregate_cell_speeds(reports: DataFrame, window_seconds: int) -> DataFrame:
    """Compute travel-lane ``n_reports``, ``speed_sum`` and ``avg_speed`` by location and window."""
    measures = alias_columns(
        n_reports="count(*)", speed_sum="sum(spd)", avg_speed="sum(spd) / count(*)"
    )
    return aggregate_windows(
        reports.where(is_valid_traffic_report("time_s", *LOCATION_KEYS)),
        window_seconds,
        LOCATION_KEYS,
        measures,
    )


def _speed_histogram(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*LOCATION_KEYS, "spd").agg(*alias_columns(n="count(*)"))


def _cumulative_histogram(reports: DataFrame) -> DataFrame:
    location_window = Window.partitionBy(*LOCATION_KEYS)
    return _speed_histogram(
        reports.where(is_valid_traffic_report(*LOCATION_KEYS))
    ).withColumns(
        {
            "n_so_far": F.sum("n").over(location_window.orderBy("spd")),
            "n_all": F.sum("n").over(location_window),
            "speed_sum": F.expr("sum(n * spd)").over(location_window),
        }
    )


def _percentile(percent: int) -> Column:
    return F.expr(f"min(IF(100 * n_so_far >= {percent:d} * n_all, spd, NULL))")


def measure_percentiles(
    reports: DataFrame, percents: tuple[int, ...] = (15, 50, 85)
) -> DataFrame:
    """Compute exact percentiles, mean and standard deviation of travel-lane speeds per location.

    A percentile is the lowest speed whose cumulative share of reports reaches that percentage.
    Speeds are integers, so it is read from a histogram of at most 101 rows without sorting reports.
    """
    percentiles = {f"p{percent}": _percentile(percent) for percent in percents}
    return (
        _cumulative_histogram(reports)
        .groupBy(*LOCATION_KEYS)
        .agg(
            *alias_columns(
                n_reports="sum(n)",
                **percentiles,
                avg_speed="sum(n * spd) / sum(n)",
                sd_speed="sqrt(sum(n * pow(spd - speed_sum / n_all, 2)) / sum(n))",
            )
        )
    )


def measure_delays(reports: DataFrame, free_flow_percent: int = 85) -> DataFrame:
    """Compute total vehicle-hours and hours of delay due to slow traffic per location.

    ``free_speed`` is the location's speed at the ``free_flow_percent`` percentile. Each report
    represents one reporting interval, and its delay is that interval multiplied by its relative
    shortfall from ``free_speed``.
    """
    hours_per_report = F.lit(REPORT_INTERVAL / HOUR)
    delay_intervals = F.expr(
        "sum(IF(spd < free_speed, n * (free_speed - spd) / free_speed, 0))"
    )
    return (
        _cumulative_histogram(reports)
        .withColumn(
            "free_speed",
            _percentile(free_flow_percent).over(Window.partitionBy(*LOCATION_KEYS)),
        )
        .groupBy(*LOCATION_KEYS, "free_speed")
        .agg(
            *alias_columns(
                vehicle_hours=F.sum("n") * hours_per_report,
                delay_hours=delay_intervals * hours_per_report,
            )
        )
    )


def trim_outliers(reports: DataFrame) -> DataFrame:
    """Compute speed statistics per location after three-sigma clipping, repeated to convergence.

    ``n_rounds`` counts the iterations that removed outliers. A speed exactly three standard
    deviations from the mean is kept.
    """
    histogram = _speed_histogram(reports.where(all_not_null("spd", *LOCATION_KEYS)))
    return (
        mark_outliers(histogram.withColumnRenamed("spd", "value"), LOCATION_KEYS)
        .selectExpr("*", "IF(removed_in IS NULL, value, NULL) AS speed")
        .groupBy(*LOCATION_KEYS)
        .agg(
            *alias_columns(
                n_reports="sum(n)",
                n_kept="sum(IF(speed IS NULL, 0, n))",
                n_rounds="coalesce(max(removed_in), 0)",
                avg_speed="sum(n * double(speed)) / sum(IF(speed IS NULL, 0, n))",
                min_speed="min(speed)",
                max_speed="max(speed)",
            )
        )
    )


def impute_missing_speeds(reports: DataFrame, steps: int = 5) -> DataFrame:
    """Build the hourly speed map, imputing empty cells up to ``steps`` away from an observed one.

    Each step fills an empty cell with the mean of its non-null neighbours, one segment or one hour
    away, and records the step in ``filled_round``. Hours with no traffic for an expressway and
    direction are omitted. Each expressway, direction and hour is one row with an array of 100
    cells, so that all steps share one shuffle.
    """
    require_positive(steps=steps)
    observed = (
        "map_from_entries(collect_list((seg, struct(avg_speed, 0L AS filled_round))))"
    )
    speed_grid = (
        aggregate_cell_speeds(reports.where(VALID_SEGMENT), HOUR)
        .groupBy("window_start", "xway", "dir")
        .agg(*alias_columns(observed=observed))
        # Imputation needs this shuffle anyway. Placing it here avoids rebuilding the map per cell.
        .repartition("xway", "dir")
        .selectExpr(
            "*",
            f"transform(sequence(0L, {NUM_SEGMENTS - 1}L), seg -> observed[seg]) AS cells",
        )
        .drop("observed")
    )
    hour_window = Window.partitionBy("xway", "dir").orderBy(
        F.expr(f"window_start div {HOUR}")
    )
    adjacent_hours = {
        "before": F.first("cells").over(hour_window.rangeBetween(-1, -1)),
        "after": F.first("cells").over(hour_window.rangeBetween(1, 1)),
    }
    for step in range(1, steps + 1):
        speed_grid = speed_grid.withColumns(adjacent_hours).withColumn(
            "cells", _impute_from_neighbours(step)
        )
    return (
        speed_grid.selectExpr(
            "window_start", "xway", "dir", "posexplode(cells) AS (seg, cell)"
        )
        .where(all_not_null("cell.avg_speed"))
        .selectExpr("window_start", "xway", "dir", "bigint(seg) AS seg", "cell.*")
    )


def _impute_from_neighbours(step: int) -> Column:
    """Apply one imputation step to ``cells``, given adjacent hours in ``before`` and ``after``."""

    def impute_cell(cell: Column, seg: Column) -> Column:
        neighbours = (
            ("cells", seg - 1),
            ("cells", seg + 1),
            ("before", seg),
            ("after", seg),
        )
        speeds = [
            F.get(array_col, index)["avg_speed"] for array_col, index in neighbours
        ]
        total = sum(F.coalesce(speed, F.lit(0.0)) for speed in speeds)
        count = sum(speed.isNotNull().cast("int") for speed in speeds)
        imputed_fields = alias_columns(
            avg_speed=F.try_divide(total, count), filled_round=f"bigint({step})"
        )
        return F.when(cell["avg_speed"].isNull(), F.struct(*imputed_fields)).otherwise(
            cell
        )

    return F.transform("cells", impute_cell)


def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15th, 50th and 85th percentile speeds per segment."""
    return measure_percentiles(read_reports(spark, data_dir))


def segment_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle-hours of delay per segment, for identifying bottlenecks."""
    return measure_delays(read_reports(spark, data_dir))


def trimmed_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed per segment, excluding outliers such as faulty sensor readings."""
    return trim_outliers(read_reports(spark, data_dir))


def fill_speed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's hourly speed map, imputed up to five cells from any observation."""
    return impute_missing_speeds(read_reports(spark, data_dir))
