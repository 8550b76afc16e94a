"""Traffic on entry and exit ramps: trends, the busiest exits, balances and estimated flows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import (
    ON_ENTRY_RAMP,
    ON_EXIT_RAMP,
    ON_RAMP,
    VALID_DIRECTION,
    VALID_SEGMENT,
    all_of,
    all_not_null,
)
from milepost.functions.times import floor_to, window_start
from milepost.operators.joins import cross_join_labels
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_positive
from milepost.plans.standard import exit_count_plan
from milepost.road import DAY, EASTBOUND, HOUR, LOCATION_KEYS
from milepost.sources.scratch import materialize
from milepost.sources.tables import bigint_schema, read_reports


def build_exit_time_series(exit_counts: DataFrame) -> DataFrame:
    """Build a zero-filled hourly exit series with trailing sums, previous-day values and peaks.

    Every expressway gets a row for every hour in which any of them had an exit. ``previous_day``
    is null where that hour has no rows. Each day's peak is its earliest hour with the most exits.
    """
    counts = materialize(exit_counts.select("window_start", "xway", "n_reports"))
    hour_xway_grid = cross_join_labels(
        counts.select("window_start").distinct(), counts.select("xway").distinct()
    )
    hourly_window = Window.partitionBy("xway").orderBy(
        F.expr(f"window_start div {HOUR}")
    )
    daily_rank_window = Window.partitionBy(
        "xway", floor_to("window_start", DAY)
    ).orderBy(F.desc("n_reports"), "window_start")
    return (
        hour_xway_grid.join(counts, ["window_start", "xway"], "left")
        .fillna({"n_reports": 0})
        .withColumns(
            {
                "trailing_3h": F.sum("n_reports").over(
                    hourly_window.rangeBetween(-2, 0)
                ),
                "previous_day": F.sum("n_reports").over(
                    hourly_window.rangeBetween(-24, -24)
                ),
                "is_daily_peak": F.row_number().over(daily_rank_window) == 1,
            }
        )
    )


def rank_exits(reports: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` exits per expressway and day, with their share of its exit traffic.

    Reports are deduplicated so that a vehicle counts at most once per exit and hour.
    """
    require_positive(places=places)
    exit_counts = (
        reports.where(
            all_of(ON_EXIT_RAMP, all_not_null("time_s", "vid", *LOCATION_KEYS))
        )
        .select(*LOCATION_KEYS, "vid", window_start(HOUR))
        .distinct()
        .groupBy(floor_to("window_start", DAY).alias("day_start"), *LOCATION_KEYS)
        .agg(*alias_columns(n_uses="count(*)"))
    )
    daily_window = Window.partitionBy("day_start", "xway")
    rank = (
        F.row_number()
        .over(daily_window.orderBy(F.desc("n_uses"), "seg", "dir"))
        .cast("bigint")
    )
    share = F.col("n_uses") / F.sum("n_uses").over(daily_window)
    return exit_counts.select(
        "day_start",
        "xway",
        rank.alias("place"),
        "dir",
        "seg",
        "n_uses",
        share.alias("use_share"),
    ).where(F.col("place") <= places)


def compute_ramp_balance(reports: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Count distinct vehicles entering and exiting per expressway and window, with a running balance."""
    vehicle_ramp_flags = aggregate_windows(
        reports.where(all_of(ON_RAMP, all_not_null("time_s", "vid", "xway"))),
        window_seconds,
        ["xway", "vid"],
        alias_columns(
            entered=f"bool_or({ON_ENTRY_RAMP})", exited=f"bool_or({ON_EXIT_RAMP})"
        ),
    )
    running_window = Window.partitionBy("xway").orderBy("window_start")
    return (
        vehicle_ramp_flags.groupBy("window_start", "xway")
        .agg(
            *alias_columns(n_entering="count_if(entered)", n_leaving="count_if(exited)")
        )
        .selectExpr("*", "n_entering - n_leaving AS net_flow")
        .withColumn("running_balance", F.sum("net_flow").over(running_window))
    )


def estimate_flows(reports: DataFrame, iterations: int = 20) -> DataFrame:
    """Flows from each entry ramp to each exit downstream, fitted to ramp counts without any ids.

    Iterative proportional fitting scales the flows to the entry counts and to the exit counts in
    turn. Spark does the counting; the fit then sees at most 100 rows per expressway and side.
    """
    require_positive(iterations=iterations)
    schema = f"{bigint_schema('xway', 'dir', 'entry_seg', 'exit_seg')}, flow DOUBLE"

    def fit_group(ramp_counts: pa.Table) -> pa.Table:
        return _fit_flows(ramp_counts, iterations)

    return (
        reports.where(
            all_of(ON_RAMP, all_not_null("xway"), VALID_DIRECTION, VALID_SEGMENT)
        )
        .groupBy(*LOCATION_KEYS)
        .agg(
            *alias_columns(
                n_entries=f"count_if({ON_ENTRY_RAMP})",
                n_exits=f"count_if({ON_EXIT_RAMP})",
            )
        )
        .groupBy("xway", "dir")
        .applyInArrow(fit_group, schema)
    )


def _fit_flows(ramp_counts: pa.Table, iterations: int) -> pa.Table:
    seg, entries, exits = (
        ramp_counts[name].to_numpy() for name in ("seg", "n_entries", "n_exits")
    )
    signed_seg = seg if ramp_counts["dir"][0].as_py() == EASTBOUND else -seg
    is_downstream = np.less.outer(signed_seg, signed_seg)
    origin, destination = np.nonzero(is_downstream & np.outer(entries > 0, exits > 0))
    flow = np.ones(len(origin))
    for _ in range(iterations):
        flow *= entries[origin] / np.bincount(origin, flow)[origin]
        flow *= exits[destination] / np.bincount(destination, flow)[destination]
    return pa.table(
        {
            "xway": ramp_counts["xway"].take(origin),
            "dir": ramp_counts["dir"].take(origin),
            "entry_seg": seg[origin],
            "exit_seg": seg[destination],
            "flow": flow,
        }
    )


def exit_count_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's hourly exit counts as a time series."""
    return build_exit_time_series(exit_count_plan().run(read_reports(spark, data_dir)))


def busiest_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest exits per expressway and day."""
    return rank_exits(read_reports(spark, data_dir))


def ramp_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of vehicles entering and exiting each expressway."""
    return compute_ramp_balance(read_reports(spark, data_dir))


def balanced_ramp_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the live feed's ramp-to-ramp flows from ramp counts alone."""
    return estimate_flows(read_reports(spark, data_dir))
