"""Live feed timing: delivery delays, reporting gaps and late data loss by watermark delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, records, as_decimal
from milepost.functions.predicates import all_of, any_of, all_not_null
from milepost.operators.folds import Fold, fold_windows
from milepost.operators.ordered import Ordering, with_preceding_aggregates
from milepost.operators.windows import aggregate_windows
from milepost.plans.standard import STANDARD_JOBS, WindowPlan
from milepost.road import HOUR
from milepost.sources.tables import read_reports

# Candidate watermark delays to compare, in seconds: from zero to twelve hours.
WATERMARK_DELAYS = (0, 60, 600, 3_600, 14_400, 43_200)


def count_late_reports(
    reports: DataFrame,
    watermark_delays: Sequence[int] = WATERMARK_DELAYS,
    jobs: Sequence[WindowPlan] = STANDARD_JOBS,
) -> DataFrame:
    """Count the reports that each job would drop as late under each watermark delay.

    A report is late if the job accepted another with an earlier ``received_s`` and an event time at
    least the delay past the end of this report's window. Returns one row per job and delay.
    """
    loss_counts = records(
        {
            "job": F.lit(job.name),
            "allowance_s": f"bigint({delay:d})",
            "n_reports": f"coalesce(sum(IF(job = {index}, n, 0)), 0)",
            "n_lost": f"coalesce(sum(IF(job = {index} AND overdue >= {delay}, n, 0)), 0)",
        }
        for index, job in enumerate(jobs)
        for delay in watermark_delays
    )
    order = Ordering(("job",), "received_s", slice_width=HOUR)
    return (
        with_preceding_aggregates(
            _arrivals(reports, jobs), order, clock=("max", "last_time")
        )
        .selectExpr("job", "n", f"{as_decimal('clock')} - window_end AS overdue")
        .agg(loss_counts.alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _arrivals(reports: DataFrame, jobs: Sequence[WindowPlan]) -> DataFrame:
    """Compute the report count and maximum event time per job, arrival second and window."""
    job_structs = records(
        {
            "job": F.lit(index),
            "is_kept": job.condition,
            "seconds": f"bigint({job.seconds})",
        }
        for index, job in enumerate(jobs)
    )
    return (
        reports.where(
            all_of(all_not_null("time_s"), any_of(*(job.condition for job in jobs)))
        )
        .select("received_s", "time_s", F.inline(job_structs))
        .where("is_kept")
        .selectExpr(
            "*", "try_add(time_s, seconds - pmod(time_s, seconds)) AS window_end"
        )
        .groupBy("job", "received_s", "window_end")
        .agg(*alias_columns(n="count(*)", last_time="max(time_s)"))
    )


def find_reporting_gaps(reports: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` between consecutive reports on each expressway.

    Such a gap cannot fit inside a window of that length, so only each window's minimum and maximum
    timestamps are compared.
    """
    bound_exprs = alias_columns(next_time="min(time_s)", latest="max(time_s)")
    time_bounds = aggregate_windows(
        reports.where(all_not_null("time_s", "xway")),
        gap_seconds,
        ["xway"],
        bound_exprs,
    )
    last_time = F.lag("latest").over(Window.partitionBy("xway").orderBy("next_time"))
    return (
        time_bounds.select("xway", last_time.alias("last_time"), "next_time")
        .where(f"next_time > try_add(last_time, {gap_seconds})")
        .selectExpr("*", "try_subtract(next_time, last_time) AS gap_s")
    )


def _merge_pause_states(earlier: Column, later: Column) -> Column:
    max_pause = F.greatest(
        earlier["pause"], later["first"] - earlier["last"], later["pause"]
    )
    return F.struct(
        *alias_columns(first=earlier["first"], last=later["last"], pause=max_pause)
    )


# Computes the maximum time gap between consecutive rows.
LONGEST_PAUSE = Fold(
    start=lambda row: F.struct(
        *alias_columns(first=row["time_s"], last=row["time_s"], pause="0L")
    ),
    join=_merge_pause_states,
    finish=lambda state: {"longest_pause_s": state["pause"]},
)


def measure_collector_pauses(
    reports: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Compute the maximum inter-arrival time per window, to detect a stalled collector."""
    arrivals = reports.selectExpr("received_s AS time_s").distinct()
    return fold_windows(arrivals, LONGEST_PAUSE, Ordering((), "time_s"), window_seconds)


def estimate_delays(reports: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate delivery delay quantiles and the exact maximum per batch and expressway.

    Each quantile is an observed delay, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        reports.where(all_not_null("time_s", "xway"))
        .selectExpr("batch_no", "xway", "try_subtract(received_s, time_s) AS delay")
        .groupBy("batch_no", "xway")
        .agg(
            *alias_columns(n_reports="count(*)", max_delay_s="max(delay)"),
            *alias_columns(p50=quantiles[0], p90=quantiles[1], p99=quantiles[2]),
        )
    )


def lateness_allowance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports the three standard jobs would drop at watermark delays of 0 to 12 hours."""
    return count_late_reports(read_reports(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expressway's reporting gaps longer than 30 minutes."""
    return find_reporting_gaps(read_reports(spark, data_dir))


def hourly_collector_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's maximum inter-arrival time within each hour."""
    return measure_collector_pauses(read_reports(spark, data_dir))


def approx_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delivery delays of the live feed."""
    return estimate_delays(read_reports(spark, data_dir))
