"""Traffic forecasts: next-day exit counts, speeds 15 minutes ahead and journey durations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import is_valid_traffic_report
from milepost.models.fitting import DEFAULT_CUTOFF, clamp, fit_ridge_regression
from milepost.operators.joins import with_group_measures
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_multiple
from milepost.plans.journeys import find_journeys
from milepost.plans.standard import EXIT_JOB
from milepost.road import (
    CENTRE_SEGMENT,
    DAY,
    HOUR,
    MAX_JOURNEY_SECONDS,
    LOCATION_KEYS,
    NUM_SEGMENTS,
    MAX_SPEED,
)
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_reports

# Below this speed traffic is queueing, and queues persist longer than other speed changes.
_QUEUE_SPEED = 40
# Traffic is slower within this many segments of the city centre.
_CITY_RADIUS = 10


def forecast_exits(
    reports: DataFrame, cutoff_s: int, prior_reports: int = 20_000
) -> DataFrame:
    """Forecast hourly exit reports per expressway for the day starting at ``cutoff_s`` (midnight).

    ``forecast`` distributes the expressway's mean daily total over the hours. Its hourly
    distribution is smoothed toward the network's, using ``prior_reports`` as the pseudo-count, to
    stabilise estimates for expressways with few reports. ``baseline`` is uniform across hours.
    """
    require_multiple(DAY, cutoff_s=cutoff_s)
    days = cutoff_s // DAY
    xway_total = F.sum("n_past").over(Window.partitionBy("xway"))
    network_hourly_total = F.sum("n_past").over(Window.partitionBy("hour"))
    network_share = F.col("network") / F.sum("network").over(Window.partitionBy("xway"))
    share = (F.col("n_past") + prior_reports * network_share) / (
        F.col("total") + prior_reports
    )
    return (
        _exits_by_hour_of_day(reports, cutoff_s)
        .withColumns({"network": network_hourly_total, "total": xway_total})
        .where("total > 0")
        .select(
            *alias_columns(window_start=f"{cutoff_s} + hour * {HOUR}"),
            "xway",
            "n_reports",
            *alias_columns(
                baseline=f"total / {24 * days}", forecast=share * F.col("total") / days
            ),
        )
    )


def _exits_by_hour_of_day(reports: DataFrame, cutoff_s: int) -> DataFrame:
    """Count exits before the cutoff and on the forecast day, in 24 hourly rows per expressway."""
    return (
        reports.where(f"{EXIT_JOB.kept} AND time_s >= 0 AND time_s < {cutoff_s + DAY}")
        .groupBy("xway", F.expr(f"time_s % {DAY} div {HOUR} AS hour"))
        .agg(*alias_columns(n_past=f"count_if(time_s < {cutoff_s})", n_all="count(*)"))
        .groupBy("xway")
        .agg(
            *alias_columns(
                hours="map_from_entries(collect_list((hour, struct(n_past, n_all))))"
            )
        )
        .selectExpr("*", "explode(sequence(0L, 23L)) AS hour")
        .selectExpr(
            "xway",
            "hour",
            "coalesce(hours[hour].n_past, 0) AS n_past",
            "coalesce(hours[hour].n_all - hours[hour].n_past, 0) AS n_reports",
        )
    )


def forecast_speeds(reports: DataFrame, cutoff_s: int, seconds: int = 900) -> DataFrame:
    """Forecast mean speed per location and window from ``cutoff_s`` onward, using lagged speeds.

    ``baseline`` is the location's mean before the cutoff. A regression estimates how much of a
    recent deviation from it persists, with separate features for queues and for the last third of
    the previous window.
    """
    require_multiple(seconds, cutoff_s=cutoff_s)
    before_cutoff = F.col("window_start") < cutoff_s
    in_last_third = f"pmod(time_s, {seconds}) * 3 >= {2 * seconds}"
    speed_aggs = alias_columns(
        avg_speed="avg(spd)", closing_speed=f"avg(IF({in_last_third}, spd, NULL))"
    )
    traffic = reports.where(is_valid_traffic_report("time_s", *LOCATION_KEYS))
    location_window = Window.partitionBy(*LOCATION_KEYS)
    lag_window = location_window.orderBy(F.expr(f"window_start div {seconds}"))
    history_cols = {
        "own_mean": F.avg(F.when(before_cutoff, F.col("avg_speed"))).over(
            location_window
        ),
        "last": F.first("avg_speed").over(lag_window.rangeBetween(-1, -1)),
        "closing": F.first("closing_speed").over(lag_window.rangeBetween(-1, -1)),
        "before_last": F.first("avg_speed").over(lag_window.rangeBetween(-2, -2)),
    }
    window_stats = materialize(
        aggregate_windows(traffic, seconds, LOCATION_KEYS, speed_aggs).withColumns(
            history_cols
        )
    )
    (network_mean,) = window_stats.where(before_cutoff).agg(F.avg("avg_speed")).first()
    window_stats = window_stats.withColumn(
        "baseline", F.coalesce("own_mean", F.lit(network_mean))
    )
    features = [
        *(
            f"coalesce({speed} - baseline, 0)"
            for speed in ("last", "closing", "before_last")
        ),
        *(f"least({speed} - {_QUEUE_SPEED}, 0)" for speed in ("last", "closing")),
    ]
    deviation = fit_ridge_regression(
        window_stats.where(before_cutoff), features, "avg_speed - baseline"
    )
    forecast = clamp(F.col("baseline") + deviation, 0, MAX_SPEED)
    return window_stats.where(~before_cutoff & F.col("baseline").isNotNull()).select(
        "window_start",
        *LOCATION_KEYS,
        "avg_speed",
        "baseline",
        forecast.alias("forecast"),
    )


def forecast_durations(
    journeys: DataFrame, cutoff_s: int, prior_seconds: int = HOUR
) -> DataFrame:
    """Predict journey durations from ``cutoff_s`` onward, training on journeys that ended earlier.

    A regression on route features gives a baseline duration, which is scaled by the vehicle's
    historical ratio of actual to baseline time. ``prior_seconds`` smooths that ratio toward 1.
    """
    journeys = materialize(journeys)
    ended_before_cutoff = f"entry_s + duration_s < {cutoff_s:d}"
    city_bounds = (CENTRE_SEGMENT - _CITY_RADIUS, CENTRE_SEGMENT + _CITY_RADIUS)
    features = [
        _miles_within(0, NUM_SEGMENTS - 1),
        _miles_within(*city_bounds),
        "int(entry_xway != exit_xway)",
    ]
    baseline = fit_ridge_regression(
        journeys.where(ended_before_cutoff), features, "duration_s"
    )
    with_history = with_group_measures(
        journeys.where(baseline.isNotNull()).withColumn(
            "usual_s", clamp(baseline, 1, MAX_JOURNEY_SECONDS)
        ),
        ["vid"],
        spread_by="entry_s",
        taken=("sum", f"IF({ended_before_cutoff}, duration_s, 0)"),
        expected=("sum", f"IF({ended_before_cutoff}, round(usual_s), 0)"),
    )
    ratio = (prior_seconds + F.col("taken")) / (prior_seconds + F.col("expected"))
    predicted = clamp(F.col("usual_s") * ratio, 1, MAX_JOURNEY_SECONDS).alias(
        "predicted_s"
    )
    return with_history.where(f"entry_s >= {cutoff_s}").select(
        "vid", "entry_s", "duration_s", predicted
    )


def _miles_within(first_seg: int, last_seg: int) -> str:
    """Return a SQL expression for the miles a journey covers within a range of segments."""
    endpoints = (
        f"greatest({first_seg}, least({column}, {last_seg}))"
        for column in ("entry_seg", "exit_seg")
    )
    return f"abs({' - '.join(endpoints)})"


def forecast_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly exit counts for day four of the live feed, training on the first three."""
    return forecast_exits(read_reports(spark, data_dir), DEFAULT_CUTOFF)


def forecast_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's speed 15 minutes ahead, from day four of the live feed onward."""
    return forecast_speeds(read_reports(spark, data_dir), DEFAULT_CUTOFF)


def predict_journey_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each journey from day four of the live feed onward."""
    return forecast_durations(
        find_journeys(read_reports(spark, data_dir)), DEFAULT_CUTOFF
    )
