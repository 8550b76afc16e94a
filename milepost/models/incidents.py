"""Incident detection from reports, trained on the incidents logged by road staff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import is_valid_traffic_report
from milepost.models.fitting import DEFAULT_CUTOFF, fit_logistic_regression
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_multiple
from milepost.road import LOCATION_KEYS
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_reports, read_table

# Stopped and crawling vehicles indicate a blocked lane; ordinary congestion is uniformly slow.
_INCIDENT_FEATURES = {
    "avg_speed": "avg(spd)",
    "min_speed": "min(spd)",
    "max_speed": "max(spd)",
    "stopped_share": "avg(int(spd = 0))",
    "crawling_share": "avg(int(spd < 20))",
}


def score_incidents(
    reports: DataFrame, incidents: DataFrame, cutoff_s: int, seconds: int = 300
) -> DataFrame:
    """Predict the probability of an incident per location and window from ``cutoff_s`` onward.

    Each window is scored from its own reports only, so the score is available as soon as it ends.
    ``has_incident`` indicates whether a logged incident at that location overlaps the window.
    """
    require_multiple(seconds, cutoff_s=cutoff_s)
    traffic = reports.where(is_valid_traffic_report("time_s", *LOCATION_KEYS))
    window_start = F.col("cell.window_start").outer()
    overlapping = incidents.alias("log").where(
        (F.col("start_s") < F.least("end_s", F.try_add(window_start, F.lit(seconds))))
        & (F.col("end_s") > window_start)
    )
    for key in LOCATION_KEYS:
        overlapping = overlapping.where(
            F.col(f"log.{key}") == F.col(f"cell.{key}").outer()
        )
    window_stats = aggregate_windows(
        traffic, seconds, LOCATION_KEYS, alias_columns(**_INCIDENT_FEATURES)
    ).alias("cell")
    window_stats = materialize(
        window_stats.select("*", overlapping.exists().alias("has_incident"))
    )
    before_cutoff = F.col("window_start") < cutoff_s
    score = fit_logistic_regression(
        window_stats.where(before_cutoff), list(_INCIDENT_FEATURES), "has_incident"
    )
    return window_stats.where(~before_cutoff).select(
        "window_start", *LOCATION_KEYS, "has_incident", score.alias("score")
    )


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident scores per five-minute window from day four of the live feed onward."""
    incidents = read_table(spark, data_dir, "incident_log")
    return score_incidents(read_reports(spark, data_dir), incidents, DEFAULT_CUTOFF)
