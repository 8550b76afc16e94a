"""Speed rankings: fastest vehicle per segment, top vehicles per expressway and record history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import VALID_SPEED, all_of, in_segment, all_not_null
from milepost.operators.folds import Fold, fold_windows
from milepost.operators.ordered import Ordering
from milepost.operators.speeds import (
    FASTEST_FIRST,
    aggregate_speeds,
    get_fastest_vehicles,
    whole_mean_speeds,
)
from milepost.operators.tallies import TIMED_SPEED_AGG, WHOLE_MEAN_SPEED
from milepost.operators.windows import aggregate_windows
from milepost.parameters import require_positive
from milepost.road import CENTRE_SEGMENT, HOUR, PERIOD
from milepost.sources.tables import read_reports


def find_segment_winners(reports: DataFrame) -> DataFrame:
    """Return the vehicle with the top integer hourly average speed per segment and ten-hour period.

    Expressways and directions are combined. Ties are broken by earliest report, then lowest id.
    """
    complete_reports = reports.where(
        all_not_null("time_s", "vid", "spd", "xway", "seg")
    )
    averages = whole_mean_speeds(
        aggregate_speeds(complete_reports, HOUR, ("seg", "vid"))
    )
    return get_fastest_vehicles(averages, PERIOD, ["seg"]).select(
        "window_start",
        "seg",
        "vid",
        "winner_xway",
        "first_time",
        "max_avg_speed",
        "n_groups",
    )


def rank_vehicles(reports: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` vehicles per expressway and ten-hour period by best hourly average.

    A vehicle can only be in a period's top N if it is also in the top N of its best hour. Spark
    applies that limit in each task before the shuffle, so no task sorts all the vehicles of a
    busy expressway.
    """
    require_positive(places=places)
    rank_window = Window.partitionBy("xway", "window_start").orderBy(
        F.desc("avg_speed"), "first_time", "vid"
    )

    def select_top_n(averages: DataFrame) -> DataFrame:
        ranked = averages.withColumn("place", F.row_number().over(rank_window))
        return ranked.where(F.col("place") <= places)

    valid_reports = reports.where(
        all_of(all_not_null("time_s", "vid", "xway"), VALID_SPEED)
    )
    best_hour_agg = alias_columns(
        best=f"min_by(struct(avg_speed, first_time, n_reports), {FASTEST_FIRST})"
    )
    candidates = aggregate_windows(
        select_top_n(_hourly_averages(valid_reports, "xway", "vid")),
        PERIOD,
        ["xway", "vid"],
        best_hour_agg,
        time="window_start",
    ).select("window_start", "xway", "vid", "best.*")
    rank = F.col("place").cast("bigint")
    return select_top_n(candidates).select(
        "window_start", "xway", rank, "vid", "avg_speed", "first_time", "n_reports"
    )


def _hourly_averages(reports: DataFrame, *keys: str) -> DataFrame:
    aggregates = aggregate_windows(reports, HOUR, keys, TIMED_SPEED_AGG.aggregates())
    return aggregates.withColumn("avg_speed", F.expr(WHOLE_MEAN_SPEED))


def _merge_record_states(earlier: Column, later: Column) -> Column:
    record_speed = F.element_at(earlier["records"], -1)["avg_speed"]
    new_records = F.filter(
        later["records"], lambda record: record["avg_speed"] > record_speed
    )
    records = F.concat(earlier["records"], new_records)
    return F.struct(*alias_columns(n=earlier["n"] + later["n"], records=records))


# Collects the rows whose avg_speed is strictly greater than in all preceding rows, and sums n.
SPEED_RECORDS = Fold(
    start=lambda row: F.struct(*alias_columns(n=row["n"], records=F.array(row))),
    join=_merge_record_states,
    finish=lambda state: {
        "n_groups": state["n"],
        "record_vids": state["records"]["vid"],
        "record_speeds": state["records"]["avg_speed"],
    },
)


def compute_speed_record_history(
    reports: DataFrame, segment: int, period_seconds: int = PERIOD
) -> DataFrame:
    """Return the sequence of record-breaking hourly average speeds in a segment for each period.

    Averages are ordered by first report time, then vehicle id. A tie does not set a record, so
    equal averages are reduced to the earliest one, along with their count, before the fold.
    """
    segment_reports = reports.where(
        all_of(in_segment(segment), all_not_null("time_s", "vid", "spd"))
    )
    candidates = aggregate_windows(
        _hourly_averages(segment_reports, "vid"),
        period_seconds,
        ["avg_speed"],
        alias_columns(earliest="min(struct(first_time, vid))", n="count(*)"),
        time="first_time",
    ).select("earliest.*", "avg_speed", "n")
    order = Ordering((), "first_time", ("vid", "avg_speed", "n"))
    return fold_windows(candidates, SPEED_RECORDS, order, period_seconds)


def max_speed_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest vehicle in the live feed per segment and ten-hour period."""
    return find_segment_winners(read_reports(spark, data_dir))


def fastest_vehicles_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest vehicles per expressway and ten-hour period."""
    return rank_vehicles(read_reports(spark, data_dir))


def speed_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the central segment's speed record history for each ten-hour period."""
    return compute_speed_record_history(read_reports(spark, data_dir), CENTRE_SEGMENT)
