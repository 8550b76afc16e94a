"""Live feed data quality checks: invalid values, heavy hitters, faulty clocks and report loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, records
from milepost.functions.predicates import (
    IN_TRAVEL_LANE,
    ON_RAMP,
    VALID_DIRECTION,
    VALID_POSITION,
    VALID_SEGMENT,
    VALID_SPEED,
    any_of,
    all_not_null,
)
from milepost.functions.times import floor_to
from milepost.operators.ordered import Ordering, pair_consecutive_rows
from milepost.road import DAY, ENTRY_LANE, EXIT_LANE, REPORT_INTERVAL
from milepost.sources.tables import read_reports

# The SQL predicate that each field of a valid report must satisfy.
_FIELD_VALIDITY_RULES = {
    "time_s": "time_s >= 0",
    "vid": "vid >= 0",
    "spd": VALID_SPEED,
    "xway": "xway >= 0",
    "lane": any_of(IN_TRAVEL_LANE, ON_RAMP),
    "dir": VALID_DIRECTION,
    "seg": VALID_SEGMENT,
    "pos": VALID_POSITION,
}
_SKETCH_GROUPS = 256


def profile_fields(reports: DataFrame) -> DataFrame:
    """Compute null counts, out-of-range counts and min/max values per batch and field."""
    profiles = records(
        {
            "field_name": F.lit(name),
            "n_reports": "count(*)",
            "n_null": f"count(*) - count({name})",
            "n_out_of_range": f"count_if(NOT ({validity_rule}))",
            "min_value": f"min({name})",
            "max_value": f"max({name})",
        }
        for name, validity_rule in _FIELD_VALIDITY_RULES.items()
    )
    batch_profiles = reports.groupBy("batch_no").agg(profiles.alias("profiles"))
    return batch_profiles.select("batch_no", F.inline("profiles"))


def find_heavy_hitters(reports: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every id with at least ``share`` of the reports, and none below half that share.

    Builds fixed-size frequent-item sketches in a single pass to avoid shuffling a row per vehicle.
    ``n_total`` is exact; ``n_reports`` overestimates by less than ``share * n_total / 4``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, not {share}")
    # The sketch's error is below 3.5 times the total divided by the number of ids it tracks.
    max_items_tracked = round(16 / share)
    return (
        reports.where(all_not_null("vid"))
        # Merge in two stages so that no single task receives a sketch from every input partition.
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            *alias_columns(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(vid, {max_items_tracked})",
            )
        )
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(F.lit(True))
        .agg(
            *alias_columns(
                n_total="sum(n)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))", "n_total"
        )
        .toDF("vid", "n_reports", "n_total")
        .where(F.col("n_reports") >= 0.75 * share * F.col("n_total"))
    )


def find_faulty_clocks(reports: DataFrame) -> DataFrame:
    """Find vehicles with event times after the arrival time or before the start of the feed.

    Fast clocks do the most harm: one future-dated report advances the watermark for all vehicles.
    """
    return (
        reports.where(all_not_null("vid", "time_s"))
        .groupBy("vid")
        .agg(
            *alias_columns(
                n_reports="count(*)",
                n_ahead="count_if(time_s > received_s)",
                max_lead_s="greatest(max(try_subtract(time_s, received_s)), 0)",
                n_reset="count_if(time_s < 0)",
            )
        )
        .where("n_ahead + n_reset > 0")
    )


def count_missing_reports(reports: DataFrame, outage_threshold: int = 4) -> DataFrame:
    """Count missing reports per expressway and day, inferred from gaps in the reporting cadence.

    Vehicles report at a fixed interval, so consecutive reports several intervals apart imply
    missing ones, unless the first was on an exit ramp or the second on an entry ramp. A gap is
    attributed to the report that ends it. Gaps of ``outage_threshold`` or more reports are included
    in the totals, and also broken out as ``n_outages`` and ``n_lost_in_outages``.
    """
    reports_with_phase = reports.where(
        all_not_null("vid", "xway", "time_s")
    ).selectExpr("*", f"pmod(time_s, {REPORT_INTERVAL}) AS beat")
    order = Ordering(("vid", "beat"), "time_s", ("xway", "lane"))
    between_trips = f"earlier.lane <=> {EXIT_LANE} OR later.lane <=> {ENTRY_LANE}"
    return (
        pair_consecutive_rows(reports_with_phase, order, within=2**63 - 1)
        .where(f"distance > 0 AND NOT ({between_trips})")
        .selectExpr("later.*", f"distance div {REPORT_INTERVAL} - 1 AS n_lost")
        .groupBy(floor_to("time_s", DAY).alias("day_start"), "xway")
        .agg(
            *alias_columns(
                n_due="try_sum(n_lost + 1)",
                n_arrived="count(*)",
                n_outages=f"count_if(n_lost >= {outage_threshold:d})",
                n_lost_in_outages=f"try_sum(IF(n_lost >= {outage_threshold:d}, n_lost, 0))",
            )
        )
        .selectExpr("*", "(n_due - n_arrived) / n_due AS loss_rate")
    )


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and out-of-range values in each batch of the live feed."""
    return profile_fields(read_reports(spark, data_dir))


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with about 0.2% of all reports or more, such as factory defaults and clones."""
    return find_heavy_hitters(read_reports(spark, data_dir))


def faulty_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles in the live feed whose clocks run ahead or were reset."""
    return find_faulty_clocks(read_reports(spark, data_dir))


def report_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's daily report loss rate per expressway."""
    return count_missing_reports(read_reports(spark, data_dir))
