"""Report exports: deduplicated tables, samples and custom extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import Expression, as_column, alias_columns
from milepost.functions.predicates import ON_RAMP, VALID_DATE, all_of, all_not_null
from milepost.functions.times import event_time
from milepost.parameters import CENTRE_SPEED_CHECK, require_integers
from milepost.plans.standard import stretch_predicate
from milepost.road import FEET_PER_MILE, KILOMETRES_PER_MILE, REPORT_FIELDS
from milepost.sources.csv_output import CsvLayout
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import read_reports, write_table

_SAMPLE_BUCKETS = 2**32


def drop_retransmissions(reports: DataFrame) -> DataFrame:
    """Deduplicate reports (null-safe), adding first and last arrival times and a copy count."""
    return reports.groupBy(*REPORT_FIELDS).agg(
        *alias_columns(
            first_received_s="min(received_s)",
            last_received_s="max(received_s)",
            n_copies="count(*)",
        )
    )


def sample_vehicles(reports: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all reports for a ``fraction`` of the vehicles, so per-vehicle metrics stay accurate.

    Sampling hashes the vehicle id with the seed. It needs no shuffle and is stable as reports are
    added, and a larger fraction yields a superset of a smaller one.
    """
    require_integers(seed=seed)
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    in_sample = f"pmod(xxhash64({seed}L, vid), {_SAMPLE_BUCKETS}) < {round(fraction * _SAMPLE_BUCKETS)}"
    return reports.where(all_of(all_not_null("vid"), in_sample))


def summarize_tracks(reports: DataFrame) -> DataFrame:
    """Return the report count, time range and average speed for each vehicle."""
    return reports.groupBy("vid").agg(
        *alias_columns(
            n_reports="count(*)",
            first_time="min(time_s)",
            last_time="max(time_s)",
            avg_speed="avg(spd)",
        )
    )


def run_extract(
    reports: DataFrame,
    where: Expression,
    keep: Sequence[str],
    derived: Mapping[str, Expression],
    *,
    time: str = "time_s",
    output_path: str | None = None,
) -> DataFrame:
    """Filter and project reports using expressions given as Columns or SQL strings.

    The result has ``event_time`` (``time`` as a timestamp), then the ``keep`` and ``derived``
    columns. If ``output_path`` is given, it must not exist and is written as headerless CSV.
    """
    extract = reports.where(as_column(where)).select(
        event_time(time), *keep, *alias_columns(**derived)
    )
    if output_path:
        CsvLayout(tuple(extract.columns)).publish(extract, output_path)
    return extract


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, write it to a table, and return that table."""
    deduplicated = drop_retransmissions(read_reports(spark, data_dir))
    return write_table(deduplicated, scratch_path(spark, "distinct-reports"))


def sample_vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tracks of a 10% vehicle sample and summarize each stored track."""
    sample = sample_vehicles(read_reports(spark, data_dir), fraction=0.1, seed=1)
    return summarize_tracks(write_table(sample, scratch_path(spark, "sampled-reports")))


def corridor_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export eastbound reports from the city centre with speeds in km/h and a ramp flag."""
    return run_extract(
        read_reports(spark, data_dir),
        where=all_of(stretch_predicate(CENTRE_SPEED_CHECK), VALID_DATE),
        keep=("vid", "xway", "seg"),
        derived={"speed_kmh": F.col("spd") * KILOMETRES_PER_MILE, "on_ramp": ON_RAMP},
        output_path=scratch_path(spark, "corridor"),
    )


def misplaced_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose position is outside their segment, timestamped by arrival time."""
    return run_extract(
        read_reports(spark, data_dir),
        where=F.col("seg") != F.floor(F.col("pos") / FEET_PER_MILE),
        keep=("vid", "xway", "seg"),
        derived={"pos_miles": F.col("pos") / FEET_PER_MILE},
        time="received_s",
    )
