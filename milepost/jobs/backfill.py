"""Backfill the published speeder lists with late-arriving reports."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import any_of
from milepost.operators.joins import join_lookup
from milepost.operators.lateness import LATEST_TIME_AGG, mark_late
from milepost.operators.tallies import LAST_TIME, SPEED_SUM
from milepost.operators.windows import aggregate_windows
from milepost.parameters import CENTRE_SPEED_CHECK, SpeedCheck
from milepost.plans.standard import speeder_list_plan
from milepost.sources.days import storage_hour
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.stored_table import MergeOnReadTable
from milepost.sources.tables import bigint_schema, read_reports

_SPEEDER_COLUMNS = ("window_start", "vid", "first_time", "xway")
_IS_REVISED = "published_speeding != final_speeding"


def speeder_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of each speeder's first report per window; ``list_vehicles`` builds lists."""
    return MergeOnReadTable(
        spark, path, bigint_schema(*_SPEEDER_COLUMNS), storage_hour("window_start")
    )


class SpeederBackfill:
    """Compares speeding per vehicle and window as published and with late reports included."""

    def __init__(self, reports: DataFrame, check: SpeedCheck) -> None:
        self._verdicts = materialize(_evaluate_published_and_final(reports, check))

    def revisions(self) -> DataFrame:
        """Return the vehicles that must be 'added' to or 'withdrawn' from a published window."""
        return self._verdicts.where(_IS_REVISED).selectExpr(
            "window_start",
            "vid",
            "IF(final_speeding, 'added', 'withdrawn') AS revision",
            "published_speed",
            "final_speed",
            "n_late",
        )

    def published_speeders(self) -> DataFrame:
        """Return the speeders as published by the stream, excluding late reports."""
        return _select_speeders(self._verdicts, "published")

    def correct(self, table: MergeOnReadTable) -> None:
        """Overwrite only the windows of a ``speeder_table`` whose lists have changed.

        Besides causing a revision, a late report can reorder a list if it is a speeder's earliest.
        Unchanged hourly partitions are not rewritten, and the operation is idempotent.
        """
        is_reordered = "final_speeding AND published_first != final_first"
        changed = self._verdicts.where(any_of(_IS_REVISED, is_reordered))
        affected = changed.selectExpr("window_start", "true AS is_affected").distinct()
        partitions = table.parts_of(affected)
        existing = join_lookup(
            table.read(partitions), affected, ["window_start"], "left"
        )
        unchanged = existing.where("is_affected IS NULL").select(*_SPEEDER_COLUMNS)
        corrected = _select_speeders(
            join_lookup(self._verdicts, affected, ["window_start"]), "final"
        )
        next_batch = max((batch_range.stop for batch_range in table.batches), default=0)
        table.replace(next_batch, partitions, unchanged.union(corrected))


def _select_speeders(evaluations: DataFrame, prefix: str) -> DataFrame:
    return (
        evaluations.where(f"{prefix}_speeding")
        .select("*", f"{prefix}_first.*")
        .select(*_SPEEDER_COLUMNS)
    )


def _evaluate_published_and_final(reports: DataFrame, check: SpeedCheck) -> DataFrame:
    job = speeder_list_plan(check).windows
    agg_exprs = job.tally.plus(last_time=LAST_TIME).aggregates()
    aggregates = aggregate_windows(
        reports.where(job.kept), job.seconds, ["vid", "batch_no"], agg_exprs
    )
    aggregates = materialize(aggregates)
    batch_max_times = LATEST_TIME_AGG.merge(aggregates.select("batch_no", "last_time"))
    return (
        mark_late(aggregates, batch_max_times, job.seconds)
        .selectExpr("*", f"{SPEED_SUM} AS speed_sum")
        .groupBy("window_start", "vid")
        .agg(
            *alias_columns(
                published_first="min(first_report) FILTER (WHERE NOT is_late)",
                published_speed="""sum(speed_sum) FILTER (WHERE NOT is_late)
                                   / sum(n_reports) FILTER (WHERE NOT is_late)""",
                final_first="min(first_report)",
                final_speed="sum(speed_sum) / sum(n_reports)",
                n_late="sum(IF(is_late, n_reports, 0))",
            )
        )
        .selectExpr(
            "*",
            f"(published_speed > {check.speed_limit}) IS TRUE AS published_speeding",
            f"final_speed > {check.speed_limit} AS final_speeding",
        )
    )


def late_speeder_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published city centre speeders, backfill them, and return the revisions."""
    backfill = SpeederBackfill(read_reports(spark, data_dir), CENTRE_SPEED_CHECK)
    table = speeder_table(spark, scratch_path(spark, "speeders"))
    table.replace(0, (), backfill.published_speeders())
    backfill.correct(table)
    return backfill.revisions()
