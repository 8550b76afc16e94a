"""Audits of uploaded files: strict-mode validation and out-of-order line detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns, records
from milepost.operators.ordered import Ordering, with_preceding_aggregates
from milepost.operators.parsing import parse_lines
from milepost.plans.standard import STANDARD_JOBS, WindowPlan
from milepost.road import REQUIRED_FIELDS
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

FILE_ORDER = Ordering(("file_name",), "line_no", slice_width=4_096)


def validate_files(
    lines: DataFrame, jobs: Sequence[WindowPlan] = STANDARD_JOBS
) -> DataFrame:
    """Report whether each file passes strict mode for each job, and its first malformed line.

    A line is malformed for a job if a required field fails to parse, regardless of the job's filter.
    """
    validation_results = records(
        {
            "job": F.lit(job.name),
            "n_lines": "count(*)",
            "n_bad": f"count_if(NOT ({job.readable}))",
            "first_bad_line_no": f"min(IF({job.readable}, NULL, line_no))",
        }
        for job in jobs
    )
    return (
        parse_lines(lines, REQUIRED_FIELDS)
        .groupBy("file_name")
        .agg(validation_results.alias("verdicts"))
        .select("file_name", F.inline("verdicts"))
        .withColumn("passes", F.col("n_bad") == 0)
    )


def measure_out_of_order_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines that are out of event-time order, and compute their maximum lag.

    A stream with no watermark delay relies on ascending event time. Lines without a parseable
    timestamp are skipped, but a file containing only such lines still appears in the output.
    """
    line_times = parse_lines(lines, ["time_s"]).select("file_name", "line_no", "time_s")
    return (
        with_preceding_aggregates(
            materialize(line_times), FILE_ORDER, latest=("max", "time_s")
        )
        .groupBy("file_name")
        .agg(
            *alias_columns(
                n_timed="count(time_s)",
                n_out_of_order="count_if(latest > time_s)",
                max_lag_s="max(IF(latest > time_s, try_subtract(latest, time_s), 0))",
            )
        )
    )


def strict_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which archived uploads each of the three standard jobs would accept in strict mode."""
    return validate_files(read_table(spark, data_dir, "report_lines"))


def arrival_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each archived upload deviates from event-time order."""
    return measure_out_of_order_lines(read_table(spark, data_dir, "report_lines"))
