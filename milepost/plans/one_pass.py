"""Compute the aggregates and rejected lines of several jobs in a single pass over raw lines.

Parsing dominates a job's cost, so it must run only once, and the parsed lines are too large to
persist. Each line is therefore exploded into a tagged group for every job that accepts it, or a
group of its own if it is rejected. Text file lines are also counted per input split, so that line
numbers can be derived for the rejected ones afterwards. A single aggregation computes all of these
groups, and its result is small.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.expressions import alias_columns
from milepost.functions.predicates import any_of, all_not_null
from milepost.functions.times import floor_to
from milepost.operators.parsing import parse_lines
from milepost.operators.tallies import N_REPORTS, AggregateSpec
from milepost.plans.standard import WindowPlan
from milepost.road import REPORT_FIELDS
from milepost.sources.lines import SPLIT_KEYS, locate_lines, locate_splits

_REJECTED_TAG = -1
_SPLITS_TAG = -2


class SinglePassAggregator:
    """Aggregate several jobs at once with ``groups``; the other methods query its stored result.

    The ``group_by`` columns are added to every grouping key and returned by every method.
    """

    def __init__(
        self, jobs: Sequence[WindowPlan], group_by: Sequence[str] = ()
    ) -> None:
        self._jobs, self._by = list(jobs), list(group_by)

    def groups(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Aggregate unnumbered lines. With ``strict``, fail if a line is malformed for any job."""
        fields = [
            name
            for name in REPORT_FIELDS
            if any(name in job.fields for job in self._jobs)
        ]
        conditions_by_tag = {index: job.kept for index, job in enumerate(self._jobs)}
        conditions_by_tag[_REJECTED_TAG] = f"NOT ({all_not_null(*fields)})"
        keys_by_tag = {index: job.keys for index, job in enumerate(self._jobs)}
        agg_spec = AggregateSpec.union(
            [AggregateSpec(n_reports=N_REPORTS), *(job.tally for job in self._jobs)]
        )
        if "line_no" in lines.columns:
            keys_by_tag[_REJECTED_TAG] = ("file_name", "line_no", "line")
        else:
            lines = lines.withColumn("row_id", F.monotonically_increasing_id())
            keys_by_tag |= {
                _REJECTED_TAG: (*SPLIT_KEYS, "row_id", "line"),
                _SPLITS_TAG: SPLIT_KEYS,
            }
            conditions_by_tag[_SPLITS_TAG], agg_spec = "true", agg_spec.plus(
                first_id=("min", "row_id")
            )
        matching_tags = F.array(
            *(
                F.when(F.expr(condition), tag)
                for tag, condition in conditions_by_tag.items()
            )
        )
        return (
            parse_lines(lines, fields, insist_on=fields if strict else ())
            .where(any_of(*conditions_by_tag.values()))
            .withColumn("use", F.explode(matching_tags))
            .where(all_not_null("use"))
            .groupBy(*self._by, *self._group_columns(keys_by_tag))
            .agg(*agg_spec.aggregates())
        )

    def groups_of(self, groups: DataFrame, job_index: int) -> DataFrame:
        """Filter and retag batch or streaming groups to match the output of a single-job pass."""
        job_name = self._jobs[job_index].name
        tag_col = F.col("use")
        belongs_to_job = tag_col.isin(job_index, _SPLITS_TAG) | F.array_contains(
            F.split("rejected_by", ","), job_name
        )
        single_job_cols = {
            "use": F.least(tag_col, F.lit(0)),
            "rejected_by": F.when(tag_col == _REJECTED_TAG, job_name),
        }
        return groups.where(belongs_to_job).withColumns(single_job_cols)

    def tallies(
        self, groups: DataFrame, job: WindowPlan, *extra_exprs: str
    ) -> DataFrame:
        """Return the equivalent of ``job.tallies`` on the valid lines, plus any ``extra_exprs``."""
        job_index = self._jobs.index(job)
        return self._of_use(
            groups, job_index, job.keys, "window_start", *job.tally.names, *extra_exprs
        )

    def rejected(self, groups: DataFrame) -> DataFrame:
        """Return each malformed line with its file name, line number and ``rejected_by`` jobs."""
        rejected_by_expr = "split(rejected_by, ',') AS rejected_by"
        if "key_line_no" in groups.columns:
            return self._of_use(
                groups,
                _REJECTED_TAG,
                ("file_name", "line_no", "line"),
                rejected_by_expr,
            )
        rejected_lines = self._of_use(
            groups, _REJECTED_TAG, (*SPLIT_KEYS, "row_id", "line"), rejected_by_expr
        )
        numbered_lines = locate_lines(rejected_lines, self.splits(groups))
        return numbered_lines.select(
            *self._by, "file_name", "line_no", "line", "rejected_by"
        )

    def splits(self, groups: DataFrame) -> DataFrame:
        """Return ``first_id`` and ``n_lines`` for each input split of the text files."""
        return self._of_use(
            groups, _SPLITS_TAG, SPLIT_KEYS, "first_id", "n_reports AS n_lines"
        )

    def files(self, groups: DataFrame) -> DataFrame:
        """Return each text file's ``n_lines`` and first malformed ``line`` and ``line_no``, if any."""
        rejected_lines = self._of_use(
            groups, _REJECTED_TAG, (*SPLIT_KEYS, "row_id", "line")
        )
        split_aggs = alias_columns(first_id="min(first_id)", n_lines="sum(n_lines)")
        group_keys = [name for name in self._by if name not in SPLIT_KEYS]
        splits = (
            rejected_lines.unionByName(self.splits(groups), allowMissingColumns=True)
            .groupBy(*group_keys, *SPLIT_KEYS)
            .agg(
                *split_aggs,
                *alias_columns(row_id="min(row_id)", line="min_by(line, row_id)"),
            )
        )
        first_rejected_aggs = alias_columns(
            line_no="min(line_no)", line="min_by(line, line_no)"
        )
        return (
            locate_splits(splits)
            .selectExpr("*", "n_before + row_id - first_id + 1 AS line_no")
            .groupBy(*group_keys, "file_name")
            .agg(*first_rejected_aggs, *alias_columns(n_lines="sum(n_lines)"))
        )

    def _of_use(
        self, groups: DataFrame, tag: int, keys: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        key_exprs = (f"key_{key} AS {key}" for key in keys if key not in self._by)
        return groups.where(f"use = {tag}").selectExpr(
            *self._by, *key_exprs, *extra_exprs
        )

    def _group_columns(self, keys_by_tag: dict[int, Sequence[str]]) -> list[Column]:
        """Build the key and window grouping columns; each is null for tags that do not use it."""
        tag_col = F.col("use")
        tags_by_key = defaultdict(list)
        window_starts = []
        rejecting_jobs = []
        for tag, keys in keys_by_tag.items():
            for key in keys:
                if key not in self._by:
                    tags_by_key[key].append(tag)
        for tag, job in enumerate(self._jobs):
            window_starts.append(
                F.when(tag_col == tag, floor_to("time_s", job.seconds))
            )
            rejecting_jobs.append(F.when(~F.expr(job.readable), job.name))
        return alias_columns(
            **{
                f"key_{key}": F.when(tag_col.isin(tags), F.col(key))
                for key, tags in tags_by_key.items()
            },
            window_start=F.coalesce(*window_starts),
            use=tag_col,
            rejected_by=F.when(
                tag_col == _REJECTED_TAG, F.concat_ws(",", *rejecting_jobs)
            ),
        )
