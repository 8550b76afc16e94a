"""Test query plan and execution properties that only matter at cluster scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.operators.joins import with_group_measures
from milepost.operators.ordered import (
    Ordering,
    pair_consecutive_rows,
    with_preceding_aggregates,
)
from milepost.plans import congestion, enforcement, ramps, rankings, speed_map, stages
from milepost.sources.scratch import materialize, scratch_path, shared_folder

ORDER = Ordering(("vid",), "time_s")


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Simulate a large input by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: pair_consecutive_rows(df, ORDER, within=60),
        lambda df: pair_consecutive_rows(df, ORDER, within=7_200),
        lambda df: with_preceding_aggregates(df, ORDER, n=("sum", "1L")),
        lambda df: with_group_measures(df, ["vid"], "time_s", n=("sum", "1L")),
    ],
    ids=["near neighbours", "far neighbours", "running measures", "group measures"],
)
def test_skewed_key_is_distributed_across_partitions(as_if_large, operator):
    skewed_df = as_if_large.range(120_000).selectExpr(
        "id div 1000000 AS vid", "id AS time_s"
    )
    result = operator(skewed_df).withColumn("task", F.spark_partition_id()).toArrow()
    partition_fractions = result["task"].to_pandas().value_counts(normalize=True)
    assert partition_fractions.max() < 0.15


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(stages.speeder_lists)
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert (
        "EqualTo(dir,0)" in pushed_filters
        and "GreaterThanOrEqual(seg,40)" in pushed_filters
    )
    assert "pos" not in read_schema and "received_s" not in read_schema


@pytest.mark.parametrize(
    "query",
    [
        enforcement.zone_speeders,
        enforcement.posted_limit_speeders,
        congestion.incident_slowdowns,
        ramps.exit_count_trends,
    ],
)
def test_range_and_cross_joins_are_planned_as_equi_joins(plan_of, query):
    plan = plan_of(query)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_ranking_applies_partial_top_n_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(rankings.fastest_vehicles_ranking)


def test_gap_filling_steps_share_one_shuffle(plan_of):
    assert plan_of(speed_map.fill_speed_gaps).count("Arguments: hashpartitioning") == 3


def test_materialize_checkpoints_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(5)).count() == 5
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert scratch_path(spark, "notes").startswith(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(9).count())
        )
    assert counts == [9]
