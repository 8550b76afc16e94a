"""Tests for connected components and the salted skew join."""

import random

import pytest
from pyspark.sql import functions as F

from milepost.llm.components import label_components
from milepost.llm.joins import skew_join
from milepost.session import session_settings
from tests.llm.corpora import brute_force_components
from tests.support import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize("links_per_task", [120, 500_000])
def test_components_match_brute_force_on_path_star_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(-100, 100)]
    edges += [(2**63 - 1, leaf) for leaf in range(1000, 1100)]
    edges += [tuple(rng.sample(range(2000, 2150), 2)) for _ in range(90)]
    edges_df = make_dataframe(
        spark, [*edges, *edges[:9], (7777, 7777)], "a BIGINT, b BIGINT"
    )
    labels = dict(collect_sorted_rows(label_components(edges_df, links_per_task)))
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = brute_force_components(
        list({a for a, _ in symmetric_edges}), lambda a, b: (a, b) in symmetric_edges
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_empty_edge_list_returns_no_labels(spark):
    assert (
        label_components(make_dataframe(spark, [], "a BIGINT, b BIGINT")).count() == 0
    )


def test_skew_join_matches_regular_join_with_hot_key(spark):
    skewed_df = spark.range(900).selectExpr("id", "if(id < 600, 0, id) AS k")
    lookup_df = spark.range(800).selectExpr("id AS k", "id + 1 AS v")
    assert collect_sorted_rows(
        skew_join(skewed_df, lookup_df, ["k"], "left")
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "k", "left"))


def test_skew_join_distributes_hot_key_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, shuffle_join_conf):
        skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
        joined_df = skew_join(skewed_df, spark.range(90_000).toDF("k"), ["k"])
        partition_sizes = collect_sorted_rows(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    assert max(size for _, size in partition_sizes) < 0.1 * 90_000
