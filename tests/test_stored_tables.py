"""Test incremental batch updates to stored tables."""

import pytest
from pyspark.sql import functions as F

from milepost.jobs import upserts
from milepost.jobs.backfill import SpeederBackfill, speeder_table
from milepost.operators.joins import semi_join
from milepost.parameters import CENTRE_SPEED_CHECK
from milepost.plans.standard import speeder_list_plan
from milepost.road import HOUR
from milepost.sources.files import SharedPath
from milepost.sources.stored_table import MergeOnReadTable
from milepost.sources.tables import read_reports
from milepost.sql_text import equivalent_sql
from milepost.streaming.standard import stream_eastbound_speeders
from tests.awkward import BATCHES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_report,
    collect_sorted_rows,
    run_sql,
)

SCHEMA = "part BIGINT, n BIGINT"


def totals(rows):
    return rows.groupBy("part").agg(F.sum("n").alias("n"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, F.col("part"), totals, most_folders=2
    )


def test_batches_append_deltas_until_partition_is_compacted(spark, open_table):
    table = open_table()
    table.add(0, make_dataframe(spark, [(1, 10), (2, 20)], SCHEMA))
    initial_files = table.read().inputFiles()
    unchanged_files = table.read([1]).inputFiles()
    table.add(2, make_dataframe(spark, [(2, 1), (3, 30)], SCHEMA))
    assert (
        set(initial_files) < set(table.read().inputFiles())
        and not table.unused_folders()
    )
    table.add(1, make_dataframe(spark, [(2, 1)], SCHEMA))
    assert collect_sorted_rows(open_table().read()) == [(1, 10), (2, 22), (3, 30)]
    assert (
        table.read([1]).inputFiles() == unchanged_files
        and len(table.read([2]).inputFiles()) == 1
    )
    assert len(table.unused_folders()) == 3 and table.batches == [range(3)]


def test_filtered_append_is_idempotent_and_commits_only_on_success(spark, open_table):
    df = make_dataframe(spark, [(1, 5), (2, 6), (1, 0), (3, None)], SCHEMA)
    predicate = F.col("n") > 0
    with pytest.raises(InterruptedError), open_table().sifting(0, df, predicate):
        raise InterruptedError
    assert not open_table().holds(0) and collect_sorted_rows(open_table().read()) == []
    for _ in range(2):
        with open_table().sifting(0, df, predicate) as (matched_df, unmatched_df):
            assert (
                collect_sorted_rows(matched_df),
                collect_sorted_rows(unmatched_df),
            ) == ([(1, 5), (2, 6)], [(1, 0), (3, None)])
            assert not set(matched_df.inputFiles()) & set(unmatched_df.inputFiles())
    assert collect_sorted_rows(open_table().read()) == [(1, 5), (2, 6)]


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_semi_join_keeps_only_matching_keys(spark, broadcast_rows):
    df = make_dataframe(spark, [(1, 1), (1, 2), (2, 3), (None, 4)], SCHEMA)
    keys_df = make_dataframe(spark, [(1,), (1,), (3,)], "part BIGINT")
    assert collect_sorted_rows(semi_join(df, keys_df, broadcast_rows)) == [
        (1, 1),
        (1, 2),
    ]


def test_batch_interrupted_before_commit_has_no_effect(spark, open_table, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    changes = make_dataframe(spark, [(1, 1)], SCHEMA)
    open_table().add(0, changes)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", interrupt_commit)
        open_table().add(1, changes)
    assert collect_sorted_rows(open_table().read()) == [(1, 1)]
    for _ in range(2):
        open_table().add(1, changes)
    assert collect_sorted_rows(open_table().read()) == [(1, 2)]


def test_replace_overwrites_only_specified_partitions(spark, open_table):
    table = open_table()
    table.replace(0, [], make_dataframe(spark, [(1, 1), (2, 1)], SCHEMA))
    table.replace(1, ["2"], make_dataframe(spark, [(1, 2), (2, 2)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 3), (2, 2)]


def test_late_position_upsert_does_not_rewrite_other_vehicles(spark, tmp_path):
    reports = make_dataframe(
        spark,
        [*(make_report(50, vid=vid) for vid in range(99)), make_report(5, batch_no=1)],
    )
    table = upserts.LastPositionTable(spark, str(tmp_path))
    table.apply_all(reports)
    assert (
        spark.read.parquet(str(tmp_path / "data"), recursiveFileLookup=True).count()
        == 100
    )
    assert collect_sorted_rows(
        table.read().where("n_reports > 1").select("time_s", "first_time")
    ) == [(50, 5)]


@pytest.mark.parametrize(
    "kind, arguments, query",
    [
        (upserts.ExitCountTable, (), upserts.upsert_exit_counts),
        (upserts.SegmentSpeedTable, (50,), upserts.upsert_segment_speeds),
        (upserts.LastPositionTable, (), upserts.upsert_last_position),
    ],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, kind, arguments, query
):
    reports = read_reports(spark, awkward_dir)
    for batch_no in (BATCHES[-1], BATCHES[1], BATCHES[-1]):
        kind(spark, str(tmp_path), *arguments).apply_batch(batch_no, reports)
    table = kind(spark, str(tmp_path), *arguments)
    table.apply_all(reports)
    assert_same_rows(table.read(), run_sql(awkward_dir, equivalent_sql(query)))


def test_fastest_flag_is_reassigned_when_average_speed_drops(spark, tmp_path):
    first_batch = [make_report(0, vid=1, spd=90), make_report(HOUR, vid=2, spd=80)]
    reports = make_dataframe(
        spark, [*first_batch, make_report(30, vid=1, spd=10, batch_no=1)]
    )
    table = upserts.SegmentSpeedTable(spark, str(tmp_path), 50)
    for batch_no, fastest_vid in enumerate((1, 2)):
        table.apply_batch(batch_no, reports)
        assert collect_sorted_rows(table.read().where("is_fastest").select("vid")) == [
            (fastest_vid,)
        ]


def test_backfill_removes_emptied_window_without_rewriting_other_hours(spark, tmp_path):
    rows = [
        make_report(0, spd=70),
        make_report(HOUR, spd=70),
        make_report(30, spd=10, batch_no=1),
    ]
    backfill = SpeederBackfill(make_dataframe(spark, rows), CENTRE_SPEED_CHECK)
    table = speeder_table(spark, str(tmp_path))
    table.replace(0, (), backfill.published_speeders())
    second_hour_files = table.read(["1"]).inputFiles()
    backfill.correct(table)
    assert collect_sorted_rows(backfill.revisions()) == [
        (0, 1, "withdrawn", 70.0, 40.0, 1)
    ]
    assert table.read().inputFiles() == second_hour_files
