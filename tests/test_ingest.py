"""Tests for ingesting and merging raw lines. The malformed lines are synthetic test data."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from milepost.jobs.csv_reports import run_exit_counts
from milepost.jobs.ingest import ReportStore, run_ingest
from milepost.jobs.merge import MergedReports
from milepost.road import DAY
from milepost.session import session_settings
from milepost.sources.lines import read_lines, restore_files
from milepost.sources.tables import read_table
from milepost.streaming.feeds import line_stream
from milepost.streaming.ingest import IngestStream
from tests.support import (
    assert_same_rows,
    delete_last_commits,
    make_dataframe,
    make_report,
    collect_sorted_rows,
    write_lines,
)

FILE_BASENAME_SQL = "substring_index(file_name, '/', -1)"
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "4096"}


def line(time_s, pos="5"):
    return f"{time_s},1,50,0,1,0,50,{pos}"


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name in ("one.csv", "two and 100%+.csv"):
        write_lines(
            tmp_path / name, [f"{name}:{line_no}" for line_no in range(1, 2_001)]
        )
    with session_settings(spark, SMALL_SPLITS):
        lines = read_lines(spark, str(tmp_path))
        matches = lines.selectExpr(f"line = concat({FILE_BASENAME_SQL}, ':', line_no)")
        assert collect_sorted_rows(matches) == [(True,)] * 4_000


def test_line_numbering_fails_when_file_splits_change(spark, tmp_path):
    lines = read_lines(spark, write_lines(tmp_path / "a.csv", map(line, range(2_000))))
    with session_settings(spark, SMALL_SPLITS), pytest.raises(
        SparkRuntimeException, match="split"
    ):
        lines.collect()


def test_archive_round_trips_through_text_files(spark, small_dir, tmp_path):
    archive = read_table(spark, small_dir, "report_lines")
    restore_files(archive, str(tmp_path / "text"))
    assert_same_rows(
        read_lines(spark, str(tmp_path / "text")), archive.drop("batch_no")
    )


def test_rerun_ingests_only_new_files(spark, tmp_path):
    paths = str(tmp_path / "in"), str(tmp_path / "store")
    write_lines(
        tmp_path / "in" / "a.csv", ["time,vid", line(1), line(1), line(2, pos="?")]
    )
    run_ingest(spark, *paths)
    run_ingest(spark, *paths)
    write_lines(tmp_path / "in" / "b.csv", [line(-3), ""])
    store = run_ingest(spark, *paths)
    assert collect_sorted_rows(
        store.reports().selectExpr(FILE_BASENAME_SQL, "line_no", "time_s", "pos")
    ) == [
        ("a.csv", 2, 1, 5),
        ("a.csv", 3, 1, 5),
        ("a.csv", 4, 2, None),
        ("b.csv", 1, -3, 5),
    ]
    quarantined = store.quarantine().selectExpr(FILE_BASENAME_SQL, "line_no", "line")
    assert collect_sorted_rows(quarantined) == [
        ("a.csv", 1, "time,vid"),
        ("b.csv", 2, ""),
    ]


def test_bare_carriage_return_does_not_split_line(spark, tmp_path):
    malformed_line = f"junk\r{line(2)}"
    path = write_lines(
        tmp_path / "a.csv", [line(1) + "\r", malformed_line, line(3), "\r\r"]
    )
    store = run_ingest(spark, path, str(tmp_path / "store"))
    assert collect_sorted_rows(store.reports().select("line_no", "time_s", "pos")) == [
        (1, 1, 5),
        (3, 3, 5),
    ]
    assert collect_sorted_rows(store.quarantine().select("line_no", "line")) == [
        (2, malformed_line),
        (4, "\r"),
    ]


def test_carriage_returns_round_trip_through_text_files(spark, tmp_path):
    archive = make_dataframe(
        spark, [("a", 1, 0, "x\ry"), ("a", 2, 0, "z\r")], "report_lines"
    )
    restore_files(archive, str(tmp_path / "text"))
    assert_same_rows(
        read_lines(spark, str(tmp_path / "text")), archive.drop("batch_no")
    )


def test_rerun_does_not_open_already_ingested_files(spark, tmp_path):
    paths = str(tmp_path / "in"), str(tmp_path / "store")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "old.gz").write_bytes(gzip.compress(line(1).encode()))
    run_ingest(spark, *paths)
    (tmp_path / "in" / "old.gz").write_bytes(b"reading this would fail")
    write_lines(tmp_path / "in" / "new {1,2}[3]*.csv", [line(2)])
    assert collect_sorted_rows(
        run_ingest(spark, *paths).reports().select("time_s")
    ) == [(1,), (2,)]


def test_rerun_on_archive_ingests_only_new_files(spark, tmp_path):
    paths = str(tmp_path / "lines.parquet"), str(tmp_path / "store")
    for time_s, name in enumerate("ab"):
        make_dataframe(
            spark, [(name, 1, 0, line(time_s))], "report_lines"
        ).write.parquet(paths[0], "append")
        store = run_ingest(spark, *paths)
    assert collect_sorted_rows(store.reports().select("file_name", "time_s")) == [
        ("a", 0),
        ("b", 1),
    ]


def test_job_quarantine_records_line_numbers_across_splits(spark, tmp_path):
    lines = [
        f"bad {line_no}" if line_no % 700 == 0 else line(line_no)
        for line_no in range(1, 2_101)
    ]
    path = write_lines(tmp_path / "a.csv", lines)
    quarantine_path = str(tmp_path / "quarantine")
    with session_settings(spark, SMALL_SPLITS):
        run_exit_counts(spark, path, quarantine_path=quarantine_path)
    quarantined = spark.read.parquet(quarantine_path).selectExpr(
        FILE_BASENAME_SQL, "line_no", "line"
    )
    assert collect_sorted_rows(quarantined) == [
        ("a.csv", line_no, f"bad {line_no}") for line_no in (700, 1_400, 2_100)
    ]


def test_failed_strict_ingest_publishes_nothing(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", [line(1), "1,2"])
    with pytest.raises(SparkRuntimeException, match="unreadable report line"):
        run_ingest(spark, path, str(tmp_path / "store"), strict=True)
    store = ReportStore(spark, str(tmp_path / "store"))
    assert (
        store.reports().isEmpty()
        and store.quarantine().isEmpty()
        and store.manifest().isEmpty()
    )


def test_crash_before_manifest_update_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    paths = write_lines(tmp_path / "a.csv", [line(1)]), str(tmp_path / "store")
    with monkeypatch.context() as patch:
        patch.setattr(ReportStore, "_complete_manifest", lambda store: None)
        run_ingest(spark, *paths)
    assert run_ingest(spark, *paths).reports().count() == 1


def test_time_range_filter_prunes_day_partitions(spark, tmp_path, capsys):
    event_times = [-DAY - 1, -1, DAY - 1, DAY, 2 * DAY - 1, 2 * DAY, 2**62]
    path = write_lines(tmp_path / "a.csv", map(line, event_times))
    store = run_ingest(spark, path, str(tmp_path / "store"))
    second_day = store.reports(DAY, 2 * DAY)
    assert collect_sorted_rows(second_day.select("time_s")) == [(DAY,), (2 * DAY - 1,)]
    assert collect_sorted_rows(store.reports(until_s=-1).select("time_s")) == [
        (-DAY - 1,)
    ]
    assert collect_sorted_rows(store.reports(from_s=2**61).select("time_s")) == [
        (2**62,)
    ]
    second_day.explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    (partition_filters,) = (
        plan_line for plan_line in plan if "PartitionFilters" in plan_line
    )
    assert ">= 1)" in partition_filters and "<= 1)" in partition_filters


def test_stream_ingests_each_line_exactly_once_across_restarts(spark, tmp_path):
    def run_stream():
        lines = line_stream(spark, str(tmp_path / "in"))
        return IngestStream(lines, str(tmp_path / "store")).catch_up()

    write_lines(tmp_path / "in" / "a.csv", [line(9), "bad", line(3)])
    run_stream()
    delete_last_commits(tmp_path / "store")
    write_lines(tmp_path / "in" / "b.csv", ["worse"])
    job = run_stream()
    assert collect_sorted_rows(
        job.result().selectExpr(FILE_BASENAME_SQL, "* EXCEPT (file_name)")
    ) == [
        ("a.csv", 3, 2, 1, 3, 9),
        ("b.csv", 1, 0, 1, None, None),
    ]
    assert collect_sorted_rows(job.store.reports().select("line_no", "time_s")) == [
        (1, 9),
        (3, 3),
    ]


def test_store_rejects_mixing_batch_and_streaming_ingest(spark, tmp_path):
    run_ingest(
        spark,
        write_lines(tmp_path / "in" / "a.csv", [line(1)]),
        str(tmp_path / "store"),
    )
    with pytest.raises(ValueError, match="was begun with"):
        IngestStream(line_stream(spark, str(tmp_path / "in")), str(tmp_path / "store"))


def test_merge_is_idempotent(spark, tmp_path):
    merged = MergedReports(spark, str(tmp_path))
    feed = make_dataframe(
        spark, [make_report(1), make_report(1), make_report(2, spd=None)]
    )
    raw_lines = [line(1), line(2, pos="9"), line("+2", pos="7"), line(3, pos=""), "bad"]
    archive = make_dataframe(
        spark,
        [("a", index, index, text) for index, text in enumerate(raw_lines)],
        "report_lines",
    )
    merged.seed(feed)
    inserted = merged.merge(archive)
    assert collect_sorted_rows(inserted.select("time_s", "pos", "batch_no")) == [
        (2, 7, 1),
        (3, None, 3),
    ]
    merged.seed(feed)
    assert merged.merge(archive).isEmpty()
    assert (merged.reports.read().count(), merged.quarantine.read().count()) == (5, 1)
