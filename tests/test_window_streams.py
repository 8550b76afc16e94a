"""Tests for the standard streaming jobs: window closing, late data, end of input and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from milepost.parameters import SpeedCheck
from milepost.plans.standard import (
    exit_count_plan,
    fastest_vehicle_plan,
    speeder_list_plan,
    vehicle_speed_plan,
)
from milepost.sources.csv_output import CsvLayout
from milepost.sources.tables import read_reports
from milepost.sql_text import equivalent_sql
from milepost.streaming.clock import natural_order
from milepost.streaming.feeds import limit_listing_parallelism, line_stream, live_feed
from milepost.streaming.replay import Replay
from milepost.streaming.standard import StandardStream, stream_segment_fastest_vehicle
from milepost.streaming.strict import StrictStream, push_through
from tests import golden
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    delete_last_commits,
    collect_sorted_rows,
    run_sql,
    write_lines,
)


class RestartingTextJob:
    """Test harness that rebuilds a text-file streaming job per delivery to simulate restarts."""

    def __init__(self, spark, root, *plans, delay_seconds=0, kind=StandardStream):
        self._spark = spark
        self._root = root
        self._delay = delay_seconds
        self._kind = kind
        self._outputs = [(plan, str(root / plan.name)) for plan in plans]
        (root / "in").mkdir(parents=True)

    def deliver(self, lines):
        file_index = len(list((self._root / "in").iterdir()))
        write_lines(self._root / "arriving.csv", lines)
        (self._root / "arriving.csv").rename(self._root / "in" / f"{file_index}.csv")
        return self.build()

    def deliver_folder(self, name, **files):
        for file_name, lines in files.items():
            write_lines(self._root / "in" / name / file_name, lines)
        return self.build()

    def build(self, **limits):
        lines_df = line_stream(self._spark, str(self._root / "in"), **limits)
        return self._kind(
            lines_df, str(self._root / "job"), self._outputs, self._delay, bool(limits)
        )

    def csv(self, output_index=0):
        return read_csv_lines(self._outputs[output_index][1])


def exits(*times):
    return [f"{time},1,50,0,4,0,10,0" for time in times]


@pytest.mark.parametrize(
    "plans, expected",
    [
        ([exit_count_plan()], [golden.EXPECTED_EXITS]),
        ([speeder_list_plan(golden.SPEED_CHECK)], [golden.EXPECTED_SPEEDERS]),
        (
            [vehicle_speed_plan(golden.SEGMENT), fastest_vehicle_plan(golden.SEGMENT)],
            [golden.EXPECTED_SPEEDS, golden.EXPECTED_FASTEST],
        ),
    ],
    ids=["exits", "speeders", "segment"],
)
def test_output_is_exactly_once_across_crashes(spark, tmp_path, plans, expected):
    job = RestartingTextJob(spark, tmp_path, *plans)
    for lines in (
        golden.INPUT_LINES[:4],
        golden.INPUT_LINES[4:12],
        golden.INPUT_LINES[12:],
    ):
        job.deliver(lines).catch_up()
        delete_last_commits(tmp_path / "job")
    job.build().finish()
    assert [job.csv(output_index) for output_index in range(len(plans))] == expected


def test_window_is_emitted_on_close_and_late_reports_are_dropped(spark, tmp_path):
    job = RestartingTextJob(spark, tmp_path, exit_count_plan())
    job.deliver([*exits(-1, 10), "9999,1,50,0,1,0,10,0"]).catch_up()
    assert job.csv() == ["-1,0,4,1"]
    job.deliver(exits(3_600, 20, -2)).catch_up()
    assert job.csv() == ["-1,0,4,1", "10,0,4,2"]
    job.deliver(exits(30, 3_700, 3_650)).finish()
    assert job.csv() == ["-1,0,4,1", "10,0,4,2", "3600,0,4,3"]


def test_watermark_delay_keeps_window_open(spark, tmp_path):
    job = RestartingTextJob(spark, tmp_path, exit_count_plan(), delay_seconds=60)
    for times in ((10, 3_659), (20, 3_660), (30,)):
        job.deliver(exits(*times)).catch_up()
    assert job.csv() == ["10,0,4,2"]


def test_period_closes_with_its_last_hourly_window(spark, tmp_path):
    job = RestartingTextJob(spark, tmp_path, fastest_vehicle_plan(golden.SEGMENT))
    job.deliver(golden.INPUT_LINES).catch_up()
    assert job.csv() == ["2,0,90"]


def test_stream_tolerates_extreme_timestamps_and_malformed_lines(spark, tmp_path):
    # The malformed line is synthetic test data.
    times = (-(2**63), -(2**62), 5, 2**62, 2**63 - 1)
    job = (
        RestartingTextJob(spark, tmp_path, exit_count_plan())
        .deliver([*exits(*times), "x,1"])
        .finish()
    )
    assert collect_sorted_rows(job.result().select("first_time")) == [
        (time,) for time in times
    ]
    assert collect_sorted_rows(job.quarantine().select("line_no", "line")) == [
        (6, "x,1")
    ]


def test_late_data_detection_is_exact_for_extreme_timestamps(spark, tmp_path):
    job = RestartingTextJob(spark, tmp_path, exit_count_plan())
    scale = 10**15
    for time in (
        -3 * scale,
        -4 * scale,
        4 * scale,
        3 * scale,
        2**63 - 1,
        2**63 - 3_601,
    ):
        job.deliver(exits(time)).catch_up()
    emitted_df = job.build().finish().result().select("first_time")
    assert collect_sorted_rows(emitted_df) == [
        (-3 * scale,),
        (4 * scale,),
        (2**63 - 1,),
    ]


@pytest.mark.parametrize("pace", ["unbroken", "piled up", "file by file"])
def test_multi_file_delivery_counts_are_independent_of_micro_batching(
    spark, tmp_path, pace
):
    job = RestartingTextJob(spark, tmp_path, exit_count_plan())
    deliveries = {
        9: ((3_700,), (10,)),
        10: ((7_300, 20), (3_800,)),
        11: ((3_900,), (7_400,)),
    }
    for delivery_no, (times_a, times_b) in deliveries.items():
        stream = job.deliver_folder(
            f"delivery-{delivery_no}", a=exits(*times_a), b=exits(*times_b)
        )
        for mtime, name in enumerate("ab", 2 * delivery_no):
            os.utime(tmp_path / "in" / f"delivery-{delivery_no}" / name, (mtime, mtime))
        if pace == "unbroken":
            stream.catch_up()
    job.build(**({"maxFilesPerTrigger": 1} if pace == "file by file" else {})).finish()
    assert job.csv() == ["10,0,4,1", "3700,0,4,2", "7300,0,4,2"]


def test_standalone_backlog_files_are_ordered_by_mtime_not_name(spark, tmp_path):
    job = RestartingTextJob(spark, tmp_path, exit_count_plan())
    for mtime, (name, time) in enumerate(
        [("south", 10), ("north", 3_600), ("east", 20)]
    ):
        os.utime(write_lines(tmp_path / "in" / name, exits(time)), (mtime, mtime))
    job.build().finish()
    assert job.csv() == ["10,0,4,1", "3600,0,4,1"]


def test_delivery_names_sort_in_natural_order():
    names = [
        "batch_no=-2",
        "batch_no=-1",
        "batch_no=9",
        "batch_no=10",
        "day-2.csv",
        "day-10.csv",
    ]
    assert sorted(reversed(names), key=natural_order) == names


def test_input_after_finish_is_ignored(spark, tmp_path):
    job = RestartingTextJob(spark, tmp_path, exit_count_plan())
    job.deliver(exits(10)).finish()
    job.deliver(exits(20, 9_000, 20_000)).finish()
    assert job.csv() == ["10,0,4,1"]


def test_strict_stream_fails_until_malformed_files_are_withdrawn(spark, tmp_path):
    # The malformed lines are synthetic test data. The job's filter would drop the first one.
    job = RestartingTextJob(spark, tmp_path, exit_count_plan(), kind=StrictStream)
    job.deliver_folder("1", sound=exits(10)).catch_up()
    malformed_files = {"a": [*exits(99_000), "x,1,50,0,1"], "b": ["", *exits(20)]}
    job.deliver_folder("2", **malformed_files, c=exits(30, 3_600))
    for error_pattern, name in (("line 2 in .*/2/a", "a"), ("line 1 in .*/2/b", "b")):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match=error_pattern):
                job.build().catch_up()
        assert job.csv() == []
        job.build().withdraw(
            job.build().offending_files().where(f"file_name LIKE '%/{name}'")
        )
    finished_stream = job.deliver_folder("3", c=exits(40, 3_700)).finish()
    assert job.csv() == ["10,0,4,2", "3600,0,4,2"]
    delivery_stats_df = finished_stream.deliveries().select(
        "n_withdrawn", "n_late", "n_counted", "line_no"
    )
    assert collect_sorted_rows(delivery_stats_df) == [
        (0, 0, 1, None),
        (0, 1, 1, None),
        (4, 0, 2, 2),
    ]


def test_strict_stream_does_not_broadcast_file_list(spark, tmp_path, capsys):
    # The malformed lines are synthetic test data.
    job = RestartingTextJob(spark, tmp_path, exit_count_plan(), kind=StrictStream)
    parts = {"upload=a.parts/0": exits(1, 2), "upload=a.parts/1": [*exits(3), "y", "x"]}
    stream = job.deliver_folder("1", **parts, b=exits(10))
    push_through(stream)
    stream.offending_files().explain()
    assert "Broadcast" not in capsys.readouterr().out
    stream.deliveries().explain()
    broadcast_joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert not any("file_name" in join or "path" in join for join in broadcast_joins)
    assert collect_sorted_rows(stream.deliveries().drop("delivery")) == [
        ("a", 4, "y", 5, 0, 1)
    ]


def test_file_listing_uses_one_task_per_core(spark, tmp_path):
    for upload_no in range(100):
        write_lines(
            tmp_path / "1" / f"upload={upload_no}.parts" / "0", exits(upload_no)
        )
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    tracker = sc.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    with limit_listing_parallelism(spark):
        line_stream(spark, str(tmp_path))
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids)
    task_counts = {
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    }
    assert task_counts == {sc.defaultParallelism}
    assert spark.conf.getAll == original_conf


def test_running_job_processes_new_files(spark, tmp_path):
    job = RestartingTextJob(spark, tmp_path, speeder_list_plan(golden.SPEED_CHECK))
    original_conf = spark.conf.getAll
    queries = job.build().start()
    try:
        assert spark.conf.getAll == original_conf
        job.deliver(golden.INPUT_LINES)
        for query in 2 * queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert job.csv() == golden.EXPECTED_SPEEDERS


def test_stream_matches_batch_with_custom_window_duration(spark, awkward_dir, tmp_path):
    plan = speeder_list_plan(SpeedCheck(45, 55, window_seconds=77, speed_limit=30))
    single_delivery_df = live_feed(spark, awkward_dir).drop("batch_no")
    job = StandardStream(single_delivery_df, str(tmp_path), [(plan, None)]).finish()
    assert_same_rows(job.result(), plan.run(read_reports(spark, awkward_dir)))


def test_interrupted_replay_matches_batch_result(spark, awkward_dir, tmp_path):
    def resume():
        replay = Replay(
            read_reports(spark, awkward_dir), str(tmp_path / "replay"), per_step=1
        )
        outputs = [(fastest_vehicle_plan(), None)]
        return replay, StandardStream(replay.stream(), str(tmp_path), outputs)

    for _ in range(2):
        replay, job = resume()
        replay.deliver()
        job.catch_up()
    delete_last_commits(tmp_path)
    replay, job = resume()
    expected = run_sql(awkward_dir, equivalent_sql(stream_segment_fastest_vehicle))
    assert_same_rows(replay.play(job).result(), expected)


def test_restart_emits_final_windows_after_interrupted_finish(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    job = RestartingTextJob(spark, tmp_path, fastest_vehicle_plan(golden.SEGMENT))
    stream = job.deliver(golden.INPUT_LINES).catch_up()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvLayout, "write", raise_interrupted)
        stream.finish()
    assert job.csv() != golden.EXPECTED_FASTEST
    job.build().finish()
    assert job.csv() == golden.EXPECTED_FASTEST


def test_rejects_restart_with_different_parameters(spark, awkward_dir, tmp_path):
    reports_df = live_feed(spark, awkward_dir)
    StandardStream(reports_df, str(tmp_path), [(vehicle_speed_plan(1), None)])
    with pytest.raises(ValueError, match="was begun with"):
        StandardStream(reports_df, str(tmp_path), [(vehicle_speed_plan(2), None)])


def test_new_job_rejects_existing_output(spark, tmp_path):
    write_lines(tmp_path / "exit_counts" / "load=1" / "old.csv", ["1,2,4,3"])
    with pytest.raises(FileExistsError):
        RestartingTextJob(spark, tmp_path, exit_count_plan()).build()


def test_outputs_must_belong_to_one_job(spark, tmp_path):
    with pytest.raises(ValueError, match="one job"):
        RestartingTextJob(
            spark, tmp_path, vehicle_speed_plan(1), fastest_vehicle_plan(2)
        ).build()
