"""Incremental streaming results match batch results, even across crashes and restarts."""

import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from milepost.plans import folds, standard
from milepost.road import DAY, HOUR, PERIOD
from milepost.sources.tables import REPORT_SCHEMA, read_table, table_path
from milepost.sql_text import equivalent_sql
from milepost.streaming import (
    audit,
    limit_alerts,
    ramp_matching,
    running_totals,
    vehicle_spells,
)
from milepost.streaming.feeds import report_stream
from milepost.streaming.job import stopping
from milepost.streaming.live_monitor import ExitMonitor, WallClock, live_exit_monitor
from milepost.streaming.standard import StandardStream, backlog_exit_counts
from milepost.streaming.standstill_warnings import (
    StandstillWarningStream,
    stream_standstill_warnings,
)
from milepost.streaming.tables import ResultTableStream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    delete_last_commits,
    make_dataframe,
    make_report,
    collect_sorted_rows,
    run_sql,
)


def deliver(root, reports):
    (root / "in").mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(REPORT_SCHEMA, reports), root / "arriving")
    (root / "arriving").rename(
        root / "in" / f"{len(list((root / 'in').iterdir()))}.parquet"
    )


def run_with_crashes(spark, root, build, deliveries):
    def restart():
        return build(report_stream(spark, str(root / "in")), str(root / "job"))

    for reports in deliveries:
        deliver(root, reports)
        restart().catch_up()
        delete_last_commits(root / "job")
    return restart().finish()


@pytest.fixture(scope="module")
def reports(awkward_dir):
    return pq.read_table(table_path(awkward_dir, "position_reports")).to_pylist()


@pytest.mark.parametrize(
    "build, query",
    [
        (
            running_totals.SlidingSpeedStream,
            running_totals.stream_sliding_segment_speed,
        ),
        (running_totals.DistinctExitStream, running_totals.stream_distinct_exit_counts),
        (vehicle_spells.SessionStream, vehicle_spells.stream_vehicle_sessions),
        (vehicle_spells.StandstillStream, vehicle_spells.stream_stopped_vehicles),
        (ramp_matching.RampMatchStream, ramp_matching.stream_entry_exit_match),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, awkward_dir, reports, tmp_path, build, query
):
    job = run_with_crashes(
        spark, tmp_path, build, [reports[start::3] for start in range(3)]
    )
    assert_same_rows(job.result(), run_sql(awkward_dir, equivalent_sql(query)))


@pytest.mark.parametrize("build", [audit.LateReportStream, audit.WindowClosingStream])
def test_audit_rejects_out_of_order_batch(spark, tmp_path, build):
    deliveries = [
        [make_report(HOUR, lane=4, batch_no=2)],
        [make_report(0, lane=4, batch_no=1)],
    ]
    with pytest.raises(StreamingQueryException, match="batch before 2"):
        run_with_crashes(spark, tmp_path, build, deliveries)


def test_standstill_matches_earlier_reports_only_within_same_delivery(spark, tmp_path):
    moving = [make_report(10), make_report(20, batch_no=1)]
    micro_batches = [moving, [make_report(0, vid=2, spd=0, batch_no=1)]]
    job = run_with_crashes(spark, tmp_path, StandstillWarningStream, micro_batches)
    assert collect_sorted_rows(job.result().select("time_s", "batch_no")) == [(20, 1)]


def test_warning_stream_reads_each_micro_batch_once(spark, tmp_path):
    reports = [make_report(0, vid=2, spd=0), make_report(10), make_report(500)]
    deliver(tmp_path, reports)
    job = StandstillWarningStream(
        report_stream(spark, str(tmp_path / "in")), str(tmp_path / "job")
    )
    with stopping(*job.start()) as query:
        query.processAllAvailable()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        reports
    )
    assert collect_sorted_rows(job.result().select("time_s")) == [(10,)]


def test_warning_stream_handles_batches_without_stopped_or_moving_reports(
    spark, tmp_path
):
    times = [-(2**63), -1, 5 * HOUR - 1, 2**63 - 61]
    stopped = [make_report(time, vid=2, spd=0) for time in times]
    moving = [make_report(time + 60, batch_no=1) for time in times]
    invalid = [
        make_report(None),
        make_report(1, vid=None),
        make_report(2, spd=None),
        make_report(3, xway=None, spd=0),
    ]
    deliveries = [[], invalid, 2 * stopped, 2 * moving + invalid]
    job = run_with_crashes(spark, tmp_path, StandstillWarningStream, deliveries)
    assert collect_sorted_rows(job.result().select("time_s", "batch_no")) == [
        (time + 60, 1) for time in times
    ]


def test_standstill_join_matches_each_report_once_without_broadcast(
    spark, tmp_path, capsys
):
    stopped = [
        make_report(time, vid=vid, spd=0) for time in range(-90, 90) for vid in (2, 3)
    ]
    deliver(
        tmp_path, [*stopped, *(make_report(time, seg=48) for time in range(-200, 200))]
    )
    job = StandstillWarningStream(
        report_stream(spark, str(tmp_path / "in")), str(tmp_path / "job")
    )
    reports_df = spark.read.parquet(str(tmp_path / "in"))
    matched_df = job._meet(reports_df.where("spd > 0"), reports_df.where("spd = 0"))
    matched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(matched_df.select("time_s", "blocked_seg")) == [
        (time, 50) for time in range(-89, 150)
    ]


def test_alert_stream_and_exit_monitor_reject_restart_with_different_config(
    spark, awkward_dir, tmp_path
):
    deliver(tmp_path, [])
    stream_df = report_stream(spark, str(tmp_path / "in"))
    limits_df = read_table(spark, awkward_dir, "posted_limits")
    build_alerts = partial(
        limit_alerts.LimitAlertStream, stream_df, str(tmp_path / "alerts"), limits_df
    )
    build_monitor = partial(ExitMonitor, stream_df, str(tmp_path / "board"))
    for build, changed_config in (
        (build_alerts, 0),
        (build_monitor, WallClock(grace_seconds=1)),
    ):
        build()
        with pytest.raises(ValueError, match="was begun with"):
            build(changed_config)


def test_late_report_merges_sessions_across_midnight(spark, tmp_path):
    first_batch = [
        make_report(DAY - 300),
        make_report(DAY + 300),
        make_report(DAY + 601),
        make_report(5 * DAY),
    ]
    job = run_with_crashes(
        spark, tmp_path, vehicle_spells.SessionStream, [first_batch, [make_report(DAY)]]
    )
    assert collect_sorted_rows(
        job.result().select("start_s", "end_s", "n_reports")
    ) == [
        (DAY - 300, DAY + 300, 3),
        (DAY + 601, DAY + 601, 1),
        (5 * DAY, 5 * DAY, 1),
    ]
    assert "/0000000001-" in job.table.read([5 * 24]).inputFiles()[0]


def test_late_report_extends_session_started_hours_earlier(spark, tmp_path):
    deliveries = [
        [make_report(time) for time in range(0, 9 * HOUR, 300)],
        [make_report(9 * HOUR)],
    ]
    job = run_with_crashes(spark, tmp_path, vehicle_spells.SessionStream, deliveries)
    assert collect_sorted_rows(
        job.result().select("start_s", "end_s", "n_reports")
    ) == [(0, 9 * HOUR, 109)]


def count_stored_rows(directory):
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    "build, lane, n_written",
    [
        (vehicle_spells.SessionStream, 1, 2),
        (vehicle_spells.StandstillStream, 1, 3),
        (ramp_matching.RampMatchStream, 4, 2),
        (running_totals.DistinctExitStream, 4, 2),
        (running_totals.SlidingSpeedStream, 1, 3),
    ],
)
def test_late_report_writes_only_changed_rows(spark, tmp_path, build, lane, n_written):
    initial_reports = [
        make_report(hour * HOUR, vid=vid, lane=report_lane, spd=0)
        for hour in (0, 1, 20)
        for vid in range(30)
        for report_lane in (0, 1, 4)
    ]
    run_with_crashes(spark, tmp_path, build, [initial_reports])
    count_before = count_stored_rows(tmp_path / "job")
    run_with_crashes(
        spark, tmp_path, build, [[make_report(HOUR + 30, lane=lane, spd=0)]]
    )
    assert count_stored_rows(tmp_path / "job") - count_before == n_written


@pytest.mark.parametrize("make_plan", [folds.queue_plan, folds.speeder_streak_plan])
def test_streaming_fold_matches_batch_for_time_ordered_input(
    spark, reports, tmp_path, make_plan
):
    plan = make_plan()
    build = partial(StandardStream, outputs=[(plan, None)])
    sorted_reports = sorted(
        (row for row in reports if row["time_s"]), key=lambda row: row["time_s"]
    )
    batch_size = len(sorted_reports) // 3 + 1
    deliveries = [
        [row | {"batch_no": n} for row in sorted_reports[n * batch_size :][:batch_size]]
        for n in range(3)
    ]
    job = run_with_crashes(spark, tmp_path, build, deliveries)
    assert_same_rows(job.result(), plan.run(make_dataframe(spark, sorted_reports)))


def run_with_restarts(spark, root, plan, deliveries, **options):
    for reports in deliveries:
        deliver(root, reports)
        stream_df = report_stream(spark, str(root / "in"))
        job = ResultTableStream(
            stream_df, str(root / "job"), plan, **options
        ).catch_up()
    return job.result()


@pytest.mark.parametrize(
    "plan, expected",
    [
        (standard.exit_count_plan(), [(0, 10, 0, 4, 3), (HOUR, HOUR, 0, 4, 1)]),
        (
            standard.vehicle_speed_plan(),
            [(0, 1, 0, 65), (0, 2, 0, 60), (HOUR, 2, 0, 80)],
        ),
        (
            standard.speeder_list_plan(),
            [(0, 10, 0, 1, "[ 1 ]"), (HOUR, HOUR, 0, 1, "[ 2 ]")],
        ),
        (standard.fastest_vehicle_plan(), [(0, 2, 0, 80, 0)]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_chained_query_resumes_and_drops_late_report(spark, tmp_path, plan, expected):
    out_of_order, late = (10, 1, 70), (30, 3, 99)
    batches = [
        [(20, 1, 61), (40, 2, 60)],
        [out_of_order, (HOUR, 2, 80)],
        [late, (PERIOD, 1, 99)],
    ]
    deliveries = [
        [make_report(t, vid=vid, spd=spd, lane=4) for t, vid, spd in batch]
        for batch in batches
    ]
    assert (
        collect_sorted_rows(run_with_restarts(spark, tmp_path, plan, deliveries))
        == expected
    )


def test_chained_query_watermark_handles_extreme_timestamps(spark, tmp_path):
    times = (
        -(2**62),
        -(2**62) - HOUR,
        4 * 10**15,
        3 * 10**15,
        2**63 - 2 * HOUR,
        2**63 - 1,
    )
    deliveries = [[make_report(time, lane=4)] for time in times]
    closed_windows_df = run_with_restarts(
        spark, tmp_path, standard.exit_count_plan(), deliveries
    )
    assert collect_sorted_rows(closed_windows_df.select("first_time")) == [
        (time,) for time in times[::2]
    ]


def test_chained_query_honors_watermark_delay_and_rejects_out_of_range_time(
    spark, tmp_path
):
    run = partial(
        run_with_restarts, spark, tmp_path, standard.exit_count_plan(), delay_seconds=60
    )
    batch_times = ((10, 3_659), (20, 3_660), (30,))
    closed_windows_df = run(
        [[make_report(time, lane=4) for time in times] for times in batch_times]
    )
    assert collect_sorted_rows(closed_windows_df) == [(0, 10, 0, 4, 2)]
    with pytest.raises(StreamingQueryException, match="beyond the watermark"):
        run([[make_report(2**62, lane=4)]])


def test_ramp_matches_are_updated_and_retained_across_batches(spark, tmp_path):
    entries = [make_report(DAY - 10, lane=0, vid=vid) for vid in (1, 2)]
    exits = [make_report(DAY + 900, lane=4, vid=vid) for vid in (1, 2)]
    deliveries = [
        exits,
        entries,
        [make_report(DAY + 5, lane=4, vid=2)],
        [make_report(5 * HOUR, lane=4)],
    ]
    job = run_with_crashes(spark, tmp_path, ramp_matching.RampMatchStream, deliveries)
    assert collect_sorted_rows(job.result().select("vid", "duration_s")) == [
        (1, 910),
        (2, 15),
    ]


def wait_for_monitor_result(monitor, expected):
    deadline = time.monotonic() + 120
    columns = ["n_reports", "n_late", "is_final"]
    while (actual := collect_sorted_rows(monitor.result().select(columns))) != expected:
        assert time.monotonic() < deadline, actual
        time.sleep(0.1)


def test_wall_clock_closes_window_while_source_is_idle(spark, tmp_path):
    five_hours_ahead = make_report(6 * HOUR - 1, lane=4)
    deliver(
        tmp_path, [make_report(10, lane=4), make_report(20, lane=4), five_hours_ahead]
    )
    stream_df = report_stream(spark, str(tmp_path / "in"))
    clock = WallClock(origin=time.time() - HOUR, grace_seconds=8)
    monitor = ExitMonitor(stream_df, str(tmp_path / "job"), clock)
    with stopping(*monitor.start()):
        wait_for_monitor_result(monitor, [(1, 0, False), (2, 0, False)])
    with stopping(*monitor.start()) as query:
        wait_for_monitor_result(monitor, [(1, 0, False), (2, 0, True)])
        deliver(
            tmp_path, [make_report(30, lane=4), *[make_report(5 * HOUR, lane=4)] * 2]
        )
        wait_for_monitor_result(monitor, [(2, 1, True), (3, 0, False)])
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    revisions = collect_sorted_rows(
        monitor.updates().where("window_start = 0").select("revision", "is_final")
    )
    assert revisions == [(0, True), (1, False), (2, True)]
