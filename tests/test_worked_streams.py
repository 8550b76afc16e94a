"""Tests for table upserts and streaming queries with hand-computed results."""

from milepost.jobs import upserts
from milepost.road import DAY, HOUR, PERIOD
from milepost.streaming import (
    audit,
    folds,
    running_totals,
    standstill_warnings,
    vehicle_spells,
)
from tests.support import make_report, collect_sorted_rows


def exits(*batches):
    return [
        make_report(time, lane=4, batch_no=batch_no)
        for batch_no, times in enumerate(batches)
        for time in times
    ]


def test_upsert_increments_window_revision_once_per_later_batch(ask):
    counts_df = ask(upserts.upsert_exit_counts, exits([50], [HOUR], [10, HOUR - 1]))
    assert collect_sorted_rows(counts_df) == [
        (0, 0, 10, 3, 0, 2, 1),
        (HOUR, 0, HOUR, 1, 1, 1, 0),
    ]


def test_last_position_is_chosen_by_event_time_arrival_time_and_location(ask):
    reports = [
        make_report(9, received_s=2, seg=3, spd=None),
        make_report(9, received_s=2, seg=2),
        make_report(9, received_s=1, seg=7, batch_no=1),
        make_report(8, received_s=9, seg=9, batch_no=1),
    ]
    assert collect_sorted_rows(ask(upserts.upsert_last_position, reports)) == [
        (1, 9, 0, 0, 3, None, 8, 4)
    ]


def test_report_is_late_once_watermark_reaches_window_end(ask):
    late_df = ask(audit.stream_late_reports, exits([HOUR - 1], [HOUR, 5], [6, 6, HOUR]))
    assert collect_sorted_rows(late_df) == [(2, 6, 1, 0, 0, HOUR)] * 2


def test_window_closes_in_batch_that_reaches_window_end(ask):
    reports = exits([HOUR - 1], [HOUR, 5], [6, -1], [3 * HOUR, 2 * HOUR])
    assert collect_sorted_rows(ask(audit.stream_window_closings, reports)) == [
        (0, 2, 1, False),
        (HOUR, 1, 3, False),
        (2 * HOUR, 1, 3, False),
        (3 * HOUR, 1, None, True),
    ]


def test_report_is_assigned_to_three_sliding_windows(ask):
    reports = [
        make_report(300, spd=10),
        make_report(299, spd=20, batch_no=1),
        make_report(0, spd=101),
    ]
    speeds_df = ask(running_totals.stream_sliding_segment_speed, reports).drop(
        "xway", "dir", "seg"
    )
    assert collect_sorted_rows(speeds_df) == [
        (-600, 1, 20.0, 20),
        (-300, 2, 15.0, 10),
        (0, 2, 15.0, 10),
        (300, 1, 10.0, 10),
    ]


def test_duplicates_are_counted_once_regardless_of_lateness(ask):
    duplicates = [
        make_report(5, lane=4, vid=None, batch_no=i, received_s=i * DAY)
        for i in range(6)
    ]
    counts_df = ask(
        running_totals.stream_distinct_exit_counts,
        [*duplicates, make_report(5, lane=4)],
    )
    assert collect_sorted_rows(counts_df) == [(0, 0, 5, 2)]


def test_stop_alert_fires_on_fourth_distinct_timestamp_with_gaps_up_to_one_minute(ask):
    times = [0, 60, 60, 61, 121, 130, 191, 200, 210]
    reports = [make_report(time, spd=0, batch_no=time % 7) for time in times] + [
        make_report(90)
    ]
    stopped_df = ask(vehicle_spells.stream_stopped_vehicles, reports)
    assert collect_sorted_rows(
        stopped_df.select("start_s", "alert_s", "end_s", "n_reports")
    ) == [(0, 121, 130, 5)]


def test_speeds_from_20_to_40_do_not_change_queue_state(ask):
    speeds = [20, 19, 40, 0, 41, 20, 19, 30]
    reports = [
        make_report(time, spd=spd, batch_no=7 - time) for time, spd in enumerate(speeds)
    ]
    tied = [make_report(HOUR, spd=spd, batch_no=8) for spd in (50, 10)]
    assert collect_sorted_rows(
        ask(folds.stream_queue_entries, [*reports, *tied, make_report(99, batch_no=9)])
    ) == [
        (0, 1, 0, 8, 2, True),
        (HOUR, 1, HOUR, 2, 1, False),
    ]


def test_longest_streak_tie_resolves_to_earliest(ask):
    speeds = [61, 60, 70, 70, 10, 99, 99]
    reports = [
        make_report(vid * 1_000, vid=vid, spd=spd) for vid, spd in enumerate(speeds, 1)
    ]
    streaks_df = ask(folds.stream_speeder_streaks, [*reports, make_report(PERIOD)])
    assert collect_sorted_rows(streaks_df) == [(0, 7, 3, 2, 3), (PERIOD, 1, 0, 0, None)]


def test_warning_requires_already_received_stop_from_another_vehicle_close_ahead(ask):
    stopped = [
        make_report(100, vid=vid, spd=0, received_s=vid, batch_no=1)
        for vid in (5, 6, 7)
    ]

    def make_moving(time_s, vid=1, seg=50, received_s=5, batch_no=1):
        return make_report(
            time_s, vid=vid, seg=seg, received_s=received_s, batch_no=batch_no
        )

    warned = [
        make_moving(101),
        make_moving(101, batch_no=2),
        make_moving(160, seg=46),
        make_moving(102, 5, 50, 6),
    ]
    out_of_range = [
        make_moving(100),
        make_moving(161),
        make_moving(103, seg=45),
        make_moving(104, seg=51),
    ]
    received_too_early = [
        make_moving(105, received_s=4),
        make_moving(106, batch_no=0),
        make_moving(107, vid=5),
    ]
    reports = stopped + warned + out_of_range + received_too_early
    warnings_df = ask(standstill_warnings.stream_standstill_warnings, reports)
    assert collect_sorted_rows(warnings_df.drop("xway", "dir")) == [
        (1, 101, 50, 50, 1),
        (1, 160, 46, 50, 1),
        (5, 102, 50, 50, 1),
    ]
