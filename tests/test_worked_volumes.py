"""Tests for traffic volume, ramp and trip queries with hand-computed results."""

import pytest

from milepost.plans import journeys, ramps, tracks, volumes
from milepost.road import DAY, HOUR
from tests.support import make_report, collect_sorted_rows


def test_rollup_averages_reports_not_subgroups(ask):
    reports = [
        make_report(-1, spd=None),
        make_report(5, spd=10),
        *[make_report(6, lane=2, spd=40)] * 2,
    ]
    assert collect_sorted_rows(ask(volumes.traffic_rollup, reports)) == [
        ("hour", -36_000, -HOUR, None, None, -1, 1, None),
        ("hour", 0, 0, None, None, 5, 3, 30.0),
        ("lane", -36_000, -HOUR, 0, 1, -1, 1, None),
        ("lane", 0, 0, 0, 1, 5, 1, 10.0),
        ("lane", 0, 0, 0, 2, 6, 2, 40.0),
        ("period", -36_000, None, None, None, -1, 1, None),
        ("period", 0, None, None, None, 5, 3, 30.0),
        ("total", None, None, None, None, -1, 4, 30.0),
        ("xway", -36_000, -HOUR, 0, None, -1, 1, None),
        ("xway", 0, 0, 0, None, 5, 3, 30.0),
    ]


def test_null_vehicle_id_counts_as_report_but_not_as_vehicle(ask):
    reports = [
        make_report(0),
        make_report(1, lane=4),
        make_report(2, lane=4, vid=None),
        make_report(3, vid=2),
    ]
    counts_df = ask(volumes.hourly_vehicle_counts, [*reports, make_report(HOUR)])
    assert collect_sorted_rows(counts_df) == [(0, 0, 4, 2, 2, 1), (HOUR, 0, 1, 1, 0, 0)]


def test_distance_excludes_movement_across_window_boundary(ask):
    position_by_time = {0: 7_920, 1: 0, 2: 528_000, HOUR: 99_999}
    reports = [make_report(time, pos=pos) for time, pos in position_by_time.items()] + [
        make_report(0, vid=2)
    ]
    assert collect_sorted_rows(ask(volumes.eastbound_average_distance, reports)) == [
        (0, 0, 2, 1.5, 0.75, 1.5),
        (HOUR, 0, 1, 0.0, 0.0, 0.0),
    ]


def test_trends_use_clock_hours_and_peak_tie_resolves_to_earliest(ask):
    reports = [make_report(hour * HOUR, lane=4) for hour in (0, 2, 3)] + [
        make_report(DAY, lane=4, xway=1)
    ]
    assert collect_sorted_rows(
        ask(ramps.exit_count_trends, reports).where("xway = 0").drop("xway")
    ) == [
        (0, 1, 1, None, True),
        (2 * HOUR, 1, 2, None, False),
        (3 * HOUR, 1, 2, None, False),
        (DAY, 0, 0, 1, True),
    ]


def test_busiest_exits_deduplicates_vehicles_per_hour_and_breaks_ties_by_segment(ask):
    repeated_exits = [make_report(time, lane=4, seg=9) for time in (0, 30, HOUR)]
    single_exits = [
        make_report(0, lane=4, seg=seg, dir=direction)
        for seg in (1, 2, 3)
        for direction in (0, 1)
    ]
    assert collect_sorted_rows(
        ask(ramps.busiest_exits, repeated_exits + single_exits).drop(
            "day_start", "xway"
        )
    ) == [
        (1, 0, 9, 2, 0.25),
        (2, 0, 1, 1, 0.125),
        (3, 1, 1, 1, 0.125),
        (4, 0, 2, 1, 0.125),
        (5, 1, 2, 1, 0.125),
    ]


def test_ramp_balance_counts_distinct_vehicles_and_can_be_negative(ask):
    entries_and_exits = [
        make_report(0, lane=0),
        make_report(1, lane=0),
        make_report(2, lane=4),
        make_report(3, lane=0, vid=2),
    ]
    next_day_exits = [make_report(DAY, lane=4, vid=vid) for vid in (2, 3)]
    balance_df = ask(ramps.ramp_balance, entries_and_exits + next_day_exits)
    assert collect_sorted_rows(balance_df) == [
        (0, 0, 2, 1, 1, 1),
        (DAY, 0, 0, 2, -2, -1),
    ]


def test_flows_are_strictly_downstream_and_sum_to_exit_counts(ask):
    entries = [make_report(0, lane=0, dir=1, seg=seg) for seg in (9, 8, 8, 8, 2)]
    exits = [make_report(0, lane=4, dir=1, seg=seg) for seg in (9, 5, 5, 2)]
    flows = {
        row[2:4]: row[4]
        for row in collect_sorted_rows(ask(ramps.balanced_ramp_flows, entries + exits))
    }
    assert flows == pytest.approx(
        {(9, 5): 0.5, (8, 5): 1.5, (9, 2): 0.25, (8, 2): 0.75}
    )


def test_trip_ends_on_new_entry_or_gap_over_two_minutes(ask):
    positions = [
        (0, 0, 0),
        (120, 1, 3),
        (150, 4, 3),
        (160, 0, 3),
        (281, 1, 3),
        (290, 4, 3),
    ]
    reports = [
        make_report(time, lane=lane, xway=xway) for time, lane, xway in positions
    ]
    trips_df = ask(journeys.vehicle_trips, reports * 2).drop(
        "vid", "start_seg", "end_seg"
    )
    assert collect_sorted_rows(trips_df) == [
        (1, 0, 0, 150, 3, 3, True),
        (2, 160, 3, 160, 3, 1, False),
        (3, 281, 3, 290, 3, 2, False),
    ]


def test_journey_pairs_last_entry_with_first_exit_within_two_hours(ask):
    lanes = {1: {0: 0, 10: 0, 110: 4, 140: 4}, 2: {0: 0, 7_200: 4}, 3: {0: 0, 7_201: 4}}
    reports = [
        make_report(t, vid=vid, lane=lane)
        for vid in lanes
        for t, lane in lanes[vid].items()
    ]
    simultaneous_reports = [
        make_report(0, vid=4, lane=0),
        make_report(0, vid=4, lane=4),
    ]
    matrix_df = ask(journeys.origin_destination_matrix, reports + simultaneous_reports)
    assert collect_sorted_rows(matrix_df) == [(0, 50, 0, 50, 2, 2, 100, 3_650.0)]


def test_interchange_flows_count_only_transitions_within_one_minute(ask):
    xway_by_time = {0: 0, 60: 1, 121: 0, 151: 1}
    reports = [make_report(time, xway=xway) for time, xway in xway_by_time.items()]
    assert collect_sorted_rows(ask(journeys.interchange_flows, reports)) == [
        (0, 1, 2, 1)
    ]


def test_position_jump_must_exceed_150_mph_and_is_not_counted_as_backward(ask):
    position_by_time = {0: 0, 60: 13_200, 61: 13_199, 62: 0, 123: 500_000}
    reports = [make_report(time, pos=pos) for time, pos in position_by_time.items()]
    assert collect_sorted_rows(ask(tracks.vehicle_track_faults, reports)) == [
        (1, 3, 1, 1, 60)
    ]
