"""Tests for speed and speeding queries with hand-computed results."""

import pytest

from milepost.plans import congestion, rankings, speed_map, speeders, tolls, tracks
from milepost.road import DAY, HOUR
from tests.support import make_report, collect_sorted_rows


def passes(time_s, speeds, **fields):
    return [make_report(time_s, spd=speed, **fields) for speed in speeds]


def test_first_report_in_window_is_chosen_by_time_expressway_and_segment(ask):
    reports = [
        make_report(-5, xway=1, seg=1),
        make_report(-5, seg=9),
        make_report(-1, seg=2, spd=51),
        make_report(0),
    ]
    assert collect_sorted_rows(ask(tracks.windowed_mean_speed, reports)) == [
        (-900, 1, 0, -5, 0, 9, 151 / 3, 3),
        (0, 1, 0, 0, 0, 50, 50.0, 1),
    ]


def test_smoothing_breaks_timestamp_ties_by_ascending_speed(ask):
    reports = passes(0, [80, 40]) + passes(1, [10, 10]) + passes(HOUR, [7])
    assert collect_sorted_rows(ask(tracks.smoothed_vehicle_speeds, reports)) == [
        (0, 1, 4, 32.5, 70),
        (HOUR, 1, 1, 7.0, 0),
    ]


def test_smoothing_preserves_constant_speed_exactly(ask):
    cases = [
        (speed, n_reports) for speed in (3, 55, 67, 100) for n_reports in range(1, 121)
    ]
    reports = [
        make_report(30 * step, vid=vid, spd=speed)
        for vid, (speed, n_reports) in enumerate(cases)
        for step in range(n_reports)
    ]
    smoothed_df = ask(tracks.smoothed_vehicle_speeds, reports).select(
        "vid", "smoothed_speed"
    )
    assert collect_sorted_rows(smoothed_df) == [
        (vid, speed) for vid, (speed, _) in enumerate(cases)
    ]


def test_tie_does_not_set_new_speed_record(ask):
    reports = passes(0, [50], vid=2) + passes(0, [40]) + passes(1, [50, 51], vid=3)
    speed_records_df = ask(
        rankings.speed_record_progression, reports + passes(HOUR, [51])
    )
    assert collect_sorted_rows(speed_records_df) == [(0, 4, [1, 2, 1], [40, 50, 51])]


def test_speeding_is_evaluated_per_expressway(ask):
    reports = (
        passes(0, [60, 61], vid=10)
        + passes(9, [70], vid=9)
        + passes(0, [60], vid=9, xway=1)
    )
    assert collect_sorted_rows(ask(speeders.speeders_by_expressway, reports)) == [
        (0, 0, 0, 2, 2, [9, 10]),
        (0, 1, 0, 1, 0, []),
    ]


def test_streak_skips_missing_hours_and_resets_on_non_speeding_hour(ask):
    speed_by_hour = {0: 70, 1: 60, 2: 61, 9: 90}
    reports = [
        make_report(hour * HOUR, spd=speed) for hour, speed in speed_by_hour.items()
    ]
    result_df = ask(speeders.repeat_speeders, reports + passes(0, [99], vid=2))
    assert collect_sorted_rows(result_df) == [(1, 4, 3, 0, 9 * HOUR, 90.0, 2)]


def test_mean_speed_equal_to_limit_is_not_speeding(ask):
    reports = passes(0, [45]) + passes(HOUR, [45, 46]) + passes(0, [41], vid=2)
    sweep = collect_sorted_rows(
        ask(speeders.speed_limit_sweep, reports + passes(0, [40], vid=3))
    )
    assert sweep[:3] == [(40, 3, 2, 2, 0.75), (45, 1, 1, 1, 0.25), (50, 0, 0, 0, 0.0)]
    assert len(sweep) == 13


def test_averages_are_truncated_before_selecting_fastest_vehicle(ask):
    reports = (
        passes(5, [90, 91]) + passes(4, [90], vid=3) + passes(4, [90], vid=2, xway=6)
    )
    assert collect_sorted_rows(ask(rankings.max_speed_per_segment, reports)) == [
        (0, 50, 2, 6, 4, 90, 3)
    ]


def test_ranking_returns_top_ten_distinct_vehicles(ask):
    reports = [make_report(0, vid=vid) for vid in range(1, 13)]
    ranking_df = ask(
        rankings.fastest_vehicles_ranking, reports + passes(HOUR, [99, 100, 101], vid=5)
    )
    expected = [(5, 99), *((vid, 50) for vid in (1, 2, 3, 4, 6, 7, 8, 9, 10))]
    actual = collect_sorted_rows(ranking_df.select("place", "vid", "avg_speed"))
    assert actual == [(rank, *row) for rank, row in enumerate(expected, 1)]


def test_percentiles_use_nearest_rank_at_exact_boundaries(ask):
    reports = passes(None, range(1, 21))
    (row,) = collect_sorted_rows(ask(speed_map.segment_speed_percentiles, reports))
    assert row == (0, 0, 50, 20, 3, 10, 17, 10.5, pytest.approx(33.25**0.5))


def test_vehicle_classes_are_normalized_and_hours_weighted_equally(ask):
    reports = passes(0, [70, 70, 70]) + passes(HOUR, [50]) + passes(0, [60], vid=2)
    unclassified = passes(0, [61], vid=3) + passes(0, [63], vid=4)
    registry = [(1, " Car "), (2, "car"), (3, " "), (9, "bus")]
    class_stats_df = ask(
        speeders.speeding_by_vehicle_class, reports + unclassified, vehicles=registry
    )
    assert collect_sorted_rows(class_stats_df) == [
        ("car", 2, 3, 1, 1, 60.0),
        ("unknown", 2, 2, 2, 2, 62.0),
    ]


def test_incident_range_includes_start_time_and_two_segments_on_each_side(ask):
    before = [
        make_report(199),
        make_report(200, seg=48, spd=60),
        make_report(1_999, seg=47),
    ]
    during = [
        make_report(2_000, seg=52, spd=10),
        make_report(2_099, vid=None, spd=20),
        make_report(2_100),
    ]
    incidents = [
        (1, 0, 0, 50, 2_000, 2_100),
        (2, 0, 1, 50, 2_000, 2_100),
        (3, 0, 0, 50, 2_000, 2_000),
    ]
    assert collect_sorted_rows(
        ask(congestion.incident_slowdowns, before + during, incident_log=incidents)
    ) == [
        (1, 1, 2, 60.0, 15.0, 1),
        (2, 0, 0, None, None, 0),
    ]


def test_unusual_slowdown_requires_less_than_half_baseline_speed(ask):
    at_threshold = passes(0, [30]) + passes(DAY, [60])
    below_threshold = passes(HOUR, [30]) + passes(HOUR - DAY, [60, 61])
    result_df = ask(congestion.unusual_slowdowns, at_threshold + below_threshold)
    assert collect_sorted_rows(result_df) == [(HOUR, 0, 0, 50, 30.0, 1, 60.5, 2)]


def test_gap_fill_propagates_up_to_five_cells_across_segments_and_adjacent_hours(ask):
    observed = (
        passes(0, [10], seg=0) + passes(0, [30], seg=2) + passes(HOUR, [80], seg=1)
    )
    filled_df = ask(speed_map.fill_speed_gaps, observed + passes(3 * HOUR, [5], seg=99))
    cells = {
        (start, seg): values
        for start, _, _, seg, *values in collect_sorted_rows(filled_df)
    }
    assert [cells[0, 1], cells[HOUR, 0], cells[HOUR, 2]] == [
        [40.0, 1],
        [45.0, 1],
        [55.0, 1],
    ]
    assert [cells[0, 3], cells[HOUR, 3], cells[0, 7]] == [
        [30.0, 1],
        [42.5, 2],
        [30.0, 5],
    ]
    assert len(cells) == 8 + 7 + 6


def test_delay_is_relative_to_85th_percentile_speed(ask):
    delays_df = ask(
        speed_map.segment_delay_hours, passes(0, [0, 30, *[60] * 15, 90, 90, 90])
    )
    assert collect_sorted_rows(delays_df) == [
        (0, 0, 50, 60, pytest.approx(20 / 120), pytest.approx(1.5 / 120))
    ]


def test_toll_is_charged_below_40_mph_unless_vehicle_stopped_ahead(ask):
    slow_reports = (
        passes(59, [39], vid=2) + passes(60, [39], vid=2) + passes(0, [39], vid=3)
    )
    other_reports = (
        slow_reports + passes(0, [40], vid=4, seg=51) + passes(299, [0], vid=5, seg=54)
    )
    positions = [
        (60, 50),
        (180, 50),
        (181, 51),
        (182, 50),
        (303, 50),
        (304, 49),
        (600, 50),
    ]
    target_reports = [make_report(time, seg=seg, spd=39) for time, seg in positions]
    ledger_df = ask(tolls.congestion_tolls, other_reports + target_reports)
    assert collect_sorted_rows(
        ledger_df.where("vid = 1").drop("vid", "xway", "dir", "seg")
    ) == [
        (60, 2, 39.0, False, 8, 8),
        (181, 1, 40.0, False, 0, 8),
        (182, 3, 39.0, False, 18, 26),
        (303, 3, 39.0, True, 0, 26),
        (304, 0, None, False, 0, 26),
        (600, 1, 39.0, False, 2, 28),
    ]
