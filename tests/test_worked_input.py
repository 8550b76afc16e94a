"""Tests for input validation with hand-computed results. The malformed lines are synthetic."""

from milepost.jobs import exports, ingest
from milepost.plans import feed_health, feed_timing, input_audit, redeliveries
from milepost.road import DAY, HOUR
from tests.support import make_report, collect_sorted_rows


def upload(file_name, lines, batch_no=0, stride=1):
    return [
        (file_name, line_no * stride, batch_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def test_rejected_lines_report_first_invalid_field(ask):
    lines = [
        f"{2**63 - 1},+1,-0,007,1,0,50,junk",
        f"{2**63},1,1,1,1,1,1",
        "",
        "1,2, 3,4,,6",
        "1,2,3,4,5,6",
    ]
    rejected_df = ask(ingest.rejected_lines, report_lines=upload("a", lines))
    assert collect_sorted_rows(rejected_df.drop("file_name", "line")) == [
        (2, "time", "overflow", 1),
        (3, "time", "empty", 7),
        (4, "spd", "not_integer", 3),
        (5, "seg", "missing", 1),
    ]


def test_strict_check_validates_only_fields_required_by_each_job(ask):
    lines = ["1,2,3,4,1,0,50", "1,2,3,4,x,0,50", "1,2,3,4,1,x,50", "1,2,3,4,1,x,50"]
    assert collect_sorted_rows(
        ask(input_audit.strict_input_check, report_lines=upload("a", lines))
    ) == [
        ("a", "exit_counts", 4, 1, 2, False),
        ("a", "segment_speeds", 4, 0, None, True),
        ("a", "speeders", 4, 2, 3, False),
    ]


def test_original_of_duplicate_files_is_first_by_batch_then_name(ask):
    duplicates = upload("a", "xy", 1) + upload("c", "xy", stride=5) + upload("b", "xy")
    non_duplicates = (
        upload("reversed", "yx") + upload("begun", "x") + upload("upper", "xY")
    )
    result_df = ask(
        redeliveries.redelivered_files, report_lines=duplicates + non_duplicates
    )
    assert collect_sorted_rows(result_df) == [("a", "b", 2), ("c", "b", 2)]


def test_truncated_file_matches_longest_file_with_same_prefix(ask):
    lines = (
        upload("a", "x") + upload("b", "xy") + upload("d", "xyz") + upload("c", "xzz")
    )
    result_df = ask(
        redeliveries.broken_off_files, report_lines=lines + upload("end", "yz")
    )
    assert collect_sorted_rows(result_df) == [("a", "c", 1), ("b", "d", 2)]


def test_deduplication_uses_null_safe_equality_on_report_fields(ask):
    reports = [
        make_report(1, spd=None, received_s=9),
        make_report(1, spd=None, received_s=4),
        make_report(1),
    ]
    deduplicated_df = ask(exports.deduplicate_reports, reports)
    result_df = deduplicated_df.select(
        "spd", "first_received_s", "last_received_s", "n_copies"
    )
    assert collect_sorted_rows(result_df) == [(50, 0, 0, 1), (None, 4, 9, 2)]


def test_valid_range_bounds_are_inclusive(ask):
    reports = [make_report(0, spd=speed, vid=None) for speed in (-1, 0, 100, 101, None)]
    profile_df = ask(feed_health.report_quality_profile, reports)
    assert profile_df.count() == 8
    assert collect_sorted_rows(profile_df.where("field_name IN ('spd', 'vid')")) == [
        (0, "spd", 5, 1, 2, -1, 101),
        (0, "vid", 5, 5, 0, None, None),
    ]


def test_lag_is_measured_from_max_time_of_preceding_lines(ask):
    lines = upload("a", ["10", "10,x", "3", " 99", "7", "11"]) + upload("b", ["x"])
    result_df = ask(input_audit.arrival_order_audit, report_lines=lines)
    assert collect_sorted_rows(result_df) == [("a", 5, 2, 7), ("b", 0, 0, 0)]


def test_report_is_dropped_once_allowed_lateness_is_reached(ask):
    arrivals = [(HOUR + 600, 1), (5, 1), (6, 2)]
    reports = [
        make_report(time, lane=4, seg=0, received_s=received)
        for time, received in arrivals
    ]
    losses_df = ask(feed_timing.lateness_allowance_losses, reports)
    assert losses_df.count() == 18
    assert collect_sorted_rows(losses_df.where("n_lost > 0")) == [
        ("exit_counts", allowed_lateness, 3, 1) for allowed_lateness in (0, 60, 600)
    ]


def test_feed_gap_must_exceed_30_minutes(ask):
    reports = [make_report(time) for time in (-1_800, 0, 1_801, DAY)] + [
        make_report(900, xway=1)
    ]
    assert collect_sorted_rows(ask(feed_timing.feed_gaps, reports)) == [
        (0, 0, 1_801, 1_801),
        (0, 1_801, DAY, DAY - 1_801),
    ]


def test_faulty_clocks_flags_only_future_or_negative_timestamps(ask):
    reports = [
        make_report(0),
        make_report(7, vid=2, received_s=5),
        make_report(5, vid=2, received_s=5),
    ]
    result_df = ask(feed_health.faulty_clocks, [*reports, make_report(-1, vid=3)])
    assert collect_sorted_rows(result_df) == [(2, 2, 1, 2, 0), (3, 1, 0, 0, 1)]


def test_loss_rate_counts_ten_report_gap_but_not_gap_between_trips(ask):
    lane_by_time = {0: 0, 30: 1, 90: 1, 420: 1, 450: 4, 9_000: 0, 9_030: 1}
    reports = [make_report(time, lane=lane) for time, lane in lane_by_time.items()]
    losses_df = ask(feed_health.report_loss_rates, reports * 2)
    assert collect_sorted_rows(losses_df) == [(0, 0, 16, 5, 1, 10, 11 / 16)]
