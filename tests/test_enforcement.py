"""Tests for boundary conditions in speed enforcement."""

from milepost.plans.enforcement import (
    find_zone_speeders,
    compute_section_speeds,
    with_posted_limit,
)
from milepost.streaming.limit_alerts import stream_limit_alerts
from tests.support import make_dataframe, make_report, collect_sorted_rows


def test_invalid_zones_are_reported_with_reason(spark, tmp_path):
    zones = [
        (1, 50, 50, 60, 49),
        (2, 51, 50, 60, 0),
        (3, 0, 99, 0, 0),
        (4, 0, 99, 60, None),
    ]
    path = str(tmp_path / "unusable")
    speeders = find_zone_speeders(
        make_dataframe(spark, [make_report(0)]),
        make_dataframe(spark, zones, "speed_zones"),
        path,
    )
    assert collect_sorted_rows(speeders.select("zone_id")) == [(1,)]
    assert collect_sorted_rows(spark.read.parquet(path).select("zone_id", "fault")) == [
        (2, "reversed_range"),
        (3, "window_not_positive"),
        (4, "missing_parameter"),
    ]


def test_posted_limit_applies_from_effective_time_until_next_update(spark):
    updates = [(10, 70), (20, 45), (20, 40), (20, 40), (30, None), (None, 5)]
    limits = make_dataframe(
        spark, [(0, 50, *update) for update in updates], "posted_limits"
    )
    reports = make_dataframe(
        spark, [make_report(time_s) for time_s in (9, 10, 19, 20, 2**62, None)]
    )
    effective_limits = with_posted_limit(reports, limits).select(
        "time_s", "speed_limit"
    )
    assert collect_sorted_rows(effective_limits) == [
        (10, 70),
        (19, 70),
        (20, 40),
        (2**62, 40),
    ]


def test_section_speed_equal_to_limit_is_not_speeding(spark):
    rows = []
    for vid, (seconds, feet) in enumerate(
        [(600, 52_800), (600, 52_801), (3_601, 52_800)]
    ):
        rows += [
            make_report(0, vid=vid, seg=45, pos=0),
            make_report(seconds, vid=vid, seg=55, pos=feet),
        ]
    section_speeds = compute_section_speeds(
        make_dataframe(spark, rows), 45, 55, speed_limit=60
    )
    assert collect_sorted_rows(section_speeds.select("vid", "speeding")) == [
        (0, False),
        (1, True),
    ]
