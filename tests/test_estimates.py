"""Tests for sketches, sampling and tracking against exact results."""

import math
import random
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from milepost.jobs.exports import (
    summarize_tracks,
    sample_vehicle_tracks,
    sample_vehicles,
)
from milepost.plans import (
    congestion,
    feed_health,
    feed_timing,
    shared_ids,
    vehicle_sketches,
)
from milepost.road import HOUR, PERIOD
from milepost.sources.tables import read_reports, table_path
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_report,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write reports with more vehicle IDs than any sketch holds; one hot key has a third of the rows."""
    output_dir = str(tmp_path_factory.mktemp("crowd"))
    spark.range(600_000, numPartitions=7).selectExpr(
        "id % 50000 - 7000 AS time_s",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 = 1 THEN id % 7 % 4 + 1"
        " ELSE pmod(xxhash64(id), 150000) END AS vid",
        "least(pmod(xxhash64(id, 1), 6), 3) AS xway",
        "time_s + bigint(exp(pmod(xxhash64(id, 2), 1000) / 100)) - 5 AS received_s",
        "id % 2 AS batch_no",
    ).write.parquet(table_path(output_dir, "position_reports"))
    return output_dir


@pytest.fixture(params=["awkward_dir", "crowd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def known(data_dir, *required_columns):
    path = table_path(data_dir, "position_reports")
    return pd.read_parquet(path, dtype_backend="numpy_nullable").dropna(
        subset=list(required_columns)
    )


def test_approx_vehicle_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    reports = known(data_dir, "time_s", "vid", "xway")
    expected = {}
    for xway, xway_reports in reports.groupby("xway"):
        expected["total", None, xway] = (len(xway_reports), xway_reports.vid.nunique())
        for grain, window_s in (("hour", HOUR), ("period", PERIOD)):
            for start, window_reports in xway_reports.groupby(
                xway_reports.time_s // window_s * window_s
            ):
                expected[grain, start, xway] = (
                    len(window_reports),
                    window_reports.vid.nunique(),
                )
    rows = collect_sorted_rows(vehicle_sketches.approx_vehicle_counts(spark, data_dir))
    assert len(rows) == len(expected)
    for *group_key, n_reports, n_vehicles in rows:
        assert n_reports == expected[tuple(group_key)][0]
        assert n_vehicles == pytest.approx(expected[tuple(group_key)][1], rel=0.05)


def test_estimates_time_range_from_hourly_summaries(spark):
    rows = [
        make_report(hour * HOUR, vid=vid)
        for hour in range(4)
        for vid in range(hour + 1)
    ]
    summaries = vehicle_sketches.summarize_hours(make_dataframe(spark, rows))
    assert collect_sorted_rows(
        vehicle_sketches.estimate_span(summaries, HOUR, 3 * HOUR)
    ) == [(0, 5, 3)]


def test_approx_shared_vehicles_are_within_tolerance_for_every_pair(spark, data_dir):
    vids_by_xway = {
        xway: set(group.vid)
        for xway, group in known(data_dir, "vid", "xway").groupby("xway")
    }
    rows = collect_sorted_rows(vehicle_sketches.approx_shared_vehicles(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(vids_by_xway), 2))
    for left, right, n_shared, n_either in rows:
        n_union = len(vids_by_xway[left] | vids_by_xway[right])
        n_intersection = len(vids_by_xway[left] & vids_by_xway[right])
        assert (n_shared, n_either) == pytest.approx(
            (n_intersection, n_union), abs=0.04 * n_union
        )


def test_approx_heavy_reporters_finds_heavy_hitters_within_error_bounds(
    spark, data_dir
):
    counts = known(data_dir, "vid").vid.value_counts()
    total = counts.sum()
    rows = collect_sorted_rows(feed_health.approx_heavy_reporters(spark, data_dir))
    required_vids, allowed_vids = (
        set(counts[counts >= threshold * total].index) for threshold in (0.002, 0.001)
    )
    assert required_vids <= {vid for vid, _, _ in rows} <= allowed_vids
    for vid, n_reports, n_total in rows:
        assert n_total == total and abs(n_reports - counts[vid]) <= 0.0005 * total


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    groups = known(data_dir, "time_s", "xway").groupby(["batch_no", "xway"])
    rows = collect_sorted_rows(feed_timing.approx_feed_delays(spark, data_dir))
    assert len(rows) == len(groups)
    for batch_no, xway, n_reports, max_delay, *quantiles in rows:
        group = groups.get_group((batch_no, xway))
        delays = group.received_s - group.time_s
        assert (n_reports, max_delay) == (len(delays), delays.max())
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            assert (delays == delay).any()
            assert (
                (delays < delay).mean() - 0.002
                <= probability
                <= (delays <= delay).mean() + 0.002
            )


def test_sample_contains_complete_tracks(spark, medium_dir):
    sampled = sample_vehicle_tracks(spark, medium_dir)
    all_tracks = summarize_tracks(read_reports(spark, medium_dir))
    assert not sampled.isEmpty()
    assert_same_rows(sampled, all_tracks.join(sampled, "vid", "left_semi"))


@pytest.mark.parametrize("stride", [1, 10, 2**32])
def test_sampling_is_unbiased_across_id_patterns(spark, stride):
    vehicles = spark.range(40_000).selectExpr(f"id * {stride} AS vid")
    sample, larger_sample, reseeded_sample = (
        set(collect_sorted_rows(sample_vehicles(vehicles, *args)))
        for args in ((0.1, 1), (0.2, 1), (0.1, 2))
    )
    assert len(sample) == pytest.approx(4_000, abs=math.sqrt(40_000))
    assert sample < larger_sample and len(sample & reseeded_sample) < 600


def make_trip_reports(start_s, start_pos, speeds, **fields):
    heading = 1 - 2 * fields.get("dir", 0)
    pos = start_pos
    reports = []
    for step, speed in enumerate(speeds):
        reports.append(make_report(start_s + 30 * step, spd=speed, pos=pos, **fields))
        pos += heading * 44 * speed
    return reports


def test_separates_crossing_tracks_with_missing_reports(spark):
    overtaker = make_trip_reports(0, 0, [80] * 20)
    overtaken = make_trip_reports(0, 9_000, [50] * 20)
    oncoming = make_trip_reports(7, 60_000, [60] * 20, dir=1)
    del overtaker[12:14]
    oncoming[3]["spd"] = 255
    edge_cases = [
        overtaken[4],
        make_report(None),
        make_report(90, pos=None),
        make_report(90, dir=2),
    ]
    unique_id_trip = make_trip_reports(0, 0, [60] * 20, vid=2)
    tracks = shared_ids.split_shared_ids(
        make_dataframe(
            spark, overtaker + overtaken + oncoming + edge_cases + unique_id_trip
        )
    )
    assert collect_sorted_rows(
        tracks.select("vid", "start_s", "start_pos", "n_reports", "avg_speed")
    ) == [
        (1, 0, 0, 18, 80.0),
        (1, 0, 9_000, 21, 50.0),
        (1, 7, 60_000, 20, 60.0),
        (1, None, None, 3, 50.0),
    ]


def test_splitting_shared_ids_preserves_report_counts(spark, awkward_dir):
    reports = read_reports(spark, awkward_dir)
    expected = (
        reports.join(shared_ids.find_shared_ids(reports), "vid").groupBy("vid").count()
    )
    totals = shared_ids.split_shared_ids(reports).groupBy("vid").sum("n_reports")
    assert collect_sorted_rows(totals) == collect_sorted_rows(expected)


def test_shared_id_detection_respects_conflict_threshold(spark):
    conflicting_reports = make_dataframe(
        spark, [make_report(0, pos=0), make_report(0, pos=90_000)]
    )
    assert [
        shared_ids.split_shared_ids(conflicting_reports, min_conflicts).count()
        for min_conflicts in (1, 2)
    ] == [2, 0]


def test_separates_many_vehicles_sharing_one_id(spark):
    rng = random.Random(3)
    trips = [
        make_trip_reports(
            rng.randrange(300), rng.randrange(300_000), rng.choices(range(20, 90), k=25)
        )
        for _ in range(200)
    ]
    tracks = shared_ids.split_shared_ids(
        make_dataframe(spark, [row for trip in trips for row in trip])
    )
    expected = sorted(
        (trip[0]["time_s"], trip[0]["pos"], trip[-1]["pos"]) for trip in trips
    )
    assert (
        collect_sorted_rows(tracks.select("start_s", "start_pos", "end_pos"))
        == expected
    )


def test_track_assignment_recovers_vehicles_with_masked_ids(spark, medium_dir):
    reports = read_reports(spark, medium_dir).where("vid > 0")
    tracks = shared_ids.assign_tracks(reports.withColumn("vid", F.lit(0))).drop("vid")
    labeled_reports = tracks.join(reports, ["xway", "dir", "time_s", "pos"]).toPandas()
    counts = labeled_reports.groupby(["track", "vid"]).size()
    assert counts.groupby("track").max().sum() > 0.99 * len(labeled_reports)
    assert counts[counts >= 10].sum() > 0.95 * len(labeled_reports)


def simulate_jam_waves(spark, jam_lengths, direction=1):
    """Return congestion waves for per-slot jam lengths in miles, with ramps 3 and 9 miles upstream."""
    upstream = 2 * direction - 1
    jam_reports = [
        make_report(300 * slot, spd=5, dir=direction, seg=50 + upstream * mile)
        for slot, length in enumerate(jam_lengths)
        for mile in range(length)
    ]
    ramp_reports = [
        make_report(0, lane=4, dir=direction, seg=50 + upstream * mile)
        for mile in (-1, 3, 9)
    ]
    reports = make_dataframe(
        spark,
        [
            *jam_reports,
            *ramp_reports,
            make_report(None, spd=5),
            make_report(0, seg=None),
        ],
    )
    waves = congestion.track_congestion_waves(
        congestion.find_jam_cells(reports), reports
    )
    select_exprs = (
        "slot_s",
        "abs(ramp_seg - 50)",
        "outlook",
        "wave_mph",
        "predicted_s",
        "actual_s",
    )
    return collect_sorted_rows(waves.selectExpr(*select_exprs))


@pytest.mark.parametrize("direction", [0, 1])
def test_linearly_growing_jam_reaches_ramp_at_predicted_time(spark, direction):
    assert simulate_jam_waves(spark, [1, 2, 3, 4, 1], direction) == [
        (0, 3, "new", None, None, 900),
        (0, 9, "new", None, None, None),
        (300, 3, "growing", 12.0, 900, 900),
        (300, 9, "growing", 12.0, 2_700, None),
        (600, 3, "growing", 12.0, 900, 900),
        (600, 9, "growing", 12.0, 2_700, None),
        (900, 9, "growing", 12.0, 2_700, None),
        (1_200, 3, "receding", -12.0, None, None),
        (1_200, 9, "receding", -12.0, None, None),
    ]


def test_predictions_do_not_use_future_data(spark):
    receding, growing = (
        simulate_jam_waves(spark, [1, 1, 2, *future_lengths])
        for future_lengths in ([1], [8, 12])
    )
    assert [row[:-1] for row in receding[:6]] == [row[:-1] for row in growing[:6]]
    assert growing[-1] == (1_200, None, "growing", 60.0, None, None)


def test_every_jam_is_tracked(spark, awkward_dir):
    key_columns = ("xway", "dir", "start_s", "first_seg")
    tracked = (
        congestion.congestion_wave_tracking(spark, awkward_dir)
        .select(*key_columns)
        .distinct()
    )
    assert_same_rows(
        tracked, congestion.congestion_regions(spark, awkward_dir).select(*key_columns)
    )
