"""Test that each model recovers a known pattern from synthetic data containing malformed rows."""

import random

import pytest
from pyspark.sql import functions as F

from milepost.models import behaviour, forecasts, imputation, incidents
from milepost.parameters import CENTRE_SPEED_CHECK
from milepost.plans.journeys import find_journeys
from milepost.road import DAY, HOUR, REPORT_FIELDS
from tests.support import make_dataframe, make_report, collect_sorted_rows

CUTOFF = 2 * DAY
MALFORMED_ROWS = [
    make_report(None) | dict.fromkeys(REPORT_FIELDS),
    make_report(None, vid=None),
    make_report(-5, vid=None, spd=255, xway=None),
    *[make_report(CUTOFF, vid=None, spd=-1, lane=7, seg=None)] * 3,
]
# Typical speed and lane for each vehicle type.
VEHICLE_TYPES = {
    "truck": (45, 3),
    "van": (55, 2),
    "car": (70, 2),
    "motorcycle": (90, 1),
}


def get_vehicle_type(vid):
    return list(VEHICLE_TYPES)[vid % len(VEHICLE_TYPES)]


@pytest.fixture(scope="module")
def fleet(spark):
    """Return three days of city centre reports for 40 vehicles, with speed and lane set by type."""
    rng, rows = random.Random(5), []
    for vid in range(40):
        base_speed, lane = VEHICLE_TYPES[get_vehicle_type(vid)]
        times = (day * DAY + 30 * step for day in range(3) for step in range(4))
        vehicle_speed = base_speed + rng.randint(-3, 3)
        rows += [
            make_report(time, vid=vid, spd=vehicle_speed, lane=lane) for time in times
        ]
    return make_dataframe(spark, rows + MALFORMED_ROWS)


def test_classifies_held_out_and_unregistered_vehicles(spark, fleet):
    registry = [(vid, f" {get_vehicle_type(vid).title()}") for vid in range(30)] + [
        (30, None),
        (31, " "),
    ]
    profiles = behaviour.profile_vehicles(fleet)
    vehicles = make_dataframe(spark, registry, "vehicles")
    classes = behaviour.predict_vehicle_classes(
        profiles, vehicles, F.expr("vid % 5 = 0")
    )
    assert collect_sorted_rows(classes.select("vid", "predicted_class")) == [
        (v, get_vehicle_type(v)) for v in range(40)
    ]


def test_clusters_match_vehicle_types_in_ascending_speed_order(fleet):
    styles = behaviour.cluster_profiles(behaviour.profile_vehicles(fleet))
    assert collect_sorted_rows(styles.select("vid", "style")) == [
        (vid, vid % 4) for vid in range(40)
    ]


def test_predicts_habitual_speeders(fleet):
    scores = collect_sorted_rows(
        behaviour.score_speeders(fleet, CENTRE_SPEED_CHECK, CUTOFF)
    )
    assert len(scores) == 40
    for vid, is_speeder, score in scores:
        assert (
            is_speeder
            == (score > 0.5)
            == (VEHICLE_TYPES[get_vehicle_type(vid)][0] > 60)
        )


def test_speed_forecasts_capture_persistent_congestion(spark):
    times = range(0, 3 * DAY, 900)
    rows = [
        make_report(time, spd=20 if time // (5 * HOUR) % 2 else 70) for time in times
    ]
    pdf = forecasts.forecast_speeds(
        make_dataframe(spark, rows + MALFORMED_ROWS), CUTOFF
    ).toPandas()
    assert len(pdf) == DAY // 900
    assert (pdf.forecast - pdf.avg_speed).abs().median() < 5


def test_predicts_journey_duration_proportional_to_distance(spark):
    rows = []
    for vid in range(60):
        start, miles = vid * HOUR, 1 + vid * 7 % 40
        rows += [make_report(start, vid=vid, lane=0, seg=30)] * 2
        rows.append(make_report(start + 60 * miles, vid=vid, lane=4, seg=30 + miles))
    journeys = find_journeys(make_dataframe(spark, rows + MALFORMED_ROWS))
    predictions = collect_sorted_rows(forecasts.forecast_durations(journeys, CUTOFF))
    assert len(predictions) == 12
    for _, _, duration, predicted in predictions:
        assert predicted == pytest.approx(duration, abs=1)


def test_detects_unlogged_standstills_as_incidents(spark):
    incident_times = range(0, 3 * DAY, 4 * HOUR)
    rows = [
        make_report(time, spd=0 if time in incident_times else 60)
        for time in range(0, 3 * DAY, HOUR)
    ]
    log_rows = [
        (time, 0, 0, 50, time, time + 200) for time in incident_times if time < CUTOFF
    ]
    log_rows += [
        (-1, 0, None, 50, HOUR, DAY),
        (-2, 0, 0, 50, HOUR + 1, HOUR),
        (-3, 0, 0, 50, 0, None),
    ]
    reports = make_dataframe(spark, rows + MALFORMED_ROWS)
    log_df = make_dataframe(spark, log_rows, "incident_log")
    detected_df = incidents.score_incidents(reports, log_df, CUTOFF).where(
        "score > 0.5"
    )
    assert collect_sorted_rows(detected_df.select("window_start")) == [
        (t,) for t in incident_times if t >= CUTOFF
    ]


def test_imputes_speed_from_best_available_source(spark):
    with_positions = [
        make_report(0, spd=None, pos=0),
        make_report(30, spd=10, pos=44 * 65),
    ]
    with_next_speed = [
        make_report(0, vid=2, spd=255, pos=None, xway=2),
        make_report(60, vid=2, spd=40, xway=2),
    ]
    with_nearby_vehicle = [
        make_report(0, vid=3, spd=-1, xway=3),
        make_report(9, vid=4, spd=80, xway=3),
    ]
    isolated = [make_report(0, vid=5, spd=None, xway=5, dir=None)] * 2
    reports = make_dataframe(
        spark,
        with_positions
        + with_next_speed
        + with_nearby_vehicle
        + isolated
        + MALFORMED_ROWS,
    )
    estimates = imputation.estimate_speeds(reports).select("vid", "estimate")
    assert collect_sorted_rows(estimates) == [
        (1, 65.0),
        (2, 40.0),
        (3, 80.0),
        (5, 50.0),
        (5, 50.0),
    ]
