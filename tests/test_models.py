"""Test that the models outperform simple baselines on held-out data, without target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.models import behaviour, forecasts, imputation, incidents
from milepost.models.fitting import DEFAULT_CUTOFF as CUTOFF
from milepost.parameters import CENTRE_SPEED_CHECK
from milepost.plans.journeys import find_journeys
from milepost.road import DAY, HOUR
from milepost.sources.tables import read_reports, read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_report,
    collect_sorted_rows,
    run_sql,
)


def mean_absolute_error(predicted, actual):
    return np.abs(predicted - actual).mean()


def root_mean_squared_error(predicted, actual):
    return np.sqrt(((predicted - actual) ** 2).mean())


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def update_where(df, condition, **values):
    updates = {
        name: F.expr(f"IF({condition}, {value}, {name})")
        for name, value in values.items()
    }
    return df.withColumns(updates)


@pytest.fixture
def reports(spark, medium_dir):
    return read_reports(spark, medium_dir)


def test_exit_forecasts_beat_constant_rate_baseline(spark, large_dir):
    pdf = forecasts.forecast_exit_counts(spark, large_dir).toPandas()
    assert (pdf.groupby("xway").size() == 24).all() and (pdf.forecast >= 0).all()
    baseline_mae = mean_absolute_error(pdf.baseline, pdf.n_reports)
    assert mean_absolute_error(pdf.forecast, pdf.n_reports) < 0.5 * baseline_mae


def test_exit_forecasts_use_only_data_before_cutoff(spark):
    times = [-5, HOUR, DAY + HOUR, 2 * DAY + HOUR, CUTOFF, CUTOFF, CUTOFF + DAY, None]
    rows = [make_report(time, lane=4) for time in times] + [
        make_report(CUTOFF, lane=4, xway=1)
    ]
    result = forecasts.forecast_exits(make_dataframe(spark, rows), CUTOFF)
    expected = [
        (CUTOFF + h * HOUR, 0, 2 * (h == 0), 3 / 72, float(h == 1)) for h in range(24)
    ]
    assert collect_sorted_rows(result) == expected


def test_speed_forecasts_beat_segment_mean_baseline(spark, large_dir):
    pdf = forecasts.forecast_segment_speeds(spark, large_dir).toPandas()
    assert pdf.forecast.between(0, 100).all()
    baseline_rmse = root_mean_squared_error(pdf.baseline, pdf.avg_speed)
    assert root_mean_squared_error(pdf.forecast, pdf.avg_speed) < 0.9 * baseline_rmse


def test_speed_forecasts_ignore_current_and_future_windows(reports):
    rush_hour = CUTOFF + 8 * HOUR
    before, after = (
        forecasts.forecast_speeds(df, CUTOFF).where(f"window_start <= {rush_hour}")
        for df in (
            reports,
            update_where(reports, f"time_s >= {rush_hour}", spd="100 - spd"),
        )
    )
    assert_same_rows(after.drop("avg_speed"), before.drop("avg_speed"))


def test_unseen_segment_falls_back_to_global_mean(spark):
    rows = [
        make_report(0, spd=10),
        make_report(1, spd=30),
        make_report(HOUR, spd=40),
        make_report(0, spd=90, seg=1),
    ]
    rows += [make_report(CUTOFF, seg=seg) for seg in (2, 50)]
    result = forecasts.forecast_speeds(make_dataframe(spark, rows), CUTOFF)
    assert collect_sorted_rows(result.select("seg", "baseline")) == [
        (2, 50.0),
        (50, 30.0),
    ]
    assert forecasts.forecast_speeds(make_dataframe(spark, rows[4:]), CUTOFF).isEmpty()


def test_journey_predictions_beat_mean_duration_baseline(spark, large_dir):
    train_df = find_journeys(read_reports(spark, large_dir)).where(
        f"entry_s + duration_s < {CUTOFF}"
    )
    (mean_duration,) = train_df.agg(F.avg("duration_s")).first()
    pdf = forecasts.predict_journey_duration(spark, large_dir).toPandas()
    assert (pdf.predicted_s > 0).all()
    baseline_mae = mean_absolute_error(mean_duration, pdf.duration_s)
    assert mean_absolute_error(pdf.predicted_s, pdf.duration_s) < 0.5 * baseline_mae


def test_journey_predictions_ignore_unfinished_journeys(reports):
    journeys = find_journeys(reports)
    slower_df = update_where(
        journeys, f"entry_s + duration_s >= {CUTOFF}", duration_s="duration_s + 99"
    )
    before, after = (
        forecasts.forecast_durations(df, CUTOFF) for df in (journeys, slower_df)
    )
    assert before.count() == journeys.where(f"entry_s >= {CUTOFF}").count()
    assert_same_rows(after.drop("duration_s"), before.drop("duration_s"))
    assert forecasts.forecast_durations(
        journeys.where(f"entry_s >= {CUTOFF}"), CUTOFF
    ).isEmpty()


def test_speeders_score_above_non_speeders(spark, large_dir):
    pdf = behaviour.predict_speeders(spark, large_dir).toPandas()
    assert pdf.score.between(0, 1).all()
    assert roc_auc(pdf.score, pdf.is_speeder) > 0.77


def test_scores_every_checked_vehicle_with_history(spark, awkward_dir):
    expected_sql = f"""
        SELECT vid, max(speed) > 60 AS is_speeder
        FROM (SELECT vid, avg(spd) AS speed FROM position_reports
              WHERE time_s >= {CUTOFF} AND dir = 0 AND seg BETWEEN 40 AND 60 AND spd IS NOT NULL
              GROUP BY vid, time_s // 3600)
        WHERE vid IN (SELECT vid FROM position_reports WHERE time_s < {CUTOFF} AND spd IS NOT NULL)
        GROUP BY vid"""
    scored_df = behaviour.predict_speeders(spark, awkward_dir).where(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(scored_df.drop("score"), run_sql(awkward_dir, expected_sql))


def test_speeder_scores_use_only_data_before_cutoff(reports):
    faster_df = update_where(reports, f"time_s >= {CUTOFF}", spd="spd + 20")
    before, after = (
        behaviour.score_speeders(df, CENTRE_SPEED_CHECK, CUTOFF).drop("is_speeder")
        for df in (reports, faster_df.repartition(5))
    )
    assert collect_sorted_rows(after) == collect_sorted_rows(before)


def test_classifier_beats_majority_class_baseline(spark, large_dir):
    pdf = (
        behaviour.classify_vehicles(spark, large_dir).toPandas().dropna(subset="label")
    )
    holdout = pdf[pdf.held_out]
    majority_class = pdf[~pdf.held_out].label.mode()[0]
    assert (holdout.predicted_class == holdout.label).mean() > (
        holdout.label == majority_class
    ).mean() + 0.12


def test_held_out_labels_do_not_affect_predicted_classes(spark, medium_dir, reports):
    vehicles = read_table(spark, medium_dir, "vehicles")
    profiles = behaviour.profile_vehicles(reports)
    before, after = (
        behaviour.predict_vehicle_classes(
            profiles, registry, F.expr("vid % 5 = 0")
        ).drop("label")
        for registry in (
            vehicles,
            update_where(vehicles, "vid % 5 = 0", vehicle_class="'tank'"),
        )
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    "registry, allowed",
    [
        ([], {None}),
        ([(1, " Bus ")], {"bus"}),
        ([(1, "bus"), (2, "van")], {"bus", "van"}),
    ],
)
def test_classifier_handles_few_or_no_labels(spark, registry, allowed):
    profiles = behaviour.profile_vehicles(
        make_dataframe(spark, [make_report(0, vid=vid) for vid in (1, 2, 3)])
    )
    classes = behaviour.predict_vehicle_classes(
        profiles, make_dataframe(spark, registry, "vehicles"), F.lit(False)
    )
    predicted = [
        name for (name,) in collect_sorted_rows(classes.select("predicted_class"))
    ]
    assert len(predicted) == 3 and set(predicted) <= allowed


def test_style_clusters_are_compact_and_deterministic(spark, large_dir):
    styles = behaviour.cluster_driving_styles(spark, large_dir)
    pdf = styles.toPandas()
    features = pdf.drop(columns=["vid", "style"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf["style"]).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == pdf["style"]).mean() > 0.98
    assert distances[pdf.index, pdf["style"]].sum() < 0.5 * (scaled**2).to_numpy().sum()
    repartitioned_df = behaviour.profile_vehicles(
        read_reports(spark, large_dir)
    ).repartition(5)
    assert_same_rows(behaviour.cluster_profiles(repartitioned_df), styles)


def test_identical_profiles_share_a_cluster(spark):
    speed_lane_pairs = ((40, 1), (60, 2))
    rows = [
        make_report(0, vid=vid, spd=spd, lane=lane)
        for vid in (1, 2)
        for spd, lane in speed_lane_pairs
    ]
    styles = behaviour.cluster_profiles(
        behaviour.profile_vehicles(make_dataframe(spark, rows))
    )
    assert collect_sorted_rows(styles) == [
        (vid, 50.0, 10.0, 0.5, 0.0, 0) for vid in (1, 2)
    ]


@pytest.mark.parametrize("kinds", [2, 3])
def test_handles_fewer_distinct_profiles_than_clusters(spark, kinds):
    rows = [make_report(0, vid=vid, spd=10 * (vid % kinds)) for vid in range(6)]
    styles = behaviour.cluster_profiles(
        behaviour.profile_vehicles(make_dataframe(spark, rows))
    )
    assert collect_sorted_rows(styles.select("vid", "style")) == [
        (vid, vid % kinds) for vid in range(6)
    ]


def test_incidents_score_above_normal_traffic(spark, large_dir):
    pdf = incidents.detect_incidents(spark, large_dir).toPandas()
    assert pdf.score.between(0, 1).all()
    assert roc_auc(pdf.score, pdf.has_incident) > 0.97


def test_incident_labels_match_incident_log(spark, awkward_dir):
    expected_sql = f"""
        SELECT *, EXISTS (FROM incident_log AS log
                          WHERE log.xway = cell.xway AND log.dir = cell.dir AND log.seg = cell.seg
                            AND start_s < end_s AND start_s < window_start + 300
                            AND end_s > window_start) AS has_incident
        FROM (SELECT DISTINCT time_s // 300 * 300 AS window_start, xway, dir, seg
              FROM position_reports
              WHERE time_s >= {CUTOFF} AND lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
                AND xway + dir + seg IS NOT NULL) AS cell"""
    scored_df = incidents.detect_incidents(spark, awkward_dir)
    assert_same_rows(scored_df.drop("score"), run_sql(awkward_dir, expected_sql))


def test_incident_scores_ignore_log_entries_after_cutoff(spark, medium_dir, reports):
    log = read_table(spark, medium_dir, "incident_log")
    before, after = (
        incidents.score_incidents(reports, entries, CUTOFF).drop("has_incident")
        for entries in (log, log.where(f"start_s < {CUTOFF}"))
    )
    assert_same_rows(after, before)


def test_imputed_speeds_beat_mean_baseline(spark, large_dir):
    pdf = imputation.impute_missing_speeds(spark, large_dir).toPandas()
    holdout = pdf[pdf.held_out]
    assert pdf.estimate.between(0, 100).all()
    assert (
        root_mean_squared_error(holdout.estimate, holdout.spd) < 0.4 * holdout.spd.std()
    )


def test_imputes_every_missing_speed(spark, awkward_dir):
    expected_sql = """
        SELECT time_s, vid, xway, pos, spd, coalesce(spd BETWEEN 0 AND 100, false) AS held_out
        FROM position_reports
        WHERE time_s IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
          AND (NOT held_out OR time_s % 97 = 0)"""
    imputed_df = imputation.impute_missing_speeds(spark, awkward_dir)
    valid_df = imputed_df.where("estimate BETWEEN 0 AND 100")
    assert_same_rows(valid_df.drop("estimate"), run_sql(awkward_dir, expected_sql))


def test_held_out_speeds_do_not_affect_imputation(reports):
    before, after = (
        imputation.estimate_speeds(df, hide=F.expr("time_s % 7 = 0")).drop("spd")
        for df in (reports, update_where(reports, "time_s % 7 = 0", spd="100 - spd"))
    )
    assert_same_rows(after, before)
