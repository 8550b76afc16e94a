"""Compare the toll ledger with a brute-force reference and check the shuffles in its plan."""

import random
import re
from collections import Counter

import pytest

from milepost.operators.ordered import Ordering, with_predecessor
from milepost.plans import tolls
from milepost.plans.tolls import Tariff, compute_tolls
from milepost.road import LOCATION_KEYS
from tests.support import make_dataframe, make_report, collect_sorted_rows

INVALID_REPORTS = [
    make_report(None),
    *(
        make_report(60, **{name: None})
        for name in ("vid", "spd", "lane", *LOCATION_KEYS)
    ),
    *(
        make_report(60, **overrides)
        for overrides in ({"spd": 255}, {"lane": 4}, {"dir": 2}, {"seg": 100})
    ),
]


def crowd():
    """Generate seeded random reports at a few locations, near time zero and the int64 limits."""
    choose = random.Random(5).choice
    times = [choose(range(-2_400, 2_400)) for _ in range(900)]
    times += [
        time
        for offset in range(0, 400, 20)
        for time in (-(2**63) + offset, 2**63 - 1 - offset)
    ]
    choices = {"vid": range(5), "spd": range(0, 80, 3), "dir": (0, 1), "seg": (0, 1, 5)}
    return [
        make_report(time, **{name: choose(values) for name, values in choices.items()})
        for time in times
    ]


def compute_expected_ledger(reports, tariff):
    positions = sorted(
        {
            tuple(row[name] for name in ("vid", "time_s", *LOCATION_KEYS))
            for row in reports
        }
    )
    balances = Counter()
    for previous, (vid, time, xway, direction, seg) in zip(
        [None, *positions], positions
    ):
        is_same_segment = previous and (previous[0], *previous[2:]) == (
            vid,
            xway,
            direction,
            seg,
        )
        if is_same_segment and time - previous[1] <= tariff.pause_seconds:
            continue
        lookback_rows = [
            row
            for row in reports
            if (row["xway"], row["dir"]) == (xway, direction)
            and 1 <= time // 60 - row["time_s"] // 60 <= tariff.look_back_minutes
        ]
        segment_rows = [row for row in lookback_rows if row["seg"] == seg]
        stop_distances = [
            (row["seg"] - seg) * (-1 if direction else 1)
            for row in lookback_rows
            if row["spd"] == 0
        ]
        is_waived = any(
            0 <= distance <= tariff.waiver_segments for distance in stop_distances
        )
        n_vehicles = len({row["vid"] for row in segment_rows})
        avg_speed = (
            sum(row["spd"] for row in segment_rows) / len(segment_rows)
            if segment_rows
            else None
        )
        is_due = segment_rows and avg_speed < tariff.slower_than and not is_waived
        toll = tariff.rate * n_vehicles**2 if is_due else 0
        balances[vid] += toll
        yield vid, time, xway, direction, seg, n_vehicles, avg_speed, is_waived, toll, balances[
            vid
        ]


@pytest.mark.parametrize(
    "tariff",
    [
        Tariff(),
        Tariff(look_back_minutes=1, waiver_segments=0, pause_seconds=1_500),
        Tariff(rate=3, look_back_minutes=11, waiver_segments=1, pause_seconds=10),
    ],
)
def test_lookbacks_match_reference_across_time_buckets_with_duplicate_and_invalid_reports(
    spark, tariff
):
    reports = crowd() + crowd()[::7] + [row | {"spd": 1} for row in crowd()[::11]]
    ledger_df = compute_tolls(make_dataframe(spark, reports + INVALID_REPORTS), tariff)
    assert collect_sorted_rows(ledger_df) == list(
        compute_expected_ledger(reports, tariff)
    )


@pytest.mark.parametrize("reports", [[], INVALID_REPORTS], ids=["empty", "unusable"])
def test_ledger_is_empty_without_valid_reports(spark, reports):
    assert compute_tolls(make_dataframe(spark, reports)).isEmpty()


def test_lookback_plan_has_four_shuffles_and_no_joins(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        tolls, "materialize", lambda charges_df: charges_df.explain() or charges_df
    )
    compute_tolls(make_dataframe(spark, crowd()))
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 4
    assert "Join" not in plan


def test_shuffle_input_excludes_derived_location_structs(spark, capsys):
    ordering = Ordering(("vid",), "time_s", LOCATION_KEYS)
    with_predecessor(make_dataframe(spark, crowd()), ordering, within=120).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    assert shuffled_columns == [
        {"vid", "time_s", *LOCATION_KEYS},
        {"vid", "time_s", *LOCATION_KEYS, "slice"},
    ]


def test_sort_input_excludes_derived_location_structs(spark, capsys):
    ordering = Ordering(("vid",), "time_s", LOCATION_KEYS)
    with_predecessor(make_dataframe(spark, crowd()), ordering, within=120).explain(
        "formatted"
    )
    (columns,) = re.findall(r"\) Sort\nInput (.*)", capsys.readouterr().out)
    assert set(re.findall(r"(\w+)#", columns)) == {
        "vid",
        "time_s",
        *LOCATION_KEYS,
        "slice",
    }
