"""Small test tables dense in edge cases: ties, boundaries, nulls, duplicates and late rows.

All data here, including the malformed lines, is synthetic.
"""

import random

from milepost.road import DAY, FEET_PER_MILE, HOUR, PERIOD, REPORT_FIELDS

BATCHES = (0, 1, 2, 10)
_SHARED_ID = 0
_IDS = (_SHARED_ID,) * 5 + (-7, 2, 3, 5, 9, 10, 11, 2**40, 2**63 - 1)
# Trips start near window, period and day boundaries, and on both sides of zero.
_BASE_TIMES = (
    -PERIOD,
    0,
    HOUR,
    2 * HOUR,
    PERIOD,
    DAY,
    DAY + HOUR,
    2 * DAY,
    3 * DAY,
    3 * DAY + HOUR,
)
_TIME_STEPS = (
    0,
    1,
    30,
    30,
    30,
    30,
    30,
    30,
    60,
    60,
    61,
    120,
    121,
    300,
    301,
    1_800,
    1_801,
)
_SEGMENTS = (39, 40, 45, 45, 49, 50, 50, 50, 50, 51, 55, 55, 60, 61)
_SPEEDS = (0, 10, 29, 30, 30, 59, 60, 60, 61, 62, 90, 91, 100)
_OUT_OF_RANGE_VALUES = {
    "spd": (-61, -1, 101, 255),
    "xway": (-1, 99),
    "lane": (-1, 7),
    "dir": (-1, 2),
    "seg": (-1, 0, 99, 100, 127),
    "pos": (-1, 0, 527_999, 528_000),
}
_EDGE_CASE_FIELDS = (
    *(
        "",
        " 4",
        "4 ",
        "4.0",
        "1e1",
        '"4"',
        "x",
        "+",
        "-",
        "--4",
        "٤",
        "４",
        "4\t",
        "0x4",
        "4L",
    ),
    *("9223372036854775808", "-9223372036854775809", "+4", "-0", "0" * 30 + "50"),
)
_MALFORMED_LINES = (
    "",
    ",",
    "time,vid,spd,xway,lane,dir,seg,pos",
    "1;2;3;4;4;0;50;8",
    "7",
    "ß" * 5_000,
)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all six input tables deterministically from ``seed``."""
    rng = random.Random(seed)
    reports = _generate_reports(rng, trips=170)
    uploaded = rng.sample(reports, 200) + _generate_reports(rng, trips=70)
    return {
        "position_reports": reports + _generate_unshared_id_reports(rng),
        "report_lines": _files(
            rng, [_generate_csv_line(rng, report) for report in uploaded]
        ),
        "vehicles": [
            (2, " Car "),
            (3, "TRUCK"),
            (5, "car"),
            (9, "  "),
            (10, None),
            (11, "\tvan"),
        ],
        "speed_zones": [
            (1, 40, 60, 3_600, 60),
            (2, 40, 60, 3_600, 60),
            (3, 50, 50, 7, 30),
            (4, 60, 40, 900, 10),
            (5, 55, 2**62, 900, -5),
            (6, -9, -1, 36_000, 0),
            (7, 101, 200, 600, 0),
            (8, 0, 99, 0, 60),
            (9, 0, 99, -600, 60),
            (10, None, 99, 600, 60),
            (11, 0, 99, 600, None),
        ],
        "posted_limits": [
            (
                xway,
                seg,
                rng.choice((None, *_BASE_TIMES[:6])),
                rng.choice((None, 40, 60, 70)),
            )
            for xway in (0, 1)
            for seg in _SEGMENTS * 2
        ],
        "incident_log": [
            _generate_incident(rng, incident_id) for incident_id in range(40)
        ],
    }


def _generate_reports(rng: random.Random, trips: int) -> list[dict]:
    reports = [
        _corrupt_report(rng, report)
        for _ in range(trips)
        for report in _generate_trip(rng)
    ]
    reports += [
        _add_delivery_metadata(rng, report) for report in rng.choices(reports, k=trips)
    ]
    reports += [reports[0]] * 37
    rng.shuffle(reports)
    return reports


def _generate_trip(rng: random.Random) -> list[dict]:
    choices = {"vid": _IDS, "xway": (0, 0, 1), "dir": (0, 0, 1)}
    vehicle = {name: rng.choice(values) for name, values in choices.items()}
    time = rng.choice(_BASE_TIMES) + 30 * rng.randint(-20, 5)
    lanes = [0, *rng.choices((1, 2, 3), k=rng.randint(0, 9)), *[4] * rng.randint(0, 3)]
    is_stalled = rng.random() < 0.2
    speed_index = rng.randrange(len(_SPEEDS) - 2)
    trip = []
    for lane, seg in zip(lanes, sorted(rng.choices(_SEGMENTS, k=len(lanes)))):
        seg, offset_feet = (
            (50, 0) if is_stalled else (seg, rng.choice((0, 1_320, 5_279)))
        )
        speed = 0 if is_stalled else rng.choice(_SPEEDS[speed_index : speed_index + 3])
        location = {"lane": lane, "seg": seg, "pos": seg * FEET_PER_MILE + offset_feet}
        trip.append(
            _add_delivery_metadata(
                rng, {"time_s": time, "spd": speed, **vehicle, **location}
            )
        )
        time += rng.choice(_TIME_STEPS)
    return trip


def _generate_unshared_id_reports(rng: random.Random) -> list[dict]:
    """Generate reports for the only unshared ID, which changes expressway after varying gaps."""
    vehicle = {
        "vid": 77,
        "spd": 55,
        "lane": 2,
        "dir": 0,
        "seg": 20,
        "pos": 20 * FEET_PER_MILE,
    }
    xway_by_time = {0: 0, 30: 1, 90: 0, 151: 1, 181: 1, 211: 0}
    return [
        _add_delivery_metadata(
            rng, vehicle | {"time_s": time, "xway": xway_by_time[time]}
        )
        for time in xway_by_time
    ]


def _add_delivery_metadata(rng: random.Random, report: dict) -> dict:
    received_s = (report["time_s"] or 0) + rng.choice((0, 0, 0, 0, 60, -600, HOUR, DAY))
    batch_no = BATCHES[
        sum(received_s >= cutoff for cutoff in (HOUR + 30, DAY - 60, 3 * DAY))
    ]
    return report | {"received_s": received_s, "batch_no": batch_no}


def _corrupt_report(rng: random.Random, report: dict) -> dict:
    field = rng.choice(REPORT_FIELDS)
    random_value = rng.random()
    if random_value < 0.005:
        return report | dict.fromkeys(REPORT_FIELDS)
    if random_value < 0.2:
        return report | {
            field: rng.choice((None, *_OUT_OF_RANGE_VALUES.get(field, ())))
        }
    return report


def _generate_csv_line(rng: random.Random, report: dict) -> str:
    fields = [
        "" if report[name] is None else str(report[name]) for name in REPORT_FIELDS
    ]
    random_value = rng.random()
    if random_value < 0.03:
        return rng.choice(_MALFORMED_LINES)
    if random_value < 0.08:
        fields = [*fields, "extra", ""][: rng.randint(1, 10)]
    elif random_value < 0.25:
        fields[rng.randrange(8)] = rng.choice(_EDGE_CASE_FIELDS)
    return ",".join(fields)


def _files(rng: random.Random, lines: list[str]) -> list[tuple]:
    base_lines = lines[:60]
    files = {
        "b/first.csv": (1, base_lines),
        "a/resent.csv": (2, base_lines),
        "B/resent at once.csv": (1, base_lines),
        "broken+off%20.csv": (2, base_lines[:-1]),
        "reversed.csv": (2, base_lines[::-1]),
        "junk.csv": (0, ["x", ""]),
        "junk-\U0001f697.csv": (0, ["", "x"]),
        "junk-～.csv": (0, ["", "x"]),
        "doubled.csv": (0, ["x", "x"]),
        "other-doubled.csv": (0, ["y", "y"]),
    }
    remaining = sorted(
        lines[60:], key=lambda line: len(line.partition(",")[0]) + 2 * rng.random()
    )
    batch_size = len(remaining) // len(BATCHES)
    for index, batch_no in enumerate(BATCHES):
        files[f"upload-{batch_no}.csv"] = (
            batch_no,
            remaining[index * batch_size : (index + 1) * batch_size],
        )
    rows = []
    for name, (batch_no, content) in files.items():
        stride = rng.choice((1, 1_000))
        rows += [
            (name, 1 + offset * stride, batch_no, line)
            for offset, line in enumerate(content)
        ]
    rng.shuffle(rows)
    return rows


def _generate_incident(rng: random.Random, incident_id: int) -> tuple:
    start = rng.choice(_BASE_TIMES) + 300 * rng.randint(-2, 6)
    end = rng.choice((None, start, start - 60, *[start + 900] * 6))
    location = (
        rng.choice((0, 1)),
        rng.choice((0, 0, 0, 1, None)),
        rng.choice(_SEGMENTS),
    )
    return (incident_id, *location, start, end)
