"""Compare generic operators with brute force, using small slices and tiles to test boundaries."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise, product
from statistics import mean, pvariance

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.operators.chains import find_chain_heads
from milepost.operators.folds import Fold, fold_windows
from milepost.operators.joins import (
    cross_join_labels,
    join_ranges,
    join_lookup,
    find_new_records,
    with_group_measures,
)
from milepost.operators.ordered import (
    Ordering,
    pair_consecutive_rows,
    with_preceding_aggregates,
)
from milepost.operators.parsing import parse_lines
from milepost.operators.regions import label_regions
from milepost.operators.spells import SessionSpec
from milepost.operators.trimming import mark_outliers
from tests.support import make_dataframe, collect_sorted_rows

SCHEMA = "key BIGINT, time_s BIGINT, value BIGINT"
ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-25, 25), st.integers(0, 3)),
    min_size=20,
    max_size=80,
)
WINDOW_SIZES = st.integers(1, 12)
hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in sorted(rows):
        groups[key].append(tuple(values))
    return groups.items()


@pytest.mark.parametrize("width, within", [(1, 50), (5, 50), (7, 3), (8, 2), (12, 3)])
@hypothesis_settings
@given(rows=ROWS)
def test_pairs_consecutive_rows_across_slices(spark, rows, width, within):
    order = Ordering(("key",), "time_s", ("value",), width)
    pairs = pair_consecutive_rows(make_dataframe(spark, rows, SCHEMA), order, within)
    adjacent = [
        (key, a, b)
        for key, group in group_by_key(set(rows))
        for a, b in pairwise(group)
    ]
    expected = [(key, *a, *b) for key, a, b in adjacent if b[0] - a[0] <= within]
    assert collect_sorted_rows(pairs.select("key", "earlier.*", "later.*")) == expected


@hypothesis_settings
@given(ROWS, WINDOW_SIZES)
def test_preceding_aggregates_cover_all_strictly_earlier_rows(spark, rows, width):
    order = Ordering(("key",), "time_s", slice_width=width)
    aggregates = {
        "total": ("sum", "value"),
        "low": ("min", "value"),
        "high": ("max", "value"),
    }
    expected = []
    for key, time, value in sorted(rows):
        preceding = [row[2] for row in rows if row[0] == key and row[1] < time]
        min_max = (min(preceding, default=None), max(preceding, default=None))
        expected.append((key, time, value, sum(preceding), *min_max))
    assert (
        collect_sorted_rows(
            with_preceding_aggregates(
                make_dataframe(spark, rows, SCHEMA), order, **aggregates
            )
        )
        == expected
    )


@hypothesis_settings
@given(ROWS, WINDOW_SIZES, st.integers(1, 4))
def test_fold_processes_each_row_once_in_order(spark, rows, width, chunk_rows):
    rows = rows + [rows[0]] * 21
    concat_fold = Fold(
        start=lambda row: row["value"].cast("string"),
        join=lambda earlier, later: F.concat(earlier, later),
        finish=lambda state: {"spelled": state},
    )
    order = Ordering(("key",), "time_s", ("value",), width)
    expected = defaultdict(str)
    for key, time, value in sorted(rows):
        expected[time // 20 * 20, key] += str(value)
    folded_df = fold_windows(
        make_dataframe(spark, rows, SCHEMA), concat_fold, order, 20, chunk_rows
    )
    assert collect_sorted_rows(folded_df) == sorted(
        (*group, text) for group, text in expected.items()
    )


@hypothesis_settings
@given(ROWS, st.integers(1, 5))
def test_merges_sessions_built_from_separate_input_splits(spark, rows, gap):
    spec = SessionSpec(("key",), gap, {"n": ("count(*)", "sum(n)")})
    partial_sessions = [
        spec.join(spec.pieces(make_dataframe(spark, rows[offset::2], SCHEMA)))
        for offset in (0, 1)
    ]
    expected = []
    for key, time, _ in sorted(rows):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    assert (
        collect_sorted_rows(spec.join(partial_sessions[0].union(partial_sessions[1])))
        == expected
    )


@pytest.mark.parametrize("tile", [1, 3, 256])
def test_regions_match_flood_fill(spark, tile):
    rng = random.Random(tile)
    random_cells = {
        cell for cell in product(range(-20, 20), repeat=2) if rng.random() < 0.35
    }
    extreme_cells = {(2**63 - 1, 0), (2**63 - 2, 1), (-(2**63), 0)}
    grids = {0: random_cells | extreme_cells, 1: {(x, x % 2) for x in range(-70, 300)}}
    expected = []
    for key, cells in grids.items():
        unvisited = set(cells)
        while unvisited:
            root = min(unvisited)
            frontier = {root}
            while frontier:
                unvisited -= frontier
                expected += [(key, *cell, *root) for cell in frontier]
                steps = product(frontier, (-1, 0, 1), (-1, 0, 1))
                frontier = {(x + dx, y + dy) for (x, y), dx, dy in steps} & unvisited
    cells = make_dataframe(
        spark, [row[:3] for row in expected], "key BIGINT, x BIGINT, y BIGINT"
    )
    assert collect_sorted_rows(label_regions(cells, ["key"], tile)) == sorted(expected)


@pytest.mark.parametrize("task_rows", [0, 3, 100])
def test_outliers_match_for_single_task_and_multi_pass_execution(spark, task_rows):
    histograms = {
        0: {60: 40, 61: 30, 90: 1, 255: 2, 10**12: 1, 2**63 - 1: 2, -(2**63): 1},
        # 2**62 + 1 is exactly three standard deviations from the mean; floats cannot resolve this.
        1: {2**62: 9, 2**62 + 1: 1},
        2: {-(2**62): 10, -(2**62) - 1: 1},
        3: {5: 1},
    }
    expected = []
    for key, counts in histograms.items():
        inliers, removal_pass = [
            Fraction(value) for value, n in counts.items() for _ in range(n)
        ], {}
        while outliers := {
            v for v in inliers if (v - mean(inliers)) ** 2 > 9 * pvariance(inliers)
        }:
            removal_pass |= dict.fromkeys(
                outliers, max(removal_pass.values(), default=0) + 1
            )
            inliers = [value for value in inliers if value not in outliers]
        expected += [
            (key, value, n, removal_pass.get(value)) for value, n in counts.items()
        ]
    histogram = make_dataframe(spark, expected, "key BIGINT, value BIGINT, n BIGINT")
    assert collect_sorted_rows(mark_outliers(histogram, ["key"], task_rows)) == sorted(
        expected
    )


def test_finds_chain_head_for_every_node(spark):
    heads = {0, 1, 3, 40}
    edges = [(node, None if node in heads else node - 1) for node in range(45)]
    result = find_chain_heads(
        make_dataframe(spark, edges, "node BIGINT, parent BIGINT")
    )
    assert collect_sorted_rows(result) == [
        (node, max(h for h in heads if h <= node)) for node in range(45)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_broadcast_and_salted_lookup_joins_match(spark, broadcast_rows):
    rows = [(1, 0, 0)] * 50 + [(key, key, 1) for key in (None, 1, 2, 3)]
    lookup = [(1, 10), (1, 11), (2, 20), (None, 0)]
    joined_df = join_lookup(
        make_dataframe(spark, rows, SCHEMA),
        make_dataframe(spark, lookup, "key BIGINT, setting BIGINT"),
        ["key"],
        broadcast_rows=broadcast_rows,
    )
    expected = [
        (*row, value) for row in rows for key, value in lookup if key and key == row[0]
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)


@hypothesis_settings
@given(ROWS)
def test_adds_group_aggregates_to_every_row(spark, rows):
    total = ("sum", "value")
    result = with_group_measures(
        make_dataframe(spark, rows, SCHEMA), ["key"], "time_s", total=total
    )
    totals = {
        key: sum(value for _, value in group) for key, group in group_by_key(rows)
    }
    assert collect_sorted_rows(result) == sorted((*row, totals[row[0]]) for row in rows)


@pytest.mark.parametrize("step", [1, 7])
def test_range_join_returns_each_match_once(spark, step):
    bounds = (-(2**63), -300, -7, -1, 0, 6, 7, 31, 32, 224, 2**63 - 1)
    ranges = [
        (range_id, *span) for range_id, span in enumerate(product(bounds, repeat=2))
    ]
    positions = sorted({*bounds, *range(-310, 310, 3)})
    joined_df = join_ranges(
        make_dataframe(
            spark, [(position,) for position in (*positions, None)], "time_s BIGINT"
        ),
        make_dataframe(
            spark, [*ranges, (-1, None, 5)], "no BIGINT, low BIGINT, high BIGINT"
        ),
        (),
        "time_s",
        step,
    )
    expected = [
        (pos, range_id)
        for pos in positions
        for range_id, low, high in ranges
        if low <= pos <= high
    ]
    assert collect_sorted_rows(joined_df) == expected


def test_find_new_records_deduplicates_on_null_safe_keys(spark):
    incoming_df = make_dataframe(
        spark,
        [(1, 1, 5), (1, None, 6), (2, None, 8), (2, None, 7), (2, 2, None)],
        SCHEMA,
    )
    existing_df = make_dataframe(
        spark, [(1, 1, 0), (1, 1, 0), (1, None, 0), (3, 3, 0)], SCHEMA
    )
    assert collect_sorted_rows(
        find_new_records(incoming_df, existing_df, ["key", "time_s"])
    ) == [(2, 2, None), (2, None, 7)]


def test_cross_join_returns_each_combination_once(spark):
    cells = cross_join_labels(spark.range(70).toDF("hour"), spark.range(3).toDF("xway"))
    assert collect_sorted_rows(cells) == list(product(range(70), range(3)))


# Random text simulates malformed input.
RAW_FIELDS = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.text("0123456789+- .e\n\r٤", max_size=4),
)


@hypothesis_settings
@given(st.lists(st.lists(RAW_FIELDS, max_size=10), min_size=50))
def test_parses_plain_int64_fields_and_nulls_the_rest(spark, lines):
    def parse_int64(text):
        digits = text[1:] if text[:1] in ("+", "-") else text
        is_integer = digits.isascii() and digits.isdigit()
        return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None

    rows = [(line_no, ",".join(fields)) for line_no, fields in enumerate(lines)]
    expected = [
        (line_no, *map(parse_int64, (fields + [""] * 8)[:8]))
        for line_no, fields in enumerate(lines)
    ]
    parsed_df = parse_lines(make_dataframe(spark, rows, "no BIGINT, line STRING")).drop(
        "line"
    )
    assert collect_sorted_rows(parsed_df) == expected
