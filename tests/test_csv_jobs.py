"""Tests for the standard jobs that read text files and write CSV."""

import pytest
from pyspark.errors import SparkRuntimeException

from milepost.jobs.csv_reports import (
    run_all,
    run_exit_counts,
    run_segment_speeds,
    run_speeders,
)
from milepost.jobs.exports import run_extract
from milepost.parameters import SpeedCheck
from milepost.sources.csv_output import CsvLayout
from tests import golden
from tests.support import (
    read_csv_lines,
    make_dataframe,
    make_report,
    collect_sorted_rows,
    write_lines,
)

# The malformed lines in this file are synthetic test data.
PARSEABLE_LINES = [
    "0,1,60,0,4",
    "0,1,60,0,4,0,10,5,9",
    "0,x,60,0,4,0,10,5",
    "+0,1,60,-0,004,0,10,5",
]
MALFORMED_LINES = [
    ",1,60,0,4,0,10,5",
    "0,1,60, 0,4,0,10,5",
    "0.5,1,60,0,4,0,10,5",
    "9223372036854775808,1,60,0,4,0,10,5",
    "0,1,60",
    "",
    "x,1,60,0,1,0,10,5",
]


@pytest.fixture
def golden_input(tmp_path):
    write_lines(
        tmp_path / "in" / "late.csv", golden.INPUT_LINES[:6:-1], line_end="\r\n"
    )
    write_lines(tmp_path / "in" / "depot" / "early.csv", golden.INPUT_LINES[:7])
    return str(tmp_path / "in")


def test_exit_counts(spark, golden_input, tmp_path):
    run_exit_counts(spark, golden_input, str(tmp_path / "out"), strict=True)
    assert read_csv_lines(tmp_path / "out") == golden.EXPECTED_EXITS


def test_speeders_are_written_to_single_file_in_time_order(
    spark, golden_input, tmp_path
):
    run_speeders(spark, golden_input, golden.SPEED_CHECK, str(tmp_path / "out"))
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().splitlines() == golden.EXPECTED_SPEEDERS


def test_segment_job_writes_both_outputs(spark, golden_input, tmp_path):
    paths = [str(tmp_path / name) for name in ("speeds", "fastest")]
    _, fastest = run_segment_speeds(spark, golden_input, golden.SEGMENT, *paths)
    assert [read_csv_lines(path) for path in paths] == [
        golden.EXPECTED_SPEEDS,
        golden.EXPECTED_FASTEST,
    ]
    assert collect_sorted_rows(fastest.select("vid", "winner_xway")) == [
        (2, 1),
        (10, 2),
    ]


def test_only_outputs_with_a_path_are_written(spark, golden_input, tmp_path):
    run_segment_speeds(
        spark, golden_input, golden.SEGMENT, fastest_path=str(tmp_path / "fastest")
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["fastest", "in"]


def test_segment_job_truncates_means_and_preserves_duplicate_lines(spark, tmp_path):
    max_int64 = 2**63 - 1
    speeds = [
        (0, 1, -60),
        (1, 1, -61),
        (3_600, 1, -60),
        (0, 2, max_int64),
        (1, 2, max_int64 - 1),
    ]
    path = write_lines(
        tmp_path / "in.csv", [f"{t},{vid},{spd},0,1,0,5" for t, vid, spd in speeds]
    )
    run_segment_speeds(spark, path, 5, str(tmp_path / "out"))
    assert read_csv_lines(tmp_path / "out") == [
        "1,0,-60",
        "1,0,-60",
        f"2,0,{max_int64 - 1}",
    ]


def test_reversed_segment_range_has_no_speeders(spark, golden_input):
    assert run_speeders(spark, golden_input, SpeedCheck(12, 10, 3_600, 0)).isEmpty()


def test_strict_mode_validates_only_required_fields(spark, tmp_path):
    counts = run_exit_counts(
        spark, write_lines(tmp_path / "in.csv", PARSEABLE_LINES), strict=True
    )
    assert collect_sorted_rows(counts) == [(0, 0, 0, 4, len(PARSEABLE_LINES))]


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_strict_mode_fails_and_writes_nothing(spark, tmp_path, line):
    path = write_lines(
        tmp_path / "in.csv", [PARSEABLE_LINES[0], line, PARSEABLE_LINES[0]]
    )
    with pytest.raises(
        SparkRuntimeException, match="unreadable report line in .*in.csv"
    ):
        run_exit_counts(spark, path, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_malformed_lines_are_quarantined(spark, tmp_path):
    path = write_lines(tmp_path / "in.csv", PARSEABLE_LINES + MALFORMED_LINES)
    quarantine_path = str(tmp_path / "q")
    counts = run_exit_counts(spark, path, quarantine_path=quarantine_path)
    assert collect_sorted_rows(counts.select("n_reports")) == [(len(PARSEABLE_LINES),)]
    quarantined = spark.read.parquet(quarantine_path).select("line", "rejected_by")
    assert collect_sorted_rows(quarantined) == [
        (line, ["exit_counts"]) for line in sorted(MALFORMED_LINES)
    ]


def test_existing_output_is_rejected_before_reading_input(spark, tmp_path):
    existing_file = tmp_path / "out" / "kept.csv"
    write_lines(existing_file, ["precious"])
    with pytest.raises(FileExistsError):
        run_exit_counts(spark, str(tmp_path / "no such input"), str(tmp_path / "out"))
    assert existing_file.read_text() == "precious\n"


@pytest.mark.parametrize(
    "values", [(1, 2, 0, 60), (1, 2, -5, 60), (1, "2", 60, 60), (1, 2, 60, 0.5)]
)
def test_speed_check_rejects_invalid_parameters(values):
    with pytest.raises(ValueError):
        SpeedCheck(*values)


def test_rerun_after_interruption_writes_only_missing_outputs(
    spark, golden_input, tmp_path, monkeypatch
):
    names = ("exits", "speeders", "speeds", "fastest")
    paths = {f"{name}_path": str(tmp_path / name) for name in (*names, "quarantine")}
    original_write = CsvLayout.write

    def fail_before_publishing_speeds(layout, df, path):
        original_write(layout, df, path)
        if "vid" in layout.columns:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvLayout, "write", fail_before_publishing_speeds)
        run_all(spark, golden_input, golden.SPEED_CHECK, golden.SEGMENT, **paths)
    assert [(tmp_path / name).exists() for name in names] == [True, True, False, False]
    published_files = set((tmp_path / "exits").iterdir())

    summary = run_all(spark, golden_input, golden.SPEED_CHECK, golden.SEGMENT, **paths)
    expected = [
        golden.EXPECTED_EXITS,
        golden.EXPECTED_SPEEDERS,
        golden.EXPECTED_SPEEDS,
        golden.EXPECTED_FASTEST,
    ]
    assert [read_csv_lines(tmp_path / name) for name in names] == expected
    assert set((tmp_path / "exits").iterdir()) == published_files
    assert collect_sorted_rows(summary)[0] == (0, 5, 2, 4, 90)


def test_rerun_with_different_parameters_rejects_existing_output(
    spark, golden_input, tmp_path
):
    run_all(
        spark,
        golden_input,
        golden.SPEED_CHECK,
        10,
        speeds_path=str(tmp_path / "speeds"),
    )
    with pytest.raises(FileExistsError):
        run_all(
            spark,
            golden_input,
            golden.SPEED_CHECK,
            11,
            speeds_path=str(tmp_path / "speeds"),
        )


def test_extract_writes_timestamps_in_utc(spark, tmp_path):
    reports = make_dataframe(
        spark,
        [make_report(-1, spd=10), make_report(60, spd=None), make_report(5, lane=4)],
    )
    args = (reports, "lane != 4", ["vid"], {"twice": "2 * spd"})
    run_extract(*args, output_path=str(tmp_path / "out"))
    assert read_csv_lines(tmp_path / "out") == [
        "1969-12-31T23:59:59.000Z,1,20",
        "1970-01-01T00:01:00.000Z,1,",
    ]
    with pytest.raises(FileExistsError):
        run_extract(*args, output_path=str(tmp_path / "out"))
