"""Tests for the command-line interface."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from milepost.cli import main
from tests import golden
from tests.support import read_csv_lines, write_lines

SPEED_CHECK_ARGS = (
    "--start-segment 10 --end-segment 12 --window-seconds 3600 --speed-limit 60"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to ``tmp_path``, with golden input in ``@/in``."""
    monkeypatch.setattr("milepost.cli.cluster_session", lambda: spark)
    write_lines(tmp_path / "in" / "reports.csv", golden.INPUT_LINES)
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_all_command_runs_every_job(run, tmp_path):
    names = ("exits", "speeders", "speeds", "fastest")
    output_args = " ".join(f"--{name}-output @/{name}" for name in names)
    run(f"all --input @/in {SPEED_CHECK_ARGS} --segment 10 {output_args}")
    expected = [
        golden.EXPECTED_EXITS,
        golden.EXPECTED_SPEEDERS,
        golden.EXPECTED_SPEEDS,
        golden.EXPECTED_FASTEST,
    ]
    assert [read_csv_lines(tmp_path / name) for name in names] == expected


def test_job_without_output_path_prints_rows(run, capsys):
    run(f"speeders --input @/in {SPEED_CHECK_ARGS}")
    assert "[ 1 - 2 ]" in capsys.readouterr().out


def test_streaming_job_runs_to_end_of_input(run, tmp_path):
    run("exits --input @/in --exits-output @/out --stream-folder @/state --until end")
    assert read_csv_lines(tmp_path / "out") == golden.EXPECTED_EXITS


def test_backlog_with_one_file_per_batch_drops_only_late_reports(run, tmp_path):
    for mtime, event_times in enumerate([(10,), (3_700,), (20, 3_800), (7_200, 3_650)]):
        path = write_lines(
            tmp_path / "backlog" / f"{mtime}.csv",
            [f"{t},1,50,0,4" for t in event_times],
        )
        os.utime(path, (mtime, mtime))
    stream_args = "--stream-folder @/state --files-per-batch 1 --until end"
    run(f"exits --input @/backlog --exits-output @/out {stream_args}")
    assert read_csv_lines(tmp_path / "out") == ["10,0,4,1", "3650,0,4,3", "7200,0,4,1"]


def test_failed_strict_stream_resumes_with_withdraw_flag(run, tmp_path):
    # The malformed line is synthetic test data.
    write_lines(tmp_path / "in" / "damaged.csv", ["5,1,50,7,4", "time,vid"])
    command = "exits --input @/in --exits-output @/out --stream-folder @/state --until end --strict"
    with pytest.raises(StreamingQueryException, match="line 2 in .*damaged.csv"):
        run(command)
    run(f"{command} --withdraw")
    assert read_csv_lines(tmp_path / "out") == golden.EXPECTED_EXITS


@pytest.mark.parametrize("command", ["ingest", "watch --until caught-up"])
def test_ingest_writes_plain_parquet_table(run, spark, tmp_path, command):
    run(f"{command} --input @/in --store @/store")
    assert spark.read.parquet(str(tmp_path / "store" / "lines")).count() == len(
        golden.INPUT_LINES
    )


def test_listed_query_writes_parquet_output(run, spark, small_dir, tmp_path, capsys):
    run("list")
    assert "speed_limit_sweep" in capsys.readouterr().out
    run(f"query speed_limit_sweep --data-dir {small_dir} --output @/out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 13


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("exits --input @/in --exits-output @/in", "already exists"),
        (
            f"speeders --input @/in {SPEED_CHECK_ARGS.replace('3600', '0')}",
            "above zero",
        ),
        ("exits --input @/in --until end", "need a --stream-folder"),
        ("exits --input @/missing", "does not exist"),
        ("query nonsense --data-dir @", "no query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err
