"""Test that strict streams parse each line once and detect malformed files once per micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException

from milepost.plans.one_pass import SinglePassAggregator
from milepost.plans.standard import exit_count_plan, vehicle_speed_plan
from milepost.streaming import strict
from milepost.streaming.feeds import line_stream
from tests.support import (
    read_csv_lines,
    delete_last_commits,
    collect_sorted_rows,
    write_lines,
)

# Synthetic malformed lines for these tests.
NO_SPEED = "20,1,x,0,4,0,50,0"
NO_LANE = "30,1,50,0,,0,50,0"


def make_valid_lines(*times):
    return [f"{time},1,50,0,4,0,50,0" for time in times]


def test_three_jobs_parse_each_line_once(ask, monkeypatch):
    original_groups = SinglePassAggregator.groups
    parsed_counts = []
    monkeypatch.setattr(
        SinglePassAggregator,
        "groups",
        lambda self, lines: parsed_counts.append(lines.count())
        or original_groups(self, lines),
    )
    uploads = {
        ("a", 0): make_valid_lines(10, 10, 3_600),
        ("b", 0): [*make_valid_lines(15), NO_SPEED, NO_SPEED],
        ("c", 1): [NO_LANE, *make_valid_lines(3_700)],
        ("d", 2): [""],
    }
    lines = [
        (file_name, 10 * line_no, batch_no, line)
        for (file_name, batch_no), file_lines in uploads.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    assert collect_sorted_rows(
        ask(strict.stream_strict_reports, report_lines=lines)
    ) == [
        ("exit_counts", 0, None, None, 0, 0, 6),
        ("exit_counts", 1, "c", 10, 2, 0, 0),
        ("exit_counts", 2, "d", 10, 1, 0, 0),
        ("segment_speeds", 0, "b", 20, 3, 0, 3),
        ("segment_speeds", 1, None, None, 0, 1, 1),
        ("segment_speeds", 2, "d", 10, 1, 0, 0),
        ("speeders", 0, "b", 20, 3, 0, 3),
        ("speeders", 1, None, None, 0, 1, 1),
        ("speeders", 2, "d", 10, 1, 0, 0),
    ]
    assert sum(parsed_counts) == len(lines)


def test_archive_scan_is_filtered_to_malformed_files(ask, capsys):
    lines = [("a", 1, 0, *make_valid_lines(10)), ("b", 1, 0, NO_LANE)]
    ask(strict.stream_strict_reports, report_lines=lines).explain("formatted")
    assert "EqualTo(file_name,b)" in capsys.readouterr().out


def test_failed_consumer_does_not_block_others_and_recovers_after_crashes(
    spark, tmp_path
):
    plans = [exit_count_plan(), vehicle_speed_plan()]

    def restart():
        for job_dir in tmp_path.glob("jobs/*"):
            delete_last_commits(job_dir)
        lines = line_stream(spark, str(tmp_path / "in"))
        shared_scan = strict.SharedScanStream(
            lines, f"{tmp_path}/jobs/lines", plans
        ).catch_up()
        for plan in plans:
            outputs = [(plan, str(tmp_path / plan.name))]
            yield strict.StrictConsumerStream(
                shared_scan, f"{tmp_path}/jobs/{plan.name}", outputs
            )

    write_lines(tmp_path / "in" / "1" / "bad", [*make_valid_lines(15), NO_SPEED])
    for batch_dir, times in (("1", (10, 3_600)), ("2", (40, 7_200))):
        write_lines(tmp_path / "in" / batch_dir / "good", make_valid_lines(*times))
        exit_job, speed_job = restart()
        with pytest.raises(StreamingQueryException, match="line 2 in .*/1/bad"):
            speed_job.catch_up()
        exit_job.catch_up()
    assert read_csv_lines(tmp_path / "exit_counts") == ["10,0,4,3", "3600,0,4,1"]
    assert read_csv_lines(tmp_path / "vehicle_speeds") == []
    assert speed_job.withdraw() and not exit_job.withdraw()
    exit_job, speed_job = (job.finish() for job in restart())
    assert read_csv_lines(tmp_path / "exit_counts") == [
        "10,0,4,3",
        "3600,0,4,1",
        "7200,0,4,1",
    ]
    assert read_csv_lines(tmp_path / "vehicle_speeds") == 3 * ["1,0,50"]
    assert exit_job.quarantine().isEmpty()
    assert collect_sorted_rows(speed_job.quarantine().select("line_no", "line")) == [
        (2, NO_SPEED)
    ]


def test_failure_and_restart_do_not_rescan_for_malformed_lines(
    spark, tmp_path, monkeypatch
):
    original_files = SinglePassAggregator.files
    calls = []
    monkeypatch.setattr(
        SinglePassAggregator,
        "files",
        lambda *args: calls.append(args) or original_files(*args),
    )
    write_lines(tmp_path / "in" / "1" / "bad", [NO_LANE])
    write_lines(tmp_path / "in" / "1" / "good", make_valid_lines(10, 3_600))
    lines = line_stream(spark, str(tmp_path / "in"))
    job = strict.StrictStream(lines, str(tmp_path / "job"), [(exit_count_plan(), None)])
    strict.push_through(job)
    assert collect_sorted_rows(job.result()) == [(0, 10, 0, 4, 1)]
    assert len(calls) == 1
