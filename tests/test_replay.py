"""Test that a stream replay splits a large input file across tasks without losing rows."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.sources.scratch import shared_folder
from milepost.sources.tables import REPORT_SCHEMA, table_path
from milepost.streaming import audit, folds, limit_alerts, running_totals
from tests.support import (
    make_arrow_table,
    make_report,
    collect_sorted_rows,
    write_tables,
)

N_COPIES = 200_000
REPORTS = [
    make_report(3_600, lane=4),
    make_report(0, spd=90),
    make_report(5, lane=4, batch_no=1),
]


@pytest.fixture(scope="module")
def recording_dir(tmp_path_factory):
    """Create a dataset with about 48 MB of reports in a single Parquet file."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("recording"), posted_limits=[(0, 50, 0, 60)]
    )
    table = make_arrow_table(REPORT_SCHEMA, REPORTS).take([0, 1, 2] * N_COPIES)
    write_options = {
        "use_dictionary": False,
        "compression": "none",
        "row_group_size": 20_000,
    }
    pq.write_table(table, table_path(data_dir, "position_reports"), **write_options)
    return data_dir


@pytest.fixture
def replayed_in_shares(spark, recording_dir):
    """Return a function that collects a query's rows and checks the replay was split across tasks.

    The session's own settings would assign the whole file to a single task.
    """

    def run(query):
        session = spark.newSession()
        shared_dir = Path(shared_folder(spark))
        session.conf.set("spark.sql.files.minPartitionNum", "1")
        original_conf = session.conf.getAll
        existing_dirs = set(shared_dir.glob("stream-*"))
        rows = collect_sorted_rows(query(session, recording_dir))
        (stream_dir,) = set(shared_dir.glob("stream-*")) - existing_dirs
        rows_per_task = Counter()
        for path in stream_dir.glob("replay/inbox/*/part-*.parquet"):
            rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
        assert max(rows_per_task.values()) < rows_per_task.total() / 2
        assert session.conf.getAll == original_conf
        return rows

    return run


def test_late_reports(replayed_in_shares):
    assert (
        replayed_in_shares(audit.stream_late_reports)
        == [(1, 5, 1, 0, 0, 3_600)] * N_COPIES
    )


def test_limit_alerts(replayed_in_shares):
    assert replayed_in_shares(limit_alerts.stream_limit_alerts) == [
        (1, 0, 0, 50, 90, 60, 30)
    ]


def test_sliding_speeds(replayed_in_shares):
    speeds = replayed_in_shares(running_totals.stream_sliding_segment_speed)
    assert speeds == [
        (start, 0, 0, 50, N_COPIES, 90.0, 90) for start in (-600, -300, 0)
    ]


def test_window_closings(replayed_in_shares):
    assert replayed_in_shares(audit.stream_window_closings) == [
        (3_600, N_COPIES, None, True)
    ]


def test_distinct_exit_counts(replayed_in_shares):
    counts = replayed_in_shares(running_totals.stream_distinct_exit_counts)
    assert counts == [(0, 0, 5, 1), (3_600, 0, 3_600, 1)]


def test_queue_entries(replayed_in_shares):
    assert replayed_in_shares(folds.stream_queue_entries) == [
        (0, 1, 0, N_COPIES, 0, False)
    ]
