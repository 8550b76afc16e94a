"""Test that windowed streams partition large batches by size, regardless of session settings."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.plans.folds import queue_plan
from milepost.streaming import standard
from milepost.streaming.feeds import report_stream
from tests.support import make_report, collect_sorted_rows

N_VEHICLES = 3_000
SPEEDS = [10, 30, 50] * 50
N_REPORTS = N_VEHICLES * len(SPEEDS)


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    """Write about 36 MB of distinct reports, all in the first hour, to a single Parquet file."""
    vid, step = np.divmod(np.arange(N_REPORTS), len(SPEEDS))
    columns = make_report(20 * step, vid=vid, spd=np.array(SPEEDS)[step])
    table = pa.table(
        {name: np.full(N_REPORTS, values) for name, values in columns.items()}
    )
    input_dir = tmp_path_factory.mktemp("inbox")
    write_options = {
        "use_dictionary": False,
        "compression": "none",
        "row_group_size": 10_000,
    }
    pq.write_table(table, input_dir / "reports.parquet", **write_options)
    return str(input_dir)


@pytest.fixture
def session(spark):
    """Return a session whose settings would put all rows in one partition at every stage."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.mark.parametrize(
    ("split", "largest_share"), [(None, 0.5), ("1GB", 0.5), ("4m", 0.2)]
)
def test_batch_is_aggregated_in_multiple_partitions(
    session, inbox, tmp_path, split, largest_share
):
    if split:
        session.conf.set("spark.sql.files.maxPartitionBytes", split)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_conf = session.conf.getAll
    stream = report_stream(session, inbox)
    standard.StandardStream(stream, str(tmp_path), [(queue_plan(), None)]).catch_up()
    partition_sizes = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("arrivals/*/*.parquet")
    ]
    assert sum(partition_sizes) == N_REPORTS
    assert max(partition_sizes) < largest_share * N_REPORTS
    assert session.conf.getAll == original_conf


def test_closed_window_is_merged_and_folded_in_multiple_partitions(
    session, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(standard, "_MOST_TALLIES", 25_000, raising=False)
    plan, partition_sizes = queue_plan(), []

    def derive(partial_aggregates):
        partition_sizes.extend(
            n
            for _, n in partial_aggregates.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return plan.derive(partial_aggregates)

    outputs = [(replace(plan, derive=derive), None)]
    job = standard.StandardStream(
        report_stream(session, inbox), str(tmp_path), outputs
    ).finish()
    assert collect_sorted_rows(job.result()) == [
        (0, vid, 0, 150, 50, False) for vid in range(N_VEHICLES)
    ]
    assert sum(partition_sizes) == N_REPORTS
    assert max(partition_sizes) < 30_000
