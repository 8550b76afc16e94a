"""Tests that built-in queries match their equivalent SQL and handle edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.catalog import get_builtin_queries
from milepost.sql_text import equivalent_sql, has_equivalent_sql
from tests.support import assert_same_rows, run_sql

QUERIES = get_builtin_queries()
EXACT_QUERIES = [name for name, query in QUERIES.items() if has_equivalent_sql(query)]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_equivalent_sql(spark, awkward_dir, small_dir, empty_dir, name):
    query = QUERIES[name]
    data_dirs = (awkward_dir, small_dir, empty_dir)
    with ThreadPoolExecutor() as pool:
        results = pool.map(lambda data_dir: query(spark, data_dir).toArrow(), data_dirs)
    for data_dir, result in zip(data_dirs, results):
        expected = run_sql(data_dir, equivalent_sql(query))
        assert (
            expected.num_rows or data_dir != awkward_dir
        ), "the awkward tables must exercise it"
        assert_same_rows(result, expected)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_handles_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_result, empty_result = (
        QUERIES[name](spark, data_dir).toArrow()
        for data_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_result.schema.types == empty_result.schema.types
    assert empty_result.num_rows == 0
