"""Check that every query with a reference SQL statement returns the same rows as that SQL.

Each query runs on the sample, edge-case and empty tables, then on the edge-case tables again with
settings that treat them as too large to broadcast or process in a single task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyglass.catalog import QUERIES
from tallyglass.plans.sql_statements import has_sql, load_sql
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    load_result_types,
    run_sql,
    settings,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
CASES = {
    "on_sample": ("sample_dir", {}),
    "on_awkward": ("awkward_dir", {}),
    "on_nothing": ("empty_dir", {}),
    "as_if_large": ("awkward_dir", LARGE_TABLE_CONF),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Return the data directory and a future for each query selected in this test session."""
    dir_fixture, conf_overrides = CASES[request.param]
    data_dir = request.getfixturevalue(dir_fixture)

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, result_df.collect()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    # Queries on small tables spend most of their time waiting, so run them concurrently.
    with settings(spark, conf_overrides), ThreadPoolExecutor(8) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(case, name):
    data_dir, futures = case
    dtypes, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(data_dir, load_sql(name))
    assert [column for column, _ in dtypes] == expected_columns
    assert [dtype for _, dtype in dtypes] == load_result_types()[name]
    assert_rows_equal(rows, expected_rows)
