"""Tests comparing each query with its reference SQL on captured, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.sql_cases import REFERENCE_SQL

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data, awkward_data, empty_data):
    """Run the selected comparisons concurrently, since each uses only one core on tables this small."""
    data_dirs = {"captured": data, "awkward": awkward_data, "empty": empty_data}

    def compare(query, tables):
        assert_matches_sql(
            query(spark, data_dirs[tables]), REFERENCE_SQL[query], data_dirs[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@parametrize_queries
@pytest.mark.parametrize("tables", ["captured", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@parametrize_queries
def test_reference_sql_returns_rows_on_edge_case_data(awkward_data, query):
    assert fetch_sql_rows(REFERENCE_SQL[query], awkward_data)
