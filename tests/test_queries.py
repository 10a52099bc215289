"""Test each named query against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteloom.plans.catalog import get_named_queries, get_query_sql
from tests.odd_data import write_data
from tests.support import assert_rows_equal, run_sql

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: get_query_sql(query)
    for name, query in QUERIES.items()
    if get_query_sql(query)
}


@pytest.fixture(scope="module")
def folders(small_data, odd_data, tmp_path_factory):
    return {
        "small": small_data,
        "odd": odd_data,
        "empty": write_data(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case. Queries run concurrently because one alone leaves most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, folders, name, data):
    expected = run_sql(SQL_STATEMENTS[name], folders[data])
    assert (
        data != "odd" or expected.num_rows > 0
    ), "the odd rows give the query nothing to find"
    assert_rows_equal(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == 0
