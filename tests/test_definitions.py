"""Compare each query with its reference SQL on ordinary, messy and empty tables, for each execution strategy."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from legwork.plans import get_query_catalog
from legwork.plans.definitions import list_sql_queries
from tests.support import (
    LOW_LIMIT_SETTINGS,
    assert_same_rows,
    run_reference_query,
    make_session,
)

QUERIES = get_query_catalog()

# Maps each case to its dataset fixture name and Spark session settings.
CASES = {
    "ordinary": ("medium_dir", {}),
    "messy": ("messy_dir", {}),
    "strained": ("messy_dir", LOW_LIMIT_SETTINGS),
    "empty": ("empty_dir", {}),
}


def compare_with_definition(spark, data_dir: str, query: str) -> int:
    expected = run_reference_query(query, data_dir)
    assert_same_rows(QUERIES[query](spark, data_dir), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since single-threaded query planning dominates on small tables."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for params in selected_params:
        fixture_name, settings = CASES[params["case"]]
        futures[params["query"], params["case"]] = pool.submit(
            compare_with_definition,
            make_session(spark, settings),
            request.getfixturevalue(fixture_name),
            params["query"],
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("query", list_sql_queries())
def test_query_matches_reference_sql(comparisons, query, case):
    row_count = comparisons[query, case].result()
    assert row_count > 0 or case == "empty"


@pytest.mark.parametrize("query", sorted(QUERIES.keys() - list_sql_queries()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, query
):
    assert QUERIES[query](spark, empty_dir).collect() == []
