"""Tests that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotwise.queries.catalog import all_queries, has_sql
from tests.support import assert_matches_sql, get_data_folder

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if has_sql(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_folder):
    """Yield a future for each selected comparison, keyed by test name.

    Comparisons run concurrently because a single one leaves most cores idle.
    """

    def compare(name, tables):
        folder = awkward_folder if tables == "awkward" else get_data_folder(tables)
        assert_matches_sql(QUERIES_WITH_SQL[name](spark, folder), name, folder)

    pool = ThreadPoolExecutor(max_workers=5)
    selected_tests = [
        test for test in request.session.items if test.path == request.path
    ]
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sf0.001"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
