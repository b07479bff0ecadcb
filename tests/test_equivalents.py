"""Check that every query with an SQL equivalent exactly matches the result of that SQL in DuckDB.

Each query runs on the sample tables, and on the edge-case tables with nearly every frequent key treated as hot.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bidlake.catalog import all_queries
from bidlake.equivalents import equivalent_sql
from bidlake.operators.skew import HOT_KEY_ROWS_CONF
from tests.support import LOW_HOT_KEY_THRESHOLD, assert_equals_sql

QUERIES = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir):
    return {"sample": data_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Queries run concurrently because each uses few cores."""

    def run_query(tables, name):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(HOT_KEY_ROWS_CONF, LOW_HOT_KEY_THRESHOLD)
        return QUERIES[name](session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(results, folders, tables, name):
    assert_equals_sql(results[tables, name].result(), QUERIES[name], folders[tables])
