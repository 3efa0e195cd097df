"""Tests that each query with reference SQL matches the result of that SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql
from tidemark.queries import all_queries

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs.

    The sample dataset uses the default code paths; the "odd" dataset uses the large-data paths.
    """
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(name, value)
    setups = {"sample": (spark, sample_dir), "odd": (large_data_session, odd_dir)}

    def compare(fleet, name):
        session, data_dir = setups[fleet]
        assert_matches_sql(
            QUERIES[name](session, data_dir), data_dir, SQL_BY_QUERY[name]
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
@pytest.mark.parametrize("fleet", ["sample", "odd"])
def test_query_matches_reference_sql(request, comparisons, fleet, name):
    comparisons[request.node.name].result()
