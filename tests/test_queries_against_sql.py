"""Check that each query with reference SQL returns the same schema and rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill import queries
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in queries.catalog().items()
    if queries.get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(spark, data, request):
    """Run the selected comparisons concurrently, since one small query cannot use all cores."""

    def compare_query(name):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data),
            queries.get_reference_sql(QUERIES_WITH_SQL[name]),
            data,
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        name: pool.submit(compare_query, name) for name in dict.fromkeys(selected_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
