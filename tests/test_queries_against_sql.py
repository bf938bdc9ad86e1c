"""Tests that compare each query with its reference SQL, where one exists, on tables that include edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditgrove.plans.catalogue import discover_queries
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir):
    """Yield a (rows, plan) future per selected query. Queries run concurrently, as each leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES_WITH_SQL[name](spark.newSession(), odd_dir)
        return collect_dicts(result_df), get_physical_plan(result_df)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, odd_dir, name):
    rows, plan = runs[name].result()
    expected = run_sql(odd_dir, get_reference_sql(QUERIES_WITH_SQL[name]))

    assert expected
    assert_same_rows(rows, expected)
    for slow_operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow_operator not in plan
