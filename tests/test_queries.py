"""Compare each query with its reference SQL on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spotbook.plans.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recording_plans,
    run_sql,
    collect_sql_statements,
)

SQL_BY_QUERY = collect_sql_statements()


@pytest.fixture(scope="module")
def outcomes(request, spark, large_spark, sample, odd, empty):
    """Compute each test's plan and result concurrently, since planning dominates small queries."""
    inputs = {
        "sample": (spark, sample),
        "odd": (large_spark, odd),
        "empty": (spark, empty),
    }

    def run_query(query_name: str, dataset_name: str):
        result_df = QUERIES[query_name](*inputs[dataset_name])
        return get_physical_plan(result_df), result_df.toArrow()

    cases = {
        (test.callspec.params["name"], test.callspec.params["data"]): None
        for test in request.session.items
        if test.module is request.module
    }
    pool = ThreadPoolExecutor(6)
    with recording_plans(spark) as job_plans:
        yield {case: pool.submit(run_query, *case) for case in cases}, inputs, job_plans
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(outcomes, name, data):
    futures, inputs, _ = outcomes
    expected = run_sql(inputs[data][1], SQL_BY_QUERY[name])
    assert expected.num_rows or data == "empty"
    assert_same_rows(futures[name, data].result()[1], expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_BY_QUERY])
def test_empty_input_returns_no_rows(outcomes, name, data):
    assert outcomes[0][name, data].result()[1].num_rows == 0


@pytest.mark.parametrize("data", ["odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_joins_or_row_wise_python_udfs(outcomes, name, data):
    """Check the plans of the result and every DataFrame checkpointed or written by a job so far."""
    futures, _, job_plans = outcomes
    plans = [futures[name, data].result()[0]]
    while job_plans:
        plans.append(job_plans.pop())
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        ), plan
