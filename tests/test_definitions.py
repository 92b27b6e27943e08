"""Compare each job that has a SQL definition against that SQL, using generated tables with added edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coursemart.jobs import JOBS
from tests.support import (
    DEFINITIONS,
    NO_BROADCASTS,
    assert_same_table,
    executed_plans,
    run_sql,
    settings,
)

_FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "BroadcastExchange",
)


def check_against_sql(spark, source_dir, name):
    assert_same_table(
        JOBS[name](spark, source_dir).toArrow(),
        run_sql(DEFINITIONS.statement(name), source_dir),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, source_dir):
    """Return a completed comparison future for each selected job, along with all executed plans.

    Broadcast joins are disabled to get the join strategies used for large tables. Jobs run concurrently
    because query planning dominates their runtime on small tables.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_definition"
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with settings(spark, NO_BROADCASTS), executed_plans(
        spark
    ) as plans, ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(check_against_sql, spark, source_dir, name)
            for name in job_names
        }, plans


@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_job_matches_its_definition(comparisons, name):
    comparisons[0][name].result()


def test_plans_have_no_cross_joins_python_udfs_or_forced_broadcasts(comparisons):
    assert not [
        node
        for plan in comparisons[1]
        for node in _FORBIDDEN_PLAN_NODES
        if node in plan
    ]
