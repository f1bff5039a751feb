"""Tests that jobs match their reference SQL, where defined, and that all jobs handle empty tables."""

from itertools import takewhile

import pytest

from leadgrid.queries.listing import all_jobs
from leadgrid.queries.sql import has_sql
from tests.comparison import assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in all_jobs() if has_sql(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def list_sql_executions(spark):
    """Yield the session's SQL executions, most recent first, including write-only queries."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while executions.hasNext():
        yield executions.next()


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_and_avoids_unscalable_operators(
    spark, data_dir, name
):
    previous_execution_id = next(
        (execution.executionId() for execution in list_sql_executions(spark)), -1
    )
    assert_same_rows(
        all_jobs()[name](spark, data_dir).toArrow(), run_reference_sql(name, data_dir)
    )
    job_executions = takewhile(
        lambda execution: execution.executionId() > previous_execution_id,
        list_sql_executions(spark),
    )
    plans = [execution.physicalPlanDescription() for execution in job_executions]
    assert plans and not [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ]


@pytest.mark.parametrize("name", all_jobs())
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = all_jobs()[name](spark, empty_dir).toArrow()
    if has_sql(name):
        assert_same_rows(result, run_reference_sql(name, empty_dir))
    else:
        assert result.num_rows == {"daily_run": 9, "warehouse_catch_up": 10}.get(
            name, 0
        )
