"""Helpers for inspecting executed Spark plans, including those of writes within a job."""

import re
import uuid
from contextlib import contextmanager

from leadgrid.session import temporary_settings


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each query run in the ``with`` block."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    plans, prior_executions = [], list_executions()
    last_prior_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_prior_id
    ):
        plans.append(execution.physicalPlanDescription())


def count_rows_read(spark, action):
    """Call ``action`` and return the number of rows its tasks read from storage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def count_parquet_scans(plans, path_pattern):
    """Count the Parquet scans in the final plans whose location matches the regex ``path_pattern``."""
    scan_count = 0
    for plan in plans:
        executed_scan_ids = set(
            re.findall(
                r"Scan parquet .*\((\d+)\)", plan.partition("== Initial Plan ==")[0]
            )
        )
        matching_scan_ids = re.findall(
            rf"^\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*{path_pattern}",
            plan,
            re.MULTILINE,
        )
        scan_count += len(executed_scan_ids.intersection(matching_scan_ids))
    return scan_count
