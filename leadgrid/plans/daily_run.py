"""End-to-end daily pipeline, from search planning to the call list export."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.functions.scoring import STANDARD_RULES, LeadRules
from leadgrid.operators.call_lists import filter_callable_leads
from leadgrid.operators.leads import build_leads
from leadgrid.operators.staging import stage_places
from leadgrid.plans.daily_load import DailyInputs, DailyLoad
from leadgrid.plans.locations import Locations
from leadgrid.plans.marts import write_leads, write_summaries
from leadgrid.plans.raw_store import make_load_label
from leadgrid.plans.refresh_load import RefreshLoad
from leadgrid.quality.checks import Check, QualityGateResult, gate, run_checks
from leadgrid.quality.suites import (
    LEADS_CHECKS,
    STAGING_CHECKS,
    detect_row_defects,
    raw_store_checks,
)
from leadgrid.session import run_concurrently, temporary_settings
from leadgrid.sources.call_list_csv import export_call_list
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize
from leadgrid.sources.versions import replace_table

STAGES = (
    "plan",
    "land",
    "load",
    "check_raw",
    "staging",
    "check_staging",
    "marts",
    "check_leads",
    "export",
)

# Excludes malformed phone numbers (tolerated in a few leads) and missing ingestion timestamps (irrelevant to sales).
QUARANTINE_DEFECTS = (
    "missing_place_id",
    "missing_name",
    "missing_area",
    "missing_city",
    "generic_area",
    "short_area",
    "invalid_status",
    "rating_range",
)

# A task falls back to sorting by partition once this many files are open, so writing two partitions avoids the sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass
class RunReport:
    """Results of a pipeline run: each executed stage's persisted output, quality gate results and the export path."""

    outputs: dict[str, DataFrame] = field(default_factory=dict)
    verdicts: dict[str, QualityGateResult] = field(default_factory=dict)
    export_path: str | None = None

    @property
    def passed(self) -> bool:
        """Whether every evaluated quality gate passed."""
        return all(gate_result.passed for gate_result in self.verdicts.values())

    def raise_if_failed(self) -> None:
        """Raise ``QualityGateError`` for the gate that stopped the run, if any."""
        for gate_result in self.verdicts.values():
            gate_result.raise_if_failed()

    def passes(self, stage: str, df: DataFrame, checks: Sequence[Check]) -> bool:
        """Run a quality gate's checks, record the result and return whether it passed."""
        self.verdicts[stage] = gate(stage, run_checks(df, checks))
        return self.verdicts[stage].passed

    def stages(self, spark: SparkSession) -> DataFrame:
        """Return one status row per stage. For quality gates, ``row_count`` is the number of failed checks."""
        rows = [
            (stage_no, stage, *self._outcome(stage))
            for stage_no, stage in enumerate(STAGES, start=1)
        ]
        schema = "stage_no int, stage string, status string, row_count bigint, failed_checks string"
        return create_dataframe(spark, rows, schema)

    def check_results(self, spark: SparkSession) -> DataFrame:
        """Return one row per check for each evaluated quality gate."""
        rows = [
            (stage, *result)
            for stage, gate_result in self.verdicts.items()
            for result in gate_result.results
        ]
        return create_dataframe(
            spark,
            rows,
            "stage string, check_name string, measured double, passed boolean",
        )

    def _outcome(self, stage: str) -> tuple[str, int | None, str | None]:
        if stage in self.verdicts:
            failed_checks = self.verdicts[stage].failed_checks
            return (
                "failed" if failed_checks else "ok",
                len(failed_checks),
                ",".join(failed_checks) or None,
            )
        if stage in self.outputs:
            return "ok", self.outputs[stage].count(), None
        return "skipped", None, None


def run_day(
    inputs: DailyInputs,
    locations: Locations,
    run_at: datetime,
    rules: LeadRules = STANDARD_RULES,
    max_age: timedelta | None = None,
) -> RunReport:
    """Run all stages, stopping at the first failed quality gate. Earlier writes are not rolled back.

    If ``max_age`` is set, older files are refetched; see :class:`RefreshLoad`.
    """
    report = RunReport()
    raw_df = _run_load_stages(inputs, locations, run_at, max_age, report)
    if report.passes("check_raw", raw_df, raw_store_checks(run_at)):
        staged_df = report.outputs["staging"] = materialize(stage_places(raw_df))
        if report.passes("check_staging", staged_df, STAGING_CHECKS):
            _publish(
                write_leads(build_leads(staged_df, rules), locations),
                locations,
                run_at,
                report,
            )
    _write_check_results(raw_df.sparkSession, locations, run_at, report)
    return report


def run_day_with_quarantine(
    inputs: DailyInputs,
    locations: Locations,
    run_at: datetime,
    rules: LeadRules = STANDARD_RULES,
    max_age: timedelta | None = None,
) -> RunReport:
    """Run the pipeline, quarantining invalid leads with their reasons. Only valid leads go through a quality gate."""
    report = RunReport()
    raw_df = _run_load_stages(inputs, locations, run_at, max_age, report)
    valid_df, invalid_df = _split_by_defects(build_leads(stage_places(raw_df), rules))
    leads, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: write_leads(valid_df, locations),
        lambda: replace_table(invalid_df, locations.table("quarantine", "leads")),
    )
    _publish(leads, locations, run_at, report)
    _write_check_results(raw_df.sparkSession, locations, run_at, report)
    return report


def _run_load_stages(
    inputs: DailyInputs,
    locations: Locations,
    run_at: datetime,
    max_age: timedelta | None,
    report: RunReport,
) -> DataFrame:
    load = (
        DailyLoad(inputs, locations, run_at)
        if max_age is None
        else RefreshLoad(inputs, locations, run_at, max_age)
    )
    raw_df = load.run()
    report.outputs.update(plan=load.open_cells(), land=load.new_files(), load=raw_df)
    return raw_df


def _split_by_defects(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid leads, and the invalid leads with their ``reasons``.

    Both are written to separate partitions in a single pass, so each result scans only its own partition.
    """
    verdict_col = F.when(F.size("reasons") == 0, "sound").otherwise("defective")
    flagged_df = leads.withColumn(
        "reasons", detect_row_defects(QUARANTINE_DEFECTS)
    ).withColumn("verdict", verdict_col)
    with temporary_settings(leads.sparkSession, _CONCURRENT_WRITER_CONF):
        partitioned_df = materialize(flagged_df, partition_by=["verdict"])
    is_valid = F.col("verdict") == "sound"
    return partitioned_df.filter(is_valid).drop(
        "verdict", "reasons"
    ), partitioned_df.filter(~is_valid).drop("verdict")


def _write_check_results(
    spark: SparkSession, locations: Locations, run_at: datetime, report: RunReport
) -> None:
    replace_table(
        report.check_results(spark),
        locations.table("quality", "check_results"),
        make_load_label(run_at),
    )


def _publish(
    leads: DataFrame, locations: Locations, run_at: datetime, report: RunReport
) -> None:
    """Summarise and validate the persisted ``leads``, then export the call list if both steps succeed."""
    report.outputs["marts"] = leads
    _, passed = run_concurrently(
        leads.sparkSession,
        lambda: write_summaries(leads, locations),
        lambda: report.passes("check_leads", leads, LEADS_CHECKS),
    )
    if passed:
        callable_leads = report.outputs["export"] = filter_callable_leads(leads)
        report.export_path = export_call_list(
            callable_leads, locations.exports, run_at.date()
        )
