"""Data quality reports. Use ``leadgrid.quality.checks.gate`` to determine whether a suite passed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.operators import staging
from leadgrid.operators.leads import build_leads
from leadgrid.quality import freshness, suites
from leadgrid.quality.checks import checked_columns, run_checks
from leadgrid.quality.rules import run_rules
from leadgrid.queries.defaults import (
    RUN_AT,
    read_current_leads,
    resolve_output_locations,
    read_staged_places,
)
from leadgrid.sources.inputs import read_for_parsing, read_input
from leadgrid.sources.scratch import materialize
from leadgrid.sources.versions import replace_table

OUTLOOK_DAYS = 3


def raw_checks(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Check that the raw store is non-empty, is fresh and has no null load timestamps."""
    return run_checks(
        read_input(spark, data_dir, "raw_places"), suites.raw_store_checks(run_at)
    )


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that staged places have unique IDs and a valid area."""
    staged = read_staged_places(
        spark, data_dir, *checked_columns(suites.STAGING_CHECKS)
    )
    return run_checks(staged, suites.STAGING_CHECKS)


def leads_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the leads for use in the dashboard and the export."""
    leads = read_current_leads(spark, data_dir, *checked_columns(suites.LEADS_CHECKS))
    return run_checks(leads, suites.LEADS_CHECKS)


def source_freshness(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report the raw source's freshness status at ``run_at`` and on the next two days, assuming no further loads."""
    check_times = [run_at + timedelta(days=days) for days in range(OUTLOOK_DAYS)]
    return freshness.source_freshness(
        read_input(spark, data_dir, "raw_places"), check_times
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that fail to cast and become null in staging."""
    return staging.find_cast_failures(read_for_parsing(spark, data_dir, "raw_places"))


def failed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw records that fail checks, and return one row per record and failure reason."""
    folder = resolve_output_locations(spark, output_dir).table("quarantine", "raw_rows")
    quarantined = replace_table(
        suites.failing_raw_rows(read_for_parsing(spark, data_dir, "raw_places")), folder
    )
    return quarantined.select(
        "load_seq", F.explode("reasons").alias("reason"), "place_id"
    )


def rule_driven_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user-defined rule; ``leadgrid.quality.rules.evaluate_rules_gate`` gives the overall result."""
    staged = materialize(read_staged_places(spark, data_dir))
    return run_rules(
        read_input(spark, data_dir, "check_rules"),
        {"stg_places": staged, "leads": build_leads(staged)},
    )
