"""Jobs that build the staging layer, leads mart, summary tables and call lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.operators import call_lists, summaries, thresholds
from leadgrid.queries.defaults import (
    RUN_AT,
    read_current_leads,
    resolve_output_locations,
    read_staged_places,
)
from leadgrid.sources.call_list_csv import export_call_list, read_call_list
from leadgrid.sources.versions import replace_table

_SUMMARY_COLUMNS = ("area", "business_type", "phone_clean", "rating")
_CALL_LIST_COLUMNS = (
    "place_id",
    "name",
    "city",
    "phone_clean",
    "rating",
    "review_count",
    "has_phone",
    "priority_tier",
)


def _write_mart(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return replace_table(
        df, resolve_output_locations(df.sparkSession, output_dir).table("prod", name)
    )


def stg_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw documents into typed columns, including address components and a normalised phone number."""
    return read_staged_places(spark, data_dir)


def leads_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the leads mart, with one scored row per place that is still in business."""
    return _write_mart(read_current_leads(spark, data_dir), "leads", output_dir)


def leads_by_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary by area and business type, and return it in descending order of lead count."""
    leads = read_current_leads(spark, data_dir, *_SUMMARY_COLUMNS, "review_count")
    area_summary = _write_mart(
        summaries.leads_by_area(leads), "leads_by_area", output_dir
    )
    return area_summary.orderBy(F.desc("total_leads"))


def coverage_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a single row of coverage metrics for the leads table."""
    leads = read_current_leads(
        spark, data_dir, *_SUMMARY_COLUMNS, "review_count", "ingested_at"
    )
    return _write_mart(summaries.coverage_stats(leads), "coverage_stats", output_dir)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads by every combination of area, business type and priority tier."""
    return summaries.dashboard_cube(
        read_current_leads(
            spark, data_dir, *_SUMMARY_COLUMNS, "has_phone", "priority_tier"
        )
    )


def leads_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads by their actual state and postcode."""
    return summaries.leads_by_state(
        read_current_leads(
            spark, data_dir, "address", "pincode", "has_phone", "priority_tier"
        )
    )


def generic_area_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street words that are misparsed as areas and should be added to the fallback list."""
    return summaries.generic_area_candidates(
        read_current_leads(spark, data_dir, "address", "area", "city")
    )


def tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of rating and review count, overall and per business type."""
    return thresholds.compute_tier_thresholds(
        read_current_leads(spark, data_dir, "business_type", *thresholds.METRICS)
    )


def percentile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each lead using percentile thresholds computed from the current leads."""
    return thresholds.percentile_tiers(
        read_current_leads(
            spark, data_dir, "place_id", "priority_tier", *thresholds.METRICS
        )
    )


def call_list_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Export the ranked call list for the run date as CSV, then read it back."""
    leads = read_current_leads(
        spark,
        data_dir,
        *_CALL_LIST_COLUMNS,
        "area",
        "business_type",
        "website",
        "google_maps_url"
    )
    folder = resolve_output_locations(spark, output_dir).exports
    export_call_list(call_lists.filter_callable_leads(leads), folder, run_at.date())
    return read_call_list(spark, folder, run_at.date())


def top_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-ranked callable leads."""
    return call_lists.top_call_list(
        read_current_leads(
            spark, data_dir, *_CALL_LIST_COLUMNS, "area", "business_type"
        )
    )


def top_leads_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-ranked callable leads in each area."""
    return call_lists.top_leads_per_area(
        read_current_leads(spark, data_dir, *_CALL_LIST_COLUMNS, "area")
    )


def call_list_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the call list by phone number, aggregating the outlets that share each number."""
    return call_lists.call_list_by_phone(
        read_current_leads(spark, data_dir, *_CALL_LIST_COLUMNS)
    )
