"""Jobs that analyse places, searches and loads using the sightings history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadgrid.history import latest, loads, searches, timelines, trends
from leadgrid.history.search_cover import search_cover
from leadgrid.plans.export_backfill import backfill_exports
from leadgrid.queries.defaults import (
    LAST_LIST_DATE,
    MONTH_ENDS,
    resolve_output_locations,
)
from leadgrid.sources.call_list_csv import read_call_lists
from leadgrid.sources.inputs import read_input
from leadgrid.sources.versions import replace_table


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sightings")


def latest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each place, with its first-seen time and sighting count."""
    return latest.latest_sightings(_read_sightings(spark, data_dir))


def leads_as_of(
    spark: SparkSession, data_dir: str, day: date = LAST_LIST_DATE
) -> DataFrame:
    """Return a point-in-time snapshot of the leads as of the end of ``day``."""
    output_columns = [
        "name",
        "area",
        "city",
        "business_type",
        "phone_clean",
        "rating",
        "review_count",
        "has_phone",
        "priority_tier",
    ]
    return latest.leads_as_of(_read_sightings(spark, data_dir), day).select(
        "place_id", "sighting_id", *output_columns
    )


def call_list_changes(
    spark: SparkSession, data_dir: str, since: date = LAST_LIST_DATE
) -> DataFrame:
    """Return leads that were added, removed or rescored, or changed phone number, since an earlier call list."""
    return latest.call_list_changes(_read_sightings(spark, data_dir), since)


def dated_export_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (
        *MONTH_ENDS,
        LAST_LIST_DATE,
    ),
) -> DataFrame:
    """Backfill the call list export for each run date in order, then read back all exports.

    A repeated date overwrites its previous export.
    """
    folder = resolve_output_locations(spark, output_dir).exports
    backfill_exports(_read_sightings(spark, data_dir), folder, run_dates)
    return read_call_lists(spark, folder)


def place_business_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all business types under which each place was found."""
    return latest.place_business_types(_read_sightings(spark, data_dir))


def place_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each place's name, address, phone and status."""
    folder = resolve_output_locations(spark, output_dir).table(
        "history", "place_versions"
    )
    return replace_table(
        timelines.place_history(_read_sightings(spark, data_dir)), folder
    )


def daily_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage metrics for the leads table."""
    return trends.daily_coverage_trend(_read_sightings(spark, data_dir))


def approx_tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scoring percentiles for each week to track drift."""
    return trends.weekly_thresholds(_read_sightings(spark, data_dir))


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate rolling 28-day distinct counts of places, cells and areas."""
    folder = resolve_output_locations(spark, output_dir).table(
        "history", "daily_sketches"
    )
    return trends.rolling_distinct_counts(
        replace_table(trends.daily_sketches(_read_sightings(spark, data_dir)), folder)
    )


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped, updated, inserted and retained by each daily load."""
    return loads.merge_outcome_counts(_read_sightings(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in daily load volume per business type, relative to the previous two weeks."""
    return loads.load_volume_anomalies(_read_sightings(spark, data_dir))


def frequent_sighting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent place IDs, phone numbers and names (heavy hitters) across loads."""
    return loads.frequent_values(
        _read_sightings(spark, data_dir), ["place_id", "phone", "name"]
    )


def cell_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places shared by the search results of neighbouring cells."""
    return searches.cell_overlap(_read_sightings(spark, data_dir))


def cell_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each planned cell's search yield to identify empty and redundant cells."""
    return searches.cell_yield(
        read_input(spark, data_dir, "search_cells"), _read_sightings(spark, data_dir)
    )


def vanished_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that no longer appear in search results, which the merge would retain indefinitely."""
    return searches.vanished_places(_read_sightings(spark, data_dir))


def refresh_search_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of searches that returns every known place (set cover)."""
    return search_cover(_read_sightings(spark, data_dir))
