"""Backfill call list exports for past run dates from the sighting history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.history.latest import leads_as_of_dates
from leadgrid.operators.call_lists import filter_callable_leads
from leadgrid.sources.call_list_csv import CSV_COLUMNS, export_call_list
from leadgrid.sources.scratch import materialize


def backfill_exports(
    sightings: DataFrame, export_dir: str, run_dates: Sequence[date]
) -> None:
    """Export the call list for each run date, overwriting only that date's export. The history is scanned once."""
    callable_leads = filter_callable_leads(
        leads_as_of_dates(sightings, run_dates)
    ).select("place_id", *CSV_COLUMNS, "as_of")
    callable_leads = materialize(callable_leads, partition_by=["as_of"])
    for run_date in run_dates:
        export_call_list(
            callable_leads.filter(F.col("as_of") == run_date), export_dir, run_date
        )
