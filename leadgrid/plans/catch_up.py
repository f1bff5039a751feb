"""Run a backfill and the daily load against one warehouse, and report its status."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.operators.archive import place_files, with_document_count
from leadgrid.operators.planning import plan_progress
from leadgrid.plans.daily_load import DailyInputs, DailyLoad
from leadgrid.plans.daily_run import RunReport, run_day_with_quarantine
from leadgrid.plans.locations import Locations
from leadgrid.plans.marts import describe_layers, publish_marts, publish_staging
from leadgrid.plans.raw_store import RawStore, load_listed_files
from leadgrid.sources.archive_folder import ArchiveFolder
from leadgrid.sources.catalog import Catalog


def catch_up(
    inputs: DailyInputs,
    tasks: DataFrame,
    locations: Locations,
    catalog: Catalog,
    run_at: datetime,
) -> RunReport:
    """Backfill the files listed by fetch ``tasks``, run the daily job with quarantine, and publish all three layers."""
    store = RawStore(catalog.spark, locations, inputs.raw_places)
    archive = ArchiveFolder(catalog.spark, locations.archive)
    load_listed_files(store, tasks, lambda: archive.scan(inputs.landed_files), run_at)
    DailyLoad(inputs, locations, run_at).complete()
    # Publishing requires a snapshot. Compacting before the leads are built saves that step a separate merge.
    store.compact()
    report = run_day_with_quarantine(inputs, locations, run_at)
    publish_staging(store, catalog)
    publish_marts(locations, catalog)
    return report


def build_status_report(
    cells: DataFrame, files: DataFrame, catalog: Catalog, call_list: DataFrame
) -> DataFrame:
    """Return ``(item, amount)`` counts of archive files, pending fetches, published rows and exported leads."""
    archive_counts = with_document_count(place_files(files)).agg(
        F.count("*").alias("place_files"),
        F.count_if(F.isnull("documents")).alias("unreadable_files"),
    )
    return (
        archive_counts.unpivot([], archive_counts.columns, "item", "amount")
        .union(
            plan_progress(cells, files).unpivot(
                [], ["cells_to_fetch", "missing_files"], "item", "amount"
            )
        )
        .union(
            describe_layers(catalog).select(
                F.concat_ws(".", "layer", "relation_name"), "row_count"
            )
        )
        .union(call_list.agg(F.lit("export"), F.count("*")))
    )
