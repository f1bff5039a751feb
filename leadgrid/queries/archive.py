"""Jobs that read, audit and rebuild from the archive of landed files.

The archive consists of the ``landed_files`` table plus the JSON files in ``archive_dir``, if provided.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.functions.times import moment
from leadgrid.operators import archive
from leadgrid.operators.documents import with_raw_fields
from leadgrid.plans.compaction import compact_archive
from leadgrid.plans.raw_store import RawStore
from leadgrid.plans.sightings import SightingHistory
from leadgrid.queries.defaults import (
    EARLIER_RUN_AT,
    RUN_AT,
    read_archived_files,
    resolve_output_locations,
    read_staged_places,
)
from leadgrid.sources.inputs import read_input
from leadgrid.sources.scratch import materialize
from leadgrid.sources.versions import replace_table


def _read_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    return read_archived_files(spark, data_dir, archive_dir, to_parse=True).drop(
        "size_bytes"
    )


def scan_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Parse each archived document into a typed row and quarantine unreadable files."""
    entries = materialize(
        archive.parse_typed_entries(_read_archive(spark, data_dir, archive_dir))
    )
    quarantine_path = resolve_output_locations(spark, output_dir).table(
        "quarantine", "unreadable_files"
    )
    replace_table(
        entries.filter("NOT readable").select("file_key", "landed_at"), quarantine_path
    )
    return entries.filter("is_document").select(*archive.SCANNED_COLUMNS)


def landed_key_inventory(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Classify each archived object as a planned file, an unplanned file or an unrecognised object."""
    cells = read_input(spark, data_dir, "search_cells")
    return archive.build_key_inventory(
        read_archived_files(spark, data_dir, archive_dir), cells
    )


def load_file_report(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Report whether each file listed by a fetch task can be loaded, along with its document count."""
    tasks = read_input(spark, data_dir, "fetch_tasks")
    return archive.build_load_file_report(
        tasks, read_archived_files(spark, data_dir, archive_dir)
    )


def sightings_from_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    run_at: datetime = RUN_AT,
    earlier_run_at: datetime = EARLIER_RUN_AT,
) -> DataFrame:
    """Build the sighting history from the archive as of ``earlier_run_at``, append the remaining files and return it.

    The second load runs twice to simulate a restart; no file is loaded more than once.
    """
    files = _read_archive(spark, data_dir, archive_dir)
    history = SightingHistory(spark, resolve_output_locations(spark, output_dir))
    history.append(
        files.filter(F.col("landed_at") <= moment(earlier_run_at)), earlier_run_at
    )
    for _ in range(2):
        history.append(files, run_at)
    return history.read()


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Rebuild and return the raw store using only the archive, including any refreshed copies in ``archive_dir``."""
    store = RawStore(spark, resolve_output_locations(spark, output_dir))
    rebuilt_df = store.rebuild(
        _read_archive(spark, data_dir, archive_dir), dated=archive_dir is not None
    )
    fields = ["name", "address", "phone", "rating", "review_count", "business_status"]
    return with_raw_fields(rebuilt_df, *fields).select(
        "place_id", "file_key", "doc_index", "ingested_at", *fields
    )


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Compact the archive into a table organised by map block, write a manifest and return per-block counts."""
    return compact_archive(
        _read_archive(spark, data_dir, archive_dir),
        resolve_output_locations(spark, output_dir),
    ).summary()


def archive_store_reconciliation(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Reconcile the archive with the store, classifying places as archive-only, store-only, matching or mismatched."""
    staged_df = read_staged_places(
        spark,
        data_dir,
        "place_id",
        "load_seq",
        "ingested_at",
        *archive.RECONCILED_FIELDS
    )
    return archive.reconcile(_read_archive(spark, data_dir, archive_dir), staged_df)


def payload_schema_drift(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Report the fields and JSON types observed in the service's payloads, and when each was first seen."""
    return archive.detect_schema_drift(_read_archive(spark, data_dir, archive_dir))
