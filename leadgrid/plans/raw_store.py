"""Storage and incremental loading of raw place documents.

The table is merge-on-read: each load writes only its own batch, and readers merge the batches into the latest snapshot.
Compaction writes a new snapshot every ``COMPACT_AFTER_LOADS`` loads and before the table is published to the catalog.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.functions.times import moment
from leadgrid.operators.archive import (
    get_batch_entries,
    get_listed_keys,
    get_latest_entries,
    filter_rejected_entries,
)
from leadgrid.operators.merge import (
    STORE_SCHEMA,
    raw_to_store_rows,
    align_to_store_schema,
    merge_documents,
)
from leadgrid.plans.locations import Locations
from leadgrid.sources.catalog import Catalog
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize
from leadgrid.sources.versions import Version, list_versions, new_version, replace_table

COMPACT_AFTER_LOADS = 16

_SNAPSHOT_LABELS = _INITIAL, _COMPACTED, _REBUILT = "initial", "compacted", "rebuild"
_EMPTY_KEYS_DIGEST = f"K{0:016x}"


def make_load_label(run_at: datetime, file_keys: DataFrame | None = None) -> str:
    """Build a load label from the run timestamp and, if given, a digest of the ``file_key`` values to load."""
    label = f"{run_at:%Y%m%dT%H%M%S%f}"
    if file_keys is None:
        return label
    digest = (
        file_keys.select("file_key")
        .distinct()
        .agg(F.bit_xor(F.xxhash64("file_key")))
        .first()[0]
        or 0
    )
    return f"{label}K{digest % 2**64:016x}"


class RawStore:
    """Full documents keyed by place ID. Before the first load, it contains the ``initial`` raw rows, if any."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark, self.initial = spark, initial
        self.folder = locations.table("raw", "places")
        self.rejects_folder = locations.table("quarantine", "load_rejects")

    def read(self) -> DataFrame:
        """Return the current rows by merging subsequent batches into the latest snapshot."""
        if not (versions := self._live_versions()):
            return self._initial_rows()
        snapshot, *batches = (
            self.spark.read.schema(STORE_SCHEMA).parquet(version.path)
            for version in versions
        )
        document_batches = [batch.filter("action IS NOT NULL") for batch in batches]
        return (
            merge_documents(snapshot, document_batches)
            if document_batches
            else snapshot
        )

    def merged_loads(self) -> set[str]:
        """Return the labels of all committed loads, including any rebuild."""
        return {version.label for version in list_versions(self.spark, self.folder)} - {
            _INITIAL,
            _COMPACTED,
        }

    def start(self) -> None:
        """Write or overwrite the initial snapshot. Does nothing once a load has been committed."""
        if not self.merged_loads():
            replace_table(self._initial_rows(), self.folder, _INITIAL)

    def create(self) -> None:
        """Write the initial snapshot if the table has no versions yet."""
        if not self._live_versions():
            self.start()

    def load(
        self,
        files: DataFrame,
        run_at: datetime,
        label: str | None = None,
        dated: bool = False,
    ) -> None:
        """Upsert the documents in ``files`` and quarantine unreadable files.

        ``label`` identifies the load and by default is derived from the run timestamp and file keys. The new rows
        and the label are committed atomically, which makes the load idempotent: a rerun is a no-op, so documents
        without an ID are not inserted twice.
        """
        label = label or make_load_label(run_at, files)
        if label in self.merged_loads():
            return
        self.create()
        audit_columns = {
            "ingested_at": moment(run_at),
            "action": F.when(F.isnull("reason"), "inserted"),
        }
        batch = get_batch_entries(files, dated).withColumns(audit_columns)
        with new_version(self.spark, self.folder, label) as path:
            batch.write.parquet(path)
            # Unreadable files have no document, so skip reading raw_data when looking for rejects.
            entries = (
                self.spark.read.schema(batch.schema)
                .parquet(path)
                .withColumn("raw_data", F.lit(None))
            )
            rejects = filter_rejected_entries(entries)
            if not rejects.isEmpty():
                replace_table(rejects, self.rejects_folder, label)
        if len(self._live_versions()) > COMPACT_AFTER_LOADS:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot, unless the table is already a single snapshot."""
        if len(self._live_versions()) != 1:
            replace_table(self.read(), self.folder, _COMPACTED)

    def publish(self, catalog: Catalog) -> None:
        """Compact the store and register it in the catalog as ``raw.places``."""
        self.compact()
        catalog.publish_table("raw", "places", self.folder)

    def rebuild(self, files: DataFrame, dated: bool = False) -> DataFrame:
        """Overwrite the store with the latest archived document for each place and return the result."""
        entries = materialize(get_latest_entries(files, dated))
        replace_table(filter_rejected_entries(entries), self.rejects_folder, _REBUILT)
        documents = entries.dropna(subset="place_id").withColumnRenamed(
            "landed_at", "ingested_at"
        )
        return replace_table(
            align_to_store_schema(documents, "inserted"), self.folder, _REBUILT
        )

    def _initial_rows(self) -> DataFrame:
        return raw_to_store_rows(
            create_dataframe(self.spark, [], "raw_data string")
            if self.initial is None
            else self.initial
        )

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and all subsequent batches."""
        versions = list_versions(self.spark, self.folder)
        return versions[
            max(
                (
                    i
                    for i, version in enumerate(versions)
                    if version.label in _SNAPSHOT_LABELS
                ),
                default=0,
            ) :
        ]


def load_listed_files(
    store: RawStore,
    tasks: DataFrame,
    files: DataFrame | Callable[[], DataFrame],
    run_at: datetime,
) -> bool:
    """Load the files listed by the fetch tasks and return whether any were listed. If none were, nothing is written.

    The load label is derived from the listed keys, so a rerun is a no-op even if more of those files have since landed.
    ``files`` may be a callable that scans the archive; it is not called on a rerun.
    """
    listed_keys = get_listed_keys(tasks)
    label = make_load_label(run_at, listed_keys)
    if label.endswith(_EMPTY_KEYS_DIGEST) and listed_keys.isEmpty():
        return False
    if label not in store.merged_loads():
        archived_files = files() if callable(files) else files
        store.load(
            archived_files.join(listed_keys, "file_key", "left_semi"), run_at, label
        )
    return True
