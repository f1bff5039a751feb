"""Daily load: plan the pending cells, land their files, and merge them into the raw store.

Landing a file removes it from the next plan, so a job that replanned after a crash would never load the files it
had already landed. Each step therefore journals its result before applying it, and a restart resumes from the journal.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.operators.planning import expected_files, missing_files, processed_cells
from leadgrid.operators.responses import files_from_responses
from leadgrid.operators.skew import join_lookup
from leadgrid.plans.locations import Locations
from leadgrid.plans.raw_store import RawStore, make_load_label
from leadgrid.session import run_concurrently
from leadgrid.sources.archive_folder import ArchiveFolder
from leadgrid.sources.inputs import SCHEMAS
from leadgrid.sources.scratch import materialize
from leadgrid.sources.versions import list_versions, new_version, replace_table

_PLAN_SCHEMA = (
    "cell_id string, business_type string, file_key string, lat double, lng double"
)


@dataclass(frozen=True)
class DailyInputs:
    """Inputs to a daily run.

    ``fetch`` maps pending cells to live or recorded ``api_responses`` rows. ``landed_files`` and ``raw_places`` are
    the initial archive and raw store, before the first run; later runs add to them under their ``Locations``.
    """

    search_cells: DataFrame
    fetch: Callable[[DataFrame], DataFrame]
    landed_files: DataFrame
    raw_places: DataFrame


def make_replay_fetcher(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a ``fetch`` function that replays recorded ``responses``."""
    return lambda _pending_cells: responses


class DailyLoad:
    """The steps of one load. Each step is idempotent, whether retried on this instance or a new one."""

    # Namespaces the journal and labels for other load types.
    kind: ClassVar[str] = ""

    def __init__(
        self, inputs: DailyInputs, locations: Locations, run_at: datetime
    ) -> None:
        self.spark = inputs.search_cells.sparkSession
        self.inputs, self.run_at, self.label = (
            inputs,
            run_at,
            make_load_label(run_at) + self.kind,
        )
        self.archive = ArchiveFolder(self.spark, locations.archive)
        self.store = RawStore(self.spark, locations, inputs.raw_places)
        self._plans, self._answers, self._finished = (
            locations.table(f"{self.kind}journal", name)
            for name in ("plans", "answers", "finished")
        )
        self._answers_of_any_kind = locations.table("*journal", "answers")

    def run(self) -> DataFrame:
        """Run all pending steps and return the contents of the raw store."""
        self.complete()
        return self.store.read()

    def complete(self) -> None:
        """Run all pending steps."""
        if not self._is_loaded():
            run_concurrently(self.spark, self.land, self.store.create)
            self.merge()
        self.finish()

    def plan(self) -> DataFrame:
        """Return the files that were missing when this load was first planned."""
        return self._recorded(self._plans, _PLAN_SCHEMA, self._due_files)

    def open_cells(self) -> DataFrame:
        """Return the distinct cells in the plan."""
        return self.plan().select("cell_id", "lat", "lng").distinct()

    def new_files(self) -> DataFrame:
        """Return the planned files with a usable API response. A restart reuses them instead of calling the API."""
        return self._recorded(
            self._answers,
            SCHEMAS["landed_files"],
            lambda: files_from_responses(
                self.inputs.fetch(self.open_cells()), self.plan()
            ),
        )

    def land(self) -> int:
        """Write the new files that are not yet in the archive and return the number written."""
        return self.archive.create(self.new_files())

    def merge(self) -> None:
        """Load all existing and new files for the planned cells that are now complete. Other cells are deferred."""
        if not self._is_loaded():
            self.store.load(self._batch_files(), self.run_at, self.label)

    def finish(self) -> None:
        """Mark the load as successful in the journal."""
        if self.label not in self._labels(self._finished):
            with new_version(self.spark, self._finished, self.label):
                pass

    def _due_files(self) -> DataFrame:
        missing = missing_files(self.inputs.search_cells, self.inputs.landed_files)
        return missing.join(self.archive.present(missing), "file_key", "left_anti")

    def _batch_files(self) -> DataFrame:
        file_keys = materialize(
            expected_files(self._unloaded_files().select("cell_id").distinct()).select(
                "file_key"
            )
        )
        initial_files = materialize(
            self.inputs.landed_files.join(file_keys, "file_key", "left_semi")
        )
        archive_files = self.archive.read(
            file_keys.join(initial_files, "file_key", "left_anti")
        )
        files = initial_files.unionByName(
            materialize(self._as_searched(archive_files, file_keys))
        )
        return files.join(
            expected_files(processed_cells(files)), "file_key", "left_semi"
        )

    def _as_searched(
        self, files: DataFrame, file_keys: DataFrame | None = None
    ) -> DataFrame:
        """Set each file's ``landed_at`` to its journaled search time, if any, instead of its write time.

        Only keys and timestamps are read from the journal. If ``file_keys`` is given, only matching rows are shuffled.
        """
        paths = (
            version.path
            for version in list_versions(self.spark, self._answers_of_any_kind)
        )
        journaled_files = self.spark.read.schema(SCHEMAS["landed_files"]).parquet(
            *paths
        )
        if file_keys is not None:
            journaled_files = join_lookup(
                journaled_files,
                file_keys,
                ["file_key"],
                "left_semi",
                spread_by=["landed_at"],
            )
        search_times = journaled_files.groupBy("file_key").agg(
            F.max("landed_at").alias("searched_at")
        )
        landed_at = F.coalesce("searched_at", "landed_at").alias("landed_at")
        return files.join(search_times, "file_key", "left").select(
            "file_key", landed_at, "body"
        )

    def _unloaded_files(self) -> DataFrame:
        """Return the files in this plan and in the plans of interrupted loads that were never restarted."""
        abandoned_paths = (
            path
            for label, path in self._unloaded_plans().items()
            if label != self.label
        )
        return self.plan().unionByName(
            self.spark.read.schema(_PLAN_SCHEMA).parquet(*abandoned_paths)
        )

    def _unloaded_plans(self) -> dict[str, str]:
        """Return a label-to-path mapping of the plans created since the last loaded plan."""
        loaded_labels = self.store.merged_loads() | self._labels(self._finished).keys()
        newest_first = reversed(self._labels(self._plans).items())
        return dict(takewhile(lambda plan: plan[0] not in loaded_labels, newest_first))

    def _is_loaded(self) -> bool:
        """Return whether this plan has been loaded, either by this load or a later one."""
        return (
            self.label in self._labels(self._plans)
            and self.label not in self._unloaded_plans()
        )

    def _labels(self, table_path: str) -> dict[str, str]:
        return {
            version.label: version.path
            for version in list_versions(self.spark, table_path)
        }

    def _recorded(
        self, table_path: str, schema: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        if path := self._labels(table_path).get(self.label):
            return self.spark.read.schema(schema).parquet(path)
        return replace_table(compute(), table_path, self.label)
