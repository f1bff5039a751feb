"""Daily load that also refetches stale archive files to keep a fully searched region up to date."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from leadgrid.operators.planning import MAX_AGE, get_files_to_fetch
from leadgrid.plans.daily_load import DailyInputs, DailyLoad
from leadgrid.plans.locations import Locations
from leadgrid.plans.sightings import SightingHistory
from leadgrid.sources.scratch import materialize


class RefreshLoad(DailyLoad):
    """Lands missing files and dated copies of files older than ``max_age``. Restartable like any daily load."""

    kind = "refresh"

    def __init__(
        self,
        inputs: DailyInputs,
        locations: Locations,
        run_at: datetime,
        max_age: timedelta = MAX_AGE,
    ) -> None:
        super().__init__(inputs, locations, run_at)
        self.max_age, self.history = max_age, SightingHistory(self.spark, locations)

    def merge(self) -> None:
        """Load newly landed files into the sighting history and raw store, even if their cells are incomplete."""
        if not self._is_loaded():
            file_keys = materialize(
                self._unloaded_files().select("file_key").distinct()
            )
            files = materialize(
                self._as_searched(self.archive.read(file_keys), file_keys)
            )
            self.history.append(files, self.run_at, dated=True)
            self.store.load(files, self.run_at, self.label, dated=True)

    def _due_files(self) -> DataFrame:
        files = self._as_searched(self.archive.scan(self.inputs.landed_files)).drop(
            "body"
        )
        return get_files_to_fetch(
            self.inputs.search_cells, files, self.run_at, self.max_age
        )
