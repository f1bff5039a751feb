"""Append-only sighting history built from archived files."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.functions.times import moment
from leadgrid.operators.archive import UNREADABLE_FILE_REASON, parse_typed_entries
from leadgrid.operators.skew import with_running_total
from leadgrid.plans.locations import Locations
from leadgrid.sources import filesystem
from leadgrid.sources.inputs import SCHEMAS, input_path
from leadgrid.sources.scratch import workspace

_SCHEMA = f"file_key string, doc_index int, {SCHEMAS['sightings']}"
_REJECTS_SCHEMA = "file_key string, doc_index int, place_id string, reason string"
# monotonically_increasing_id() puts the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


class SightingHistory:
    """History with one row each time a search returned a place. Sighting jobs can use its ``data_dir`` as input.

    Each load is one table partition, with hidden side tables for its processed file keys and rejected entries.
    The partition is written to a hidden temporary path and then renamed, so all three are committed atomically.
    """

    def __init__(self, spark: SparkSession, locations: Locations) -> None:
        self.spark = spark
        self.data_dir = f"{locations.warehouse}/history"
        self.folder = input_path(self.data_dir, "sightings")

    def read(self) -> DataFrame:
        """Return all sightings with their source file key and document index."""
        return self.spark.read.schema(_SCHEMA).parquet(*self._loads())

    def rejects(self) -> DataFrame:
        """Return rejected entries: unreadable files and documents without usable search metadata."""
        return self._side_table("rejects", _REJECTS_SCHEMA)

    def append(
        self, files: DataFrame, loaded_at: datetime, dated: bool = False
    ) -> None:
        """Append the documents from any ``files`` not yet loaded, including late-arriving files."""
        new_files = files.join(
            self._side_table("files", "file_key string"), "file_key", "left_anti"
        )
        search_columns = [
            F.col("search_lat"),
            F.col("search_lng"),
            *hexgrid.parse_axial_coords(F.col("cell_id")).values(),
        ]
        is_search_invalid = F.array_contains(
            F.array(*map(F.isnull, search_columns)), True
        )
        reason = F.when(~F.col("readable"), UNREADABLE_FILE_REASON).when(
            F.col("is_document") & is_search_invalid, "unusable_search"
        )
        extra_columns = {"reason": reason, "row": F.monotonically_increasing_id()}
        with workspace(self.spark) as materialize_temp:
            entries = materialize_temp(
                parse_typed_entries(new_files, dated).withColumns(extra_columns)
            )
            if entries.isEmpty():
                return
            temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
            self._numbered(
                entries.filter("is_document AND reason IS NULL"), loaded_at
            ).write.parquet(temp_path)
            entries.select("file_key").distinct().write.parquet(
                f"{temp_path}/_load/files"
            )
            entries.dropna(subset="reason").select(
                self.rejects().columns
            ).write.parquet(f"{temp_path}/_load/rejects")
        filesystem.move(
            self.spark, temp_path, f"{self.folder}/load={len(self._loads())}"
        )

    def _numbered(self, documents: DataFrame, loaded_at: datetime) -> DataFrame:
        """Assign sequential sighting IDs in read order, continuing from the last existing ID."""
        history = self.read()
        partition_id = F.shiftright("row", _ROW_BITS)
        numbered_df = with_running_total(
            documents.withColumn("one", F.lit(1)),
            "number",
            "one",
            order="row",
            block=partition_id,
        )
        return numbered_df.withColumns(
            {
                "sighting_id": F.col("number") + history.count(),
                "fetched_at": F.col("landed_at"),
                "ingested_at": moment(loaded_at),
            }
        ).select(history.columns)

    def _loads(self) -> list[str]:
        return filesystem.glob(self.spark, f"{self.folder}/load=*")

    def _side_table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{load_path}/_load/{name}" for load_path in self._loads())
        )
