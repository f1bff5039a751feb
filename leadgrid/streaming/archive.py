"""Jobs on the stream of landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.operators.archive import (
    LANDING_ORDER,
    parse_load_entries,
    place_files,
    reject_key,
    filter_rejected_entries,
)
from leadgrid.operators.documents import with_raw_fields
from leadgrid.operators.planning import FILES_PER_CELL
from leadgrid.streaming.job import StreamJob
from leadgrid.streaming.tables import AppendTable, KeyedTable

_FILE_COLUMNS = ("file_key", "landed_at", "body")
_EMPTY_JSON_ARRAY = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"


class FileIngest(StreamJob):
    """Keeps a raw store of each place's newest document, and a quarantine of what cannot be stored."""

    reads = _FILE_COLUMNS

    def __init__(self, files: DataFrame, folder: str) -> None:
        changes = (
            parse_load_entries(files)
            .withColumn("raw_data", F.to_json("raw_data"))
            .groupBy("place_id", "reason", reject_key())
            .agg(
                F.max(F.struct(*LANDING_ORDER, "raw_data")).alias("newest"),
                F.count("*").alias("documents"),
            )
            .select("place_id", "reason", "newest.*", "documents")
        )
        super().__init__(changes, folder)
        self.store = KeyedTable(
            self.spark, f"{folder}/places", changes.drop("reason").schema, ["place_id"]
        )
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", filter_rejected_entries(changes).schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(filter_rejected_entries(batch), batch_id)
        self.store.upsert(batch.filter(F.isnull("reason")), batch_id)

    def result(self) -> DataFrame:
        fields = ["name", "phone", "rating", "review_count", "business_status"]
        places = with_raw_fields(self.store.read(), *fields)
        return places.select(
            "place_id", "file_key", "doc_index", "landed_at", *fields, "documents"
        )


class CellCompletion(StreamJob):
    """Announces each planned cell once, in the batch that brings the last of its files."""

    reads = _FILE_COLUMNS

    def __init__(self, files: DataFrame, folder: str, cells: DataFrame) -> None:
        is_empty = F.col("body").rlike(_EMPTY_JSON_ARRAY)
        arrivals = place_files(files).select(
            "file_key", "cell_id", "landed_at", is_empty.alias("is_empty")
        )
        completed = (
            arrivals.dropDuplicates(["file_key"])
            .groupBy("cell_id")
            .agg(
                F.count("*").alias("files"),
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("completed_at"),
                F.count_if("is_empty").cast("int").alias("empty_files"),
            )
            .filter(F.col("files") == FILES_PER_CELL)
            .drop("files")
        )
        super().__init__(completed.join(cells, "cell_id", "left_semi"), folder)
        self.announcements = AppendTable(
            self.spark, f"{folder}/completed_cells", completed.schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.announcements.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.announcements.read()
