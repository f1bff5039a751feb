"""Streaming jobs that monitor the data quality and freshness of sightings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.functions.times import (
    DAY_SECONDS,
    hour_start,
    seconds_between,
    freshness_status,
)
from leadgrid.history.latest import SIGHTING_ORDER
from leadgrid.operators.staging import with_contact_details
from leadgrid.quality.suites import MAX_BAD_PHONE_PERCENT, ROW_DEFECTS
from leadgrid.sources.versions import list_versions, replace_table
from leadgrid.streaming.job import StreamJob, deduplicate_stream
from leadgrid.streaming.tables import KeyedTable

_HOUR_KEYS = ("hour_start", "business_type")
_WATCHED_DEFECTS = (
    "missing_place_id",
    "missing_name",
    "missing_area",
    "phone_format",
    "rating_range",
)


class HourlyQuality(StreamJob):
    """Maintains counts of invalid and late rows per hour and business type, deduplicated by sighting ID."""

    reads = (
        *SIGHTING_ORDER,
        "ingested_at",
        "business_type",
        "place_id",
        "name",
        "address",
        "phone",
        "rating",
    )

    def __init__(self, sightings: DataFrame, folder: str) -> None:
        flags = {
            "row_count": F.lit(True),
            **{defect: ROW_DEFECTS[defect].counts_row() for defect in _WATCHED_DEFECTS},
            "late_rows": seconds_between(F.col("fetched_at"), F.col("ingested_at"))
            > DAY_SECONDS,
        }
        flagged = with_contact_details(sightings).select(
            "sighting_id",
            hour_start(F.col("fetched_at")).alias("hour_start"),
            "business_type",
            *(flag.alias(name) for name, flag in flags.items()),
        )
        super().__init__(deduplicate_stream(flagged, "sighting_id"), folder)
        self._counts = [F.count_if(name).alias(name) for name in flags]
        self.hours = KeyedTable(
            self.spark, f"{folder}/hours", self._per_hour(flagged).schema, _HOUR_KEYS
        )

    def _per_hour(self, flagged: DataFrame) -> DataFrame:
        return flagged.groupBy(*_HOUR_KEYS).agg(*self._counts)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.add(self._per_hour(batch_df), batch_id)

    def result(self) -> DataFrame:
        phone_error_rate_ok = (
            F.col("phone_format") * 100 < F.col("row_count") * MAX_BAD_PHONE_PERCENT
        )
        no_other_defects = (
            F.greatest(
                *(defect for defect in _WATCHED_DEFECTS if defect != "phone_format")
            )
            == 0
        )
        return self.hours.read().withColumn(
            "passed", phone_error_rate_ok & no_other_defects
        )


class FreshnessGaps(StreamJob):
    """Tracks gaps of more than a day between fetches of a business type.

    Such a gap cannot fit within one calendar day, so the state only needs the first and last fetch time of each day.
    """

    reads = ("business_type", "fetched_at")
    output_mode = "complete"

    def __init__(self, sightings: DataFrame, folder: str) -> None:
        by_day = sightings.groupBy(
            "business_type", F.col("fetched_at").cast("date").alias("day")
        )
        super().__init__(
            by_day.agg(
                F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
            ),
            folder,
        )
        self._table = f"{folder}/gaps"

    @staticmethod
    def _gaps(daily_bounds: DataFrame) -> DataFrame:
        next_fetched_at = F.lead("first").over(
            Window.partitionBy("business_type").orderBy("day")
        )
        return (
            daily_bounds.select(
                "business_type",
                F.col("last").alias("gap_start"),
                next_fetched_at.alias("gap_end"),
            )
            .withColumn(
                "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
            )
            .filter(F.col("gap_seconds") > DAY_SECONDS)
            .withColumn("severity", freshness_status(F.col("gap_seconds")))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        replace_table(self._gaps(batch_df), self._table)

    def result(self) -> DataFrame:
        current_paths = [
            version.path for version in list_versions(self.spark, self._table)[-1:]
        ]
        return self.spark.read.schema(self._gaps(self.changes).schema).parquet(
            *current_paths
        )
