"""Streaming jobs that incrementally update leads from sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.phones import CLEAN_PHONE
from leadgrid.functions.scoring import is_in_business, is_high_priority
from leadgrid.functions.times import moment
from leadgrid.history.latest import (
    SIGHTING_ORDER,
    filter_with_place_id,
    with_lead_columns,
    latest_struct,
)
from leadgrid.history.timelines import detect_value_changes
from leadgrid.operators.leads import with_scores
from leadgrid.operators.skew import join_lookup
from leadgrid.operators.summaries import AREA_KEYS, compute_area_metrics, lead_measures
from leadgrid.sources.scratch import Materialiser, workspace
from leadgrid.streaming.job import StreamJob, deduplicate_stream
from leadgrid.streaming.tables import AppendTable, KeyedTable

_SIGHTING_COLUMNS = (
    *SIGHTING_ORDER,
    "name",
    "address",
    "phone",
    "rating",
    "review_count",
    "business_type",
    "business_status",
)
_LEAD_COLUMNS = (
    "place_id",
    "sighting_id",
    "name",
    "area",
    "city",
    "business_type",
    "phone_clean",
    "business_status",
    "has_phone",
    "priority_tier",
    "fetched_at",
)


class LeadsUpsert(StreamJob):
    """Maintains one lead per open place.

    The state also retains the latest sighting of closed places, so a late-arriving sighting cannot reinsert them.
    """

    reads = ("place_id", *_SIGHTING_COLUMNS)

    def __init__(self, sightings: DataFrame, folder: str) -> None:
        latest = (
            filter_with_place_id(sightings)
            .groupBy("place_id")
            .agg(latest_struct(*_SIGHTING_COLUMNS).alias("newest"))
        )
        enriched = with_lead_columns(latest.select("place_id", "newest.*"))
        super().__init__(
            enriched.select(*_LEAD_COLUMNS, "rating", "review_count", "is_lead"), folder
        )
        self.leads = KeyedTable(
            self.spark,
            f"{folder}/leads",
            self.changes.drop("is_lead").schema,
            ["place_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.leads.upsert(batch_df, batch_id, remove_where=~F.col("is_lead"))

    def result(self) -> DataFrame:
        return self.leads.read().select(*_LEAD_COLUMNS)


class AreaSummary(LeadsUpsert):
    """Maintains the leads and area summary, retracting each changed lead's old contribution and adding its new one."""

    def __init__(self, sightings: DataFrame, folder: str) -> None:
        super().__init__(sightings, folder)
        sum_exprs = (
            F.sum(measure).alias(name) for name, measure in lead_measures().items()
        )
        schema = self.changes.groupBy(*AREA_KEYS).agg(*sum_exprs).schema
        self.totals = KeyedTable(self.spark, f"{folder}/areas", schema, AREA_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def to_deltas(leads: DataFrame, sign: int) -> DataFrame:
            return leads.select(
                *AREA_KEYS,
                *(
                    (measure * sign).alias(name)
                    for name, measure in lead_measures().items()
                ),
            )

        previous_leads = self.leads.read(
            before_batch=batch_id, only=batch_df.select("place_id")
        )
        deltas = to_deltas(previous_leads, -1).union(
            to_deltas(batch_df.filter("is_lead"), 1)
        )
        self.totals.add(deltas, batch_id, remove_where=F.col("total_leads") == 0)
        super().apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return compute_area_metrics(self.totals.read())


class NewLeadAlerts(StreamJob):
    """Emits one alert per place, in the first batch where it is open, has a phone number and is high priority."""

    reads = (
        "place_id",
        *SIGHTING_ORDER,
        "name",
        "phone",
        "rating",
        "review_count",
        "business_status",
    )

    def __init__(self, sightings: DataFrame, folder: str) -> None:
        scored = with_scores(
            filter_with_place_id(sightings).withColumn(
                "phone_clean", F.expr(CLEAN_PHONE)
            )
        )
        qualifying = scored.filter(
            is_in_business(F.col("business_status"))
            & F.col("has_phone")
            & is_high_priority()
        )
        candidates = qualifying.select(
            "place_id", "sighting_id", "name", "phone_clean", "fetched_at"
        )
        super().__init__(
            deduplicate_stream(candidates, "place_id", SIGHTING_ORDER), folder
        )
        self.alerts = AppendTable(self.spark, f"{folder}/alerts", candidates.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class StatusChanges(StreamJob):
    """Maintains a change feed of the sightings at which a place's status changed.

    A late sighting can fall between any two others, so the full status history is stored in a narrow four-column
    table. Each batch reads the history of its own places only, back to each place's earliest new sighting. The
    preceding status is derived from the stored changes, which include each place's first sighting for this purpose.
    """

    reads = ("place_id", *SIGHTING_ORDER, "business_status")
    output_mode = "append"

    def __init__(self, sightings: DataFrame, folder: str) -> None:
        statuses = (
            sightings.select(*self.reads)
            .withColumnRenamed("business_status", "new_status")
            .dropna()
        )
        super().__init__(statuses, folder)
        self.seen = AppendTable(self.spark, f"{folder}/statuses", statuses.schema)
        schema = statuses.withColumn("old_status", F.col("new_status")).schema
        self.steps = KeyedTable(self.spark, f"{folder}/changes", schema, SIGHTING_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The history contains this batch only on a retry, and duplicate sightings do not count as changes.
        history = self.seen.read()
        self.seen.append(batch_df, batch_id)
        with workspace(self.spark) as materialise:
            combined = batch_df.withColumns(
                {"old_status": F.lit(None).cast("string"), "in_reach": F.lit(True)}
            )
            if history.inputFiles():
                combined = combined.unionByName(
                    self._past_of(batch_df, batch_id, history, materialise)
                )
            timelines = combined.filter("old_status IS NULL OR NOT in_reach").drop(
                "old_status"
            )
            recomputed = detect_value_changes(
                timelines, "new_status", "old_status", materialise
            ).withColumn("outdated", F.lit(False))
            outdated = combined.filter("old_status IS NOT NULL").withColumn(
                "outdated", F.lit(True)
            )
            self.steps.upsert(
                recomputed.unionByName(outdated).filter("in_reach"),
                batch_id,
                remove_where=F.col("outdated"),
            )

    def _past_of(
        self,
        batch_df: DataFrame,
        batch_id: int,
        history: DataFrame,
        materialise: Materialiser,
    ) -> DataFrame:
        """Return the stored history of the places in the batch.

        Includes the sightings and changes in the recompute window (``in_reach``) and all earlier rows of ``steps``.
        """
        min_fetched_at = batch_df.agg(F.min("fetched_at")).first()[0]
        window_starts = materialise(
            batch_df.groupBy("place_id").agg(F.min("fetched_at").alias("since"))
        )

        def filter_affected_places(df: DataFrame) -> DataFrame:
            joined = join_lookup(
                df, window_starts, ["place_id"], spread_by=SIGHTING_ORDER
            )
            # Applying the same filter to the lookup lets both joins reuse one broadcast.
            return (
                joined.filter("since IS NOT NULL")
                .withColumn("in_reach", F.expr("fetched_at >= since"))
                .drop("since")
            )

        recent_sightings = filter_affected_places(
            history.filter(F.col("fetched_at") >= moment(min_fetched_at))
        ).filter("in_reach")
        stored_changes = self.steps.read(
            before_batch=batch_id, only=filter_affected_places
        ).filter("old_status IS NOT NULL OR NOT in_reach")
        return materialise(
            recent_sightings.unionByName(stored_changes, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        changes = self.steps.read().dropna(subset="old_status")
        return changes.selectExpr(
            "sighting_id",
            "place_id",
            "fetched_at AS changed_at",
            "old_status",
            "new_status",
        )
