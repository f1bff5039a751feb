"""Current state and point-in-time (end-of-day) snapshots of each place."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.functions.scoring import is_in_business
from leadgrid.functions.times import moment
from leadgrid.operators.leads import with_scores
from leadgrid.operators.skew import first_per_key
from leadgrid.operators.staging import with_contact_details

# Order sightings by fetch time rather than ingestion time, so a late-arriving row never overrides a newer one.
SIGHTING_ORDER = ("fetched_at", "sighting_id")

_OBSERVED_COLUMNS = (
    "sighting_id",
    "name",
    "address",
    "phone",
    "website",
    "google_maps_url",
    "rating",
    "review_count",
    "business_status",
    "latitude",
    "longitude",
    "business_type",
    "cell_id",
    "fetched_at",
)


def filter_with_place_id(sightings_df: DataFrame) -> DataFrame:
    """Return the sightings with a non-null ``place_id``."""
    return sightings_df.filter(F.isnotnull("place_id"))


def latest_struct(*columns: str) -> Column:
    """Aggregate a group into a struct of ``columns`` from its latest sighting."""
    return F.max_by(F.struct(*columns), F.struct(*SIGHTING_ORDER))


def get_latest_per_place(sightings_df: DataFrame, *period_columns: str) -> DataFrame:
    """Return the latest sighting per place, or per place and period if ``period_columns`` are given."""
    return first_per_key(
        filter_with_place_id(sightings_df),
        ["place_id", *period_columns],
        [F.desc(column) for column in SIGHTING_ORDER],
    )


def is_fetched_by(as_of_date: date) -> Column:
    """Check whether a sighting was fetched by the end of ``as_of_date``. Supports Parquet predicate pushdown."""
    return F.col("fetched_at") < moment(
        datetime.combine(as_of_date + timedelta(days=1), time.min)
    )


def with_lead_columns(sightings_df: DataFrame) -> DataFrame:
    """Add the staging and scoring columns, plus an ``is_lead`` flag for places that are in business."""
    return with_scores(with_contact_details(sightings_df)).withColumn(
        "is_lead", is_in_business(F.col("business_status"))
    )


def latest_sightings(sightings_df: DataFrame) -> DataFrame:
    """Return the latest sighting per place, with the place's first fetch time and sighting count.

    The distinct count shuffles every sighting, so it is computed separately on three narrow columns.
    """
    counts_df = (
        filter_with_place_id(sightings_df)
        .groupBy("place_id")
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.count_distinct("sighting_id").alias("sighting_count"),
        )
    )
    return (
        get_latest_per_place(sightings_df)
        .select("place_id", *_OBSERVED_COLUMNS)
        .join(counts_df, "place_id")
    )


def leads_as_of(sightings_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return a snapshot of the leads at the end of ``as_of_date``."""
    return with_lead_columns(
        get_latest_per_place(sightings_df.filter(is_fetched_by(as_of_date)))
    ).filter("is_lead")


def leads_as_of_dates(sightings_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return end-of-day lead snapshots for ``dates``, keyed by ``as_of``, in a single pass over the history.

    A place's latest sighting between two snapshot dates is valid from the later date until it is superseded.
    """
    dates = sorted(set(dates))
    valid_from = F.coalesce(*(F.when(is_fetched_by(day), F.lit(day)) for day in dates))
    dated_df = sightings_df.filter(is_fetched_by(dates[-1])).withColumn(
        "since", valid_from
    )
    valid_to = F.lead("since").over(Window.partitionBy("place_id").orderBy("since"))
    return (
        with_lead_columns(get_latest_per_place(dated_df, "since"))
        .withColumn("until", valid_to)
        .withColumn("as_of", F.explode(F.lit(dates)))
        .filter("is_lead AND as_of >= since AND (until IS NULL OR as_of < until)")
        .drop("since", "until")
    )


def call_list_changes(sightings_df: DataFrame, since: date) -> DataFrame:
    """Return call list changes after ``since``: leads added, removed, or with a different tier or phone number."""
    states_df = with_lead_columns(
        get_latest_per_place(
            sightings_df.withColumn("is_old", is_fetched_by(since)), "is_old"
        )
    )
    entry = F.when(
        F.col("is_lead") & F.col("has_phone"), F.struct("priority_tier", "phone_clean")
    )
    comparison_df = states_df.groupBy("place_id").agg(
        F.max(F.when(F.col("is_old"), entry)).alias("old"),
        F.max_by(entry, "fetched_at").alias("new"),
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return comparison_df.filter("old IS DISTINCT FROM new").select(
        "place_id",
        change_kind.alias("change_kind"),
        F.col("old.priority_tier").alias("old_tier"),
        F.col("new.priority_tier").alias("new_tier"),
        F.col("old.phone_clean").alias("old_phone"),
        F.col("new.phone_clean").alias("new_phone"),
    )


def place_business_types(sightings_df: DataFrame) -> DataFrame:
    """Return all business types each place was found under, along with the most frequent one."""
    valid_df = filter_with_place_id(sightings_df)
    types_df = (
        valid_df.groupBy("place_id", "business_type")
        .agg(F.count_distinct("sighting_id").alias("times"))
        .groupBy("place_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("business_type")), ",").alias(
                "business_types"
            ),
            F.count("*").cast("int").alias("type_count"),
            F.min_by("business_type", F.struct(-F.col("times"), "business_type")).alias(
                "main_type"
            ),
            (F.max("times") / F.sum("times")).alias("main_share"),
        )
    )
    return types_df.join(
        valid_df.groupBy("place_id").agg(
            F.count_distinct("cell_id").alias("cell_count")
        ),
        "place_id",
    )
