"""Aggregates of the leads table for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.addresses import SEGMENT_BEFORE_AREA, STATE_AND_POSTCODE
from leadgrid.functions.evaluation import apply_projections
from leadgrid.functions.rounding import rounded_mean, rounded_ratio, split_for_sum
from leadgrid.functions.scoring import is_high_priority
from leadgrid.operators.skew import salted_join
from leadgrid.sources.scratch import materialize

AREA_KEYS = ("area", "business_type")


def lead_measures() -> dict[str, Column]:
    """Return the additive measures for one lead. They can be summed in any order and retracted by subtraction."""
    rating = F.col("rating")
    billions, remainder = split_for_sum(F.coalesce(rating, F.lit(0.0)))
    return {
        "total_leads": F.lit(1),
        "leads_with_phone": F.col("phone_clean").isNotNull().cast("int"),
        "ratings": rating.isNotNull().cast("int"),
        "rating_billions": billions,
        "rating_rest": remainder,
        "review_counts": F.col("review_count").isNotNull().cast("int"),
        "review_sum": F.coalesce(F.col("review_count").cast("long"), F.lit(0)),
    }


def summary_metrics() -> dict[str, Column]:
    """Return the published metrics, derived from the sums of :func:`lead_measures`."""
    total_leads = F.col("total_leads")
    with_phone = F.col("leads_with_phone")
    return {
        "total_leads": total_leads,
        "leads_with_phone": with_phone,
        "leads_without_phone": total_leads - with_phone,
        "phone_coverage_pct": rounded_ratio(with_phone * 100, total_leads, 1),
        "avg_rating": rounded_mean(
            F.col("rating_billions"), F.col("rating_rest"), F.col("ratings"), 2
        ),
        "avg_review_count": rounded_ratio(
            F.col("review_sum"), F.col("review_counts"), 0
        ),
    }


def compute_area_metrics(totals: DataFrame) -> DataFrame:
    """Compute the published metrics from measures summed by area and business type."""
    return totals.select(
        *AREA_KEYS, *(metric.alias(name) for name, metric in summary_metrics().items())
    )


def leads_by_area(leads: DataFrame) -> DataFrame:
    """Return lead count, phone coverage, mean rating and mean review count per area and business type."""
    sums = (F.sum(measure).alias(name) for name, measure in lead_measures().items())
    return compute_area_metrics(leads.groupBy(*AREA_KEYS).agg(*sums))


def coverage_stats(leads: DataFrame) -> DataFrame:
    """Return one row of coverage metrics, computed in a single pass with area and business type grouping sets."""
    measures = lead_measures()
    groups = leads.groupingSets([["area"], ["business_type"]], *AREA_KEYS).agg(
        (F.grouping("area") == 1).alias("is_type_total"),
        F.max("ingested_at").alias("ingested_at"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    type_count = F.when(
        F.col("business_type").isNotNull(), F.struct("business_type", "total_leads")
    )
    overall = groups.agg(
        F.count("area").alias("areas_covered"),
        F.count("business_type").alias("business_types_count"),
        F.max("ingested_at").alias("last_run_at"),
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list(type_count)))).alias(
            "leads_by_business_type"
        ),
        *(
            F.coalesce(
                F.sum(F.when(F.col("is_type_total"), F.col(name))), F.lit(0)
            ).alias(name)
            for name in measures
        ),
    )
    metrics = (
        metric.alias(name)
        for name, metric in summary_metrics().items()
        if name != "avg_review_count"
    )
    return overall.select(
        *metrics,
        "areas_covered",
        "business_types_count",
        "last_run_at",
        "leads_by_business_type",
    )


def dashboard_cube(leads: DataFrame) -> DataFrame:
    """Aggregate leads over a cube of area, business type and tier.

    ``rollup_level`` is a bitmask of the rolled-up columns (4, 2 and 1 respectively), which distinguishes a
    subtotal from a group whose value is actually null.
    """
    return (
        leads.cube(*AREA_KEYS, "priority_tier")
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.count("*").alias("total_leads"),
            F.count_if("has_phone").alias("callable_leads"),
            F.count_distinct(F.when(F.col("has_phone"), F.col("phone_clean"))).alias(
                "distinct_phones"
            ),
            F.avg("rating").alias("avg_rating"),
        )
        .select(
            "rollup_level",
            *AREA_KEYS,
            "priority_tier",
            "total_leads",
            "callable_leads",
            "distinct_phones",
            "avg_rating",
        )
    )


def leads_by_state(leads: DataFrame) -> DataFrame:
    """Count leads by parsed state and postcode, along with mismatches between the staged pincode and postcode."""
    return (
        apply_projections(leads, [STATE_AND_POSTCODE])
        .groupBy("state_name", "postcode")
        .agg(
            F.count("*").alias("total_leads"),
            F.count_if("has_phone").alias("callable_leads"),
            F.count_if(is_high_priority()).alias("high_leads"),
            F.count_if(F.col("pincode") != F.col("postcode")).alias(
                "pincode_conflicts"
            ),
        )
    )


def generic_area_candidates(leads: DataFrame) -> DataFrame:
    """Find areas that may be generic street terms: the preceding address segment is a known area of the same city."""
    area_counts = materialize(
        leads.filter(F.col("area") != "")
        .groupBy("city", "area", F.expr(SEGMENT_BEFORE_AREA).alias("predecessor"))
        .agg(F.count("*").alias("leads"))
    )
    known_areas = area_counts.select(
        "city", F.col("area").alias("predecessor"), F.lit(True).alias("known")
    ).distinct()
    is_suspect = F.col("known") & (F.col("predecessor") != F.col("area"))
    return (
        salted_join(
            area_counts,
            known_areas,
            ["city", "predecessor"],
            "left",
            spread_by=["area"],
        )
        .groupBy("area")
        .agg(
            F.sum("leads").alias("total_leads"),
            F.sum(F.when(is_suspect, F.col("leads"))).alias("suspect_leads"),
            F.count_distinct(F.when(is_suspect, F.col("city"))).alias("suspect_cities"),
        )
        .filter(F.col("suspect_leads") > 0)
        .withColumn("suspect_share", F.col("suspect_leads") / F.col("total_leads"))
    )
