"""Selections of callable leads in the order in which they are worth calling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.functions.scoring import call_order
from leadgrid.operators.skew import top_per_group
from leadgrid.sources.scratch import materialize


def filter_callable_leads(leads: DataFrame) -> DataFrame:
    """The leads that can be called, with the cleaned number as ``phone``."""
    return leads.filter("has_phone").withColumn("phone", F.col("phone_clean"))


def top_call_list(leads: DataFrame, size: int = 100) -> DataFrame:
    """The first ``size`` calls. Each task keeps only its own best leads, so nothing is sorted in full."""
    best = filter_callable_leads(leads).orderBy(*call_order()).limit(size)
    position = (
        F.row_number()
        .over(Window.orderBy(*call_order()))
        .cast("long")
        .alias("call_order")
    )
    return best.select(
        position,
        "place_id",
        "name",
        "area",
        "city",
        "business_type",
        "phone",
        "rating",
        "review_count",
        "priority_tier",
    )


def top_leads_per_area(leads: DataFrame, size: int = 5) -> DataFrame:
    """The best ``size`` callable leads of each neighbourhood, for a visit by field sales."""
    shown = ["place_id", "name", "phone", "priority_tier"]
    calls = materialize(
        filter_callable_leads(leads).select(
            "city", "area", "rating", "review_count", *shown
        )
    )
    best = top_per_group(calls, ["city", "area"], call_order(), size)
    return best.selectExpr(
        "city", "area", "rank AS area_rank", *shown, "group_size AS area_callable"
    )


def call_list_by_phone(leads: DataFrame) -> DataFrame:
    """One entry per number, led by its best lead, so that a chain's switchboard is called once."""
    return (
        filter_callable_leads(leads)
        .filter(F.col("phone") != "")
        .groupBy("phone")
        .agg(
            F.min_by(
                F.struct("place_id", "name", "priority_tier"), F.struct(*call_order())
            ).alias("best"),
            F.count("*").alias("outlets"),
            F.count_distinct("city").alias("cities"),
            F.coalesce(F.sum("review_count"), F.lit(0)).alias("total_reviews"),
        )
        .select("phone", "best.*", "outlets", "cities", "total_reviews")
    )
