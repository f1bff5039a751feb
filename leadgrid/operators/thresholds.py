"""Rating and review count percentiles used as priority tier thresholds."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.scoring import STANDARD_RULES, LeadRules, priority_tier
from leadgrid.operators.skew import with_running_total
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize

METRICS = ("rating", "review_count")
PERCENTS = (25, 50, 60)


def compute_tier_thresholds(leads: DataFrame) -> DataFrame:
    """Compute exact percentiles of each metric per business type and overall (reported with a null type).

    Leads are aggregated to a count per distinct value, and percentiles are derived from the cumulative counts.
    """
    values = leads.unpivot("business_type", list(METRICS), "metric", "value")
    counts = (
        values.groupingSets(
            [["business_type", "metric", "value"], ["metric", "value"]], *values.columns
        )
        .agg(
            F.count("value").alias("times"),
            F.grouping("business_type").alias("overall"),
        )
        .filter((F.col("overall") == 1) | F.col("business_type").isNotNull())
        .select(F.struct("business_type", "metric").alias("series"), "value", "times")
    )
    required_series = create_dataframe(
        leads.sparkSession,
        [(None, name) for name in METRICS],
        "business_type string, metric string",
    )
    percentiles = _exact_percentiles(
        materialize(counts), required_series.select(F.struct("*").alias("series"))
    )
    return percentiles.select(
        "series.*", "value_count", *(f"p{percent}" for percent in PERCENTS)
    )


def _exact_percentiles(counts: DataFrame, required_series: DataFrame) -> DataFrame:
    """Compute percentiles per ``series`` from the frequency (``times``) of each ``value``."""
    value = F.col("value")
    # Log-scale blocks about 1% wide; fewer than 150,000 cover the full range of doubles.
    block = F.coalesce(F.floor(F.signum(value) * F.log1p(F.abs(value)) * 100), F.lit(0))
    cumulative_counts = with_running_total(
        counts, "up_to", "times", keys=["series"], order="value", block=block
    )
    totals = counts.groupBy("series").agg(F.sum("times").alias("value_count"))
    return (
        cumulative_counts.join(totals, "series")
        .unionByName(required_series, allowMissingColumns=True)
        .groupBy("series")
        .agg(
            F.coalesce(F.max("value_count"), F.lit(0)).alias("value_count"),
            *(
                _interpolate_percentile(percent).alias(f"p{percent}")
                for percent in PERCENTS
            ),
        )
    )


def _interpolate_percentile(percent: int) -> Column:
    """Linearly interpolate a percentile. The rank is scaled by 100 so that whole ranks return the exact value."""
    scaled_rank = (F.col("value_count") - 1) * percent
    rank = F.call_function("div", scaled_rank, F.lit(100))
    lower = F.min(F.when(F.col("up_to") > rank, F.col("value")))
    upper = F.coalesce(F.min(F.when(F.col("up_to") > rank + 1, F.col("value"))), lower)
    return lower + (upper - lower) * F.max(scaled_rank % 100) / 100


def calibrate_rules(leads: DataFrame, rules: LeadRules = STANDARD_RULES) -> LeadRules:
    """Return ``rules`` with percentile thresholds computed from ``leads``, or infinity for a metric with no values."""
    pooled = leads.select(F.lit(None).cast("string").alias("business_type"), *METRICS)
    thresholds = {
        row.metric: row
        for row in compute_tier_thresholds(pooled)
        .fillna(math.inf, ["p50", "p60"])
        .collect()
    }
    rating = thresholds["rating"]
    reviews = thresholds["review_count"]
    return replace(
        rules,
        high_rating=rating.p50,
        high_reviews=reviews.p60,
        established_reviews=reviews.p50,
    )


def percentile_tiers(leads: DataFrame) -> DataFrame:
    """Compare each lead's current tier with its tier under thresholds calibrated on ``leads``."""
    scores = materialize(leads.select("place_id", "priority_tier", *METRICS))
    data_tier = priority_tier(
        F.col("rating"), F.col("review_count"), calibrate_rules(scores)
    )
    rescored = scores.select("place_id", "priority_tier", data_tier.alias("data_tier"))
    return rescored.withColumn("changed", F.col("priority_tier") != F.col("data_tier"))
