"""Lead metrics over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.functions.times import week_start
from leadgrid.history.latest import (
    SIGHTING_ORDER,
    with_lead_columns,
    get_latest_per_place,
)
from leadgrid.operators.skew import first_per_key
from leadgrid.operators.staging import with_contact_details
from leadgrid.operators.thresholds import METRICS, PERCENTS

# Relative rank error is at most 1 / PERCENTILE_ACCURACY; distinct counts have a standard error under 1%.
PERCENTILE_ACCURACY = 1_000
SKETCH_LOG2_BUCKETS = 14

_LEAD_COUNT_CONDITIONS = {
    "total_leads": "true",
    "leads_with_phone": "phone_clean IS NOT NULL",
    "callable_leads": "has_phone",
    "high_leads": "priority_tier = 'HIGH'",
}
_SKETCH_COLUMNS = {"places": "place_id", "cells": "cell_id", "areas": "area"}


def daily_coverage_trend(sightings: DataFrame) -> DataFrame:
    """Compute the coverage metrics of the leads table as of the end of each day.

    The metrics are running sums of per-place deltas, which avoids rebuilding the table for each day.
    Every window partition below has at most one row per day.
    """
    area_leads = F.sum("total_leads").over(Window.partitionBy("area").orderBy("day"))
    coverage_delta = (area_leads > 0).cast("long") - (
        area_leads - F.col("total_leads") > 0
    ).cast("long")
    delta_cols = [*_LEAD_COUNT_CONDITIONS, "new_places"]
    daily = (
        _daily_deltas(sightings)
        .groupBy("day", "area")
        .agg(*(F.sum(name).alias(name) for name in delta_cols))
        .withColumn("areas_covered", F.when(F.isnotnull("area"), coverage_delta))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in [*delta_cols, "areas_covered"]))
        .fillna(0)
    )
    day_window = Window.orderBy("day")
    cumulative_cols = [*_LEAD_COUNT_CONDITIONS, "areas_covered"]
    running_totals = daily.withColumns(
        {name: F.sum(name).over(day_window) for name in cumulative_cols}
    ).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
    )
    return running_totals.withColumn(
        "as_of_date", F.explode(F.sequence("day", "until"))
    ).selectExpr(
        "as_of_date",
        *cumulative_cols,
        "if(as_of_date = day, new_places, 0) AS new_places",
    )


def _daily_deltas(sightings: DataFrame) -> DataFrame:
    """For each day a place was seen, emit count deltas that add its current state and retract its previous one."""
    dated = sightings.withColumn("day", F.col("fetched_at").cast("date"))
    latest_per_day = first_per_key(
        dated, ["place_id", "day"], [F.desc(column) for column in SIGHTING_ORDER]
    )
    lead_state = F.struct(
        "area",
        *(
            F.expr(condition).cast("int").alias(name)
            for name, condition in _LEAD_COUNT_CONDITIONS.items()
        ),
    )
    states = with_lead_columns(latest_per_day).select(
        "place_id",
        "day",
        F.when(F.isnotnull("place_id") & F.col("is_lead"), lead_state).alias("now"),
    )
    place_window = Window.partitionBy("place_id").orderBy("day")
    transitions = states.withColumns(
        {
            "before": F.lag("now").over(place_window),
            "is_new": F.isnotnull("place_id")
            & F.lag("day").over(place_window).isNull(),
        }
    )
    deltas = transitions.selectExpr(
        "day",
        "stack(2, 1, now, int(is_new), -1, before, 0) AS (sign, state, new_places)",
    )
    return deltas.selectExpr(
        "day",
        "state.area",
        "new_places",
        *(f"sign * state.{name} AS {name}" for name in _LEAD_COUNT_CONDITIONS),
    )


def weekly_thresholds(sightings: DataFrame) -> DataFrame:
    """Approximate rating and review percentiles per week and business type, counting each place once a week."""
    latest_per_week = get_latest_per_place(
        sightings.withColumn("week_start", week_start(F.col("fetched_at"))),
        "week_start",
    )
    group_keys = ["week_start", "business_type"]
    percentiles = F.percentile_approx(
        "value", [percent / 100 for percent in PERCENTS], PERCENTILE_ACCURACY
    )
    return (
        latest_per_week.unpivot(group_keys, list(METRICS), "metric", "value")
        .dropna(subset="value")
        .groupBy(*group_keys, "metric")
        .agg(
            F.count("*").alias("value_count"),
            *(
                percentiles[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTS)
            ),
        )
    )


def daily_sketches(sightings: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches (at most 16 KB each) of places, cells and areas per business type and day."""
    # HLL sketches ignore empty strings, so prefix every value with one character.
    sketches = (
        F.hll_sketch_agg(F.concat(F.lit("="), column), SKETCH_LOG2_BUCKETS).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    return (
        with_contact_details(sightings)
        .groupBy("business_type", F.col("fetched_at").cast("date").alias("fetch_date"))
        .agg(*sketches)
    )


def rolling_distinct_counts(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct counts over the trailing ``days`` for each sketch date, using only :func:`daily_sketches`."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return (
        exploded.groupBy(
            "business_type", F.date_add("fetch_date", "age").alias("fetch_date")
        )
        .agg(
            F.min("age").alias("age"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
        .filter("age = 0")
        .drop("age")
    )
