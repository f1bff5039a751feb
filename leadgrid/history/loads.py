"""Daily load metrics: merge outcomes, row volumes and frequent values (heavy hitters)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.functions.statistics import array_median, median_absolute_deviation
from leadgrid.operators.skew import with_running_total
from leadgrid.sources.scratch import materialize

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 4
MAX_DEVIATIONS = 5
SKETCH_MERGE_GROUPS = 256


def merge_outcome_counts(sightings_df: DataFrame) -> DataFrame:
    """Compute the upsert counts each load would have produced, starting from an empty store.

    No merge is run: a place counts as an insert in the first load that contains it and as an update in later ones.
    """
    ingested_df = sightings_df.filter(F.isnotnull("ingested_at"))
    load_counts_df = ingested_df.groupBy("ingested_at").agg(
        F.count_distinct("sighting_id").alias("loaded_rows"),
        F.count_distinct("place_id").alias("places"),
        F.max(F.isnull("place_id").cast("int")).alias("nameless"),
    )
    new_place_counts_df = (
        ingested_df.dropna(subset="place_id")
        .groupBy("place_id")
        .agg(F.min("ingested_at").alias("ingested_at"))
        .groupBy("ingested_at")
        .agg(F.count("*").alias("debuts"))
    )
    loads_df = materialize(
        load_counts_df.join(new_place_counts_df, "ingested_at", "left")
        .fillna(0)
        .withColumn("inserted", F.expr("debuts + nameless"))
    )
    load_date = F.col("ingested_at").cast("date")
    return with_running_total(
        loads_df, "store_rows", "inserted", order="ingested_at", block=load_date
    ).selectExpr(
        "ingested_at",
        "loaded_rows",
        "loaded_rows - places - nameless AS duplicates_dropped",
        "places - debuts AS updated",
        "inserted",
        "store_rows - places - nameless AS kept",
        "store_rows",
    )


def daily_volumes(sightings_df: DataFrame, *keys: str) -> DataFrame:
    """Count distinct sightings as ``row_count`` per ``load_date`` and ``keys``. Dates without a load are omitted."""
    ingested_df = sightings_df.filter(F.isnotnull("ingested_at"))
    load_date = F.col("ingested_at").cast("date").alias("load_date")
    return ingested_df.groupBy(*keys, load_date).agg(
        F.count_distinct("sighting_id").alias("row_count")
    )


def load_volume_anomalies(sightings_df: DataFrame) -> DataFrame:
    """Compare daily volume per business type with its trailing median. Days without a load count as 0.

    The first aggregation reduces the data to one row per business type and day, regardless of history size.
    """
    series_df = (
        daily_volumes(sightings_df, "business_type")
        .groupBy("business_type")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("load_date", "row_count"))
            ).alias("volumes"),
            F.min("load_date").alias("first_day"),
            F.max("load_date").alias("last_day"),
        )
    )
    global_window = Window.partitionBy()
    date_spine_df = series_df.withColumn(
        "days",
        F.sequence(
            F.min("first_day").over(global_window),
            F.max("last_day").over(global_window),
        ),
    )
    baseline_window = (
        Window.partitionBy("business_type")
        .orderBy("load_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    history = F.col("history")
    deviation = F.expr("row_count - baseline")
    tolerance = F.col("spread") * MAX_DEVIATIONS
    anomaly_status = (
        F.when(F.isnull("baseline"), "no_history")
        .when(deviation > tolerance, "spike")
        .when(deviation < -tolerance, "drop")
        .otherwise("normal")
    )
    return (
        date_spine_df.withColumn("load_date", F.explode("days"))
        .withColumn(
            "row_count", F.coalesce(F.try_element_at("volumes", "load_date"), F.lit(0))
        )
        .withColumn("history", F.collect_list("row_count").over(baseline_window))
        .withColumn(
            "baseline",
            F.when(F.size(history) >= MIN_BASELINE_DAYS, array_median(history)),
        )
        .withColumn("spread", median_absolute_deviation(history, F.col("baseline")))
        .select(
            "business_type",
            "load_date",
            "row_count",
            "baseline",
            "spread",
            anomaly_status.alias("verdict"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find values of the string ``columns`` that occur in at least a ``min_support`` fraction of rows, in one pass.

    Only sketches are shuffled, and they are merged in two stages. The count error is below ``min_support / 8``
    of the rows, so a value with a frequency below ``min_support / 2`` is never reported.
    """
    max_items_tracked = math.ceil(24 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches_df = (
        df.withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("all_rows"),
            *(
                F.expr(
                    f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}"
                )
                for name in columns
            ),
        )
    )
    # Group by a constant so an empty table yields no rows; Spark fails when combining zero sketches.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.sum("all_rows").alias("all_rows"),
        *(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k}) AS {name}"
            )
            for name in columns
        ),
    )
    return (
        merged_df.unpivot("all_rows", list(columns), "field_name", "top")
        .select("all_rows", "field_name", F.inline("top"))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= F.col("all_rows") * min_support * 0.75)
        )
        .selectExpr("field_name", "item AS field_value", "count AS approx_rows")
    )
