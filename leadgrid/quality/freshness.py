"""Raw source freshness, reported as a status without blocking the pipeline."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.times import moment, seconds_between, freshness_status


def source_freshness(raw_df: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Return the latest load's age and freshness status at each given time, with the source's not-null test results."""
    source_stats = raw_df.agg(
        F.max("ingested_at").alias("max_loaded_at"),
        F.count_if(F.isnull("raw_data")).alias("null_raw_data"),
        F.count_if(F.isnull("ingested_at")).alias("null_ingested_at"),
    )
    age_seconds = seconds_between(F.col("max_loaded_at"), F.col("as_of"))
    return source_stats.withColumn(
        "as_of", F.explode(F.array(*map(moment, as_of_times)))
    ).select(
        "as_of",
        "max_loaded_at",
        age_seconds.alias("age_seconds"),
        freshness_status(age_seconds).alias("status"),
        "null_raw_data",
        "null_ingested_at",
        F.expr("null_raw_data = 0 AND null_ingested_at = 0").alias("tests_passed"),
    )
