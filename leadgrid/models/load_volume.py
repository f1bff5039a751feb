"""Detect anomalies in daily load volume against a baseline fitted on previous loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.statistics import array_median, median_absolute_deviation
from leadgrid.history.loads import MIN_BASELINE_DAYS, daily_volumes

TRAINING_DAYS = 56
ANOMALY_THRESHOLD = 3.5

# Sample sizes at which the trend and weekday effect are shrunk by half. Larger samples are shrunk less.
_LOADS_FOR_HALF_TREND = 14
_LOADS_FOR_HALF_WEEKDAY = 3
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def score_load_volumes(
    sightings_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each daily load with its expected row count, normal range, z-score and verdict.

    The log row count is modelled as level + trend + weekday effect. The model is refitted for each load on the
    preceding eight weeks and requires at least four loads. All estimates are medians, so an earlier spike does not
    mask the next one.
    """
    log_row_count = F.log("row_count")
    expected = F.col("expected")
    margin = F.col("deviation") * threshold
    z_score = (log_row_count - expected) / F.col("deviation")
    verdict = (
        F.when(expected.isNull(), "no_history")
        .when(z_score > threshold, "spike")
        .when(z_score < -threshold, "drop")
        .otherwise("normal")
    )
    return _with_forecast(_with_history(daily_volumes(sightings_df))).select(
        "load_date",
        "row_count",
        F.size("history").alias("training_loads"),
        F.exp(expected).alias("expected_rows"),
        F.exp(expected - margin).alias("lowest_normal"),
        F.exp(expected + margin).alias("highest_normal"),
        z_score.alias("anomaly_score"),
        verdict.alias("verdict"),
    )


def _with_history(volumes_df: DataFrame) -> DataFrame:
    """Add ``history``: the ``age`` in days and log row count (``size``) of previous loads, most recent first."""
    age = F.col("age")
    previous_load = F.when(age > 0, F.struct(age, F.log("row_count").alias("size")))
    return (
        volumes_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_DAYS)))
        )
        .groupBy(F.date_add("load_date", age).alias("load_date"))
        .agg(
            F.max(F.when(age == 0, F.col("row_count"))).alias("row_count"),
            F.sort_array(F.collect_list(previous_load)).alias("history"),
        )
        .dropna(subset="row_count")
    )


def _with_forecast(loads_df: DataFrame) -> DataFrame:
    """Add the ``expected`` log row count and its standard ``deviation``."""
    history = F.col("history")
    num_loads = F.size("history")
    midpoint = F.shiftright(num_loads, 1)
    recent = F.slice(history, 1, midpoint)
    older = F.slice(history, midpoint + 1, num_loads)
    slope = F.try_divide(
        array_median(recent["size"]) - array_median(older["size"]),
        array_median(older["age"]) - array_median(recent["age"]),
    )
    same_weekday = F.filter(history, lambda load: load["age"] % 7 == 0)

    def adjust_for_trend(previous_loads: Column) -> Column:
        return F.transform(
            previous_loads, lambda load: load["size"] + F.col("trend") * load["age"]
        )

    level = F.col("level")
    weekday_effect = _apply_shrinkage(
        array_median(adjust_for_trend(same_weekday)) - level,
        F.size(same_weekday),
        _LOADS_FOR_HALF_WEEKDAY,
    )
    # Small samples underestimate the spread, so inflate it. The Poisson noise of a count sets the lower bound.
    small_sample_factor = 1 + F.try_divide(F.lit(MIN_BASELINE_DAYS), num_loads)
    robust_stddev = (
        median_absolute_deviation(adjust_for_trend(history), level)
        * _MAD_SCALE_FACTOR
        * small_sample_factor
    )
    return (
        loads_df.withColumn(
            "trend", _apply_shrinkage(slope, num_loads, _LOADS_FOR_HALF_TREND)
        )
        .withColumn(
            "level",
            F.when(
                num_loads >= MIN_BASELINE_DAYS, array_median(adjust_for_trend(history))
            ),
        )
        .withColumn("expected", level + weekday_effect)
        .withColumn("deviation", F.greatest(robust_stddev, F.exp(-level / 2)))
    )


def _apply_shrinkage(
    estimate: Column, sample_size: Column, prior_weight: int
) -> Column:
    return F.coalesce(estimate * sample_size / (sample_size + prior_weight), F.lit(0.0))
