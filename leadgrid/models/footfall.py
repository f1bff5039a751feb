"""Predict the review count, a proxy for footfall, for places where it is missing."""

import logging
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.names import words
from leadgrid.models.features import is_held_out, with_features
from leadgrid.operators.staging import with_contact_details
from leadgrid.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Ridge penalty expressed as a number of places: a term seen in this many places has its effect shrunk by half.
PRIOR_PLACES = 30


class RegressionResult(NamedTuple):
    """Predictions for held-out and unlabelled places, and the RMSE on the held-out set."""

    predictions: DataFrame
    held_out_error: float | None


def estimate_footfall(places_df: DataFrame) -> RegressionResult:
    """Fit a ridge regression of ``ln(1 + review_count)`` on listing features other than reviews and rating."""
    review_count = F.col("review_count")
    row_kind = (
        F.when(review_count.isNull() | (review_count < 0), "unknown")
        .when(is_held_out(), "held_out")
        .otherwise("training")
    )
    dataset_df = materialize(
        with_contact_details(places_df).select(
            "place_id",
            row_kind.alias("row_kind"),
            F.when(review_count >= 0, F.log1p(review_count)).alias("log_reviews"),
            _feature_terms().alias("terms"),
        )
    )
    predictions_df = _predict(
        dataset_df.filter("row_kind = 'training'"),
        dataset_df.filter("row_kind != 'training'"),
    )
    predictions_df = predictions_df.select(
        "place_id", "row_kind", "log_reviews", "predicted_log_reviews"
    )
    rmse = predictions_df.selectExpr(
        "sqrt(avg(pow(predicted_log_reviews - log_reviews, 2)))"
    ).first()[0]
    logger.info("footfall: held-out root mean squared error %s", rmse)
    return RegressionResult(predictions_df, rmse)


def _feature_terms() -> Column:
    categorical_features = {
        "type": F.col("business_type"),
        "website": F.isnotnull("website"),
        "phone": F.isnotnull("phone"),
        "city": F.col("city"),
        "area": F.col("area"),
    }
    categorical_terms = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in categorical_features.items()
    )
    return F.concat(F.array(*categorical_terms), words(F.col("name")))


def _predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    min_label, max_label = train_df.agg(
        F.min("log_reviews"), F.max("log_reviews")
    ).first()
    if min_label == max_label:
        return inference_df.withColumn("predicted_log_reviews", F.lit(min_label or 0.0))
    regression = LinearRegression(
        labelCol="log_reviews",
        predictionCol="predicted_log_reviews",
        regParam=PRIOR_PLACES / train_df.count(),
        standardization=False,
        solver="l-bfgs",
    )
    return regression.fit(with_features(train_df)).transform(
        with_features(inference_df)
    )
