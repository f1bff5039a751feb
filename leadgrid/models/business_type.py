"""Predict a place's business type from its name, as a cross-check on the assigned type."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.names import words
from leadgrid.models.features import is_held_out, with_features
from leadgrid.settings import BUSINESS_TYPES
from leadgrid.sources.scratch import materialize

logger = logging.getLogger(__name__)


class ClassificationResult(NamedTuple):
    """Predictions and accuracy on the holdout set. Accuracy is ``None`` if the holdout set is empty."""

    predictions: DataFrame
    held_out_accuracy: float | None


def classify_business_types(places: DataFrame) -> ClassificationResult:
    """Train a naive Bayes classifier on the words in place names and evaluate it on the holdout set."""
    dataset = materialize(
        places.select(
            "place_id",
            "business_type",
            words(F.col("name")).alias("terms"),
            is_held_out().alias("held_out"),
        )
    )
    predictions = _predict(dataset.filter("NOT held_out"), dataset.filter("held_out"))
    predictions = predictions.select(
        "place_id", "business_type", "predicted_type", "confidence"
    )
    accuracy = predictions.selectExpr(
        "avg(int(predicted_type = business_type))"
    ).first()[0]
    logger.info("business type: held-out accuracy %s", accuracy)
    return ClassificationResult(predictions, accuracy)


def _predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    known_type_df = train_df.filter(F.col("business_type").isin(*BUSINESS_TYPES))
    seen_types = known_type_df.agg(
        F.sort_array(F.collect_set("business_type"))
    ).first()[0]
    if not seen_types:
        return test_df.withColumns(
            {
                "predicted_type": F.lit(BUSINESS_TYPES[0]),
                "confidence": F.lit(1 / len(BUSINESS_TYPES)),
            }
        )
    classes = F.lit(seen_types)
    labelled_df = known_type_df.withColumn(
        "label", F.array_position(classes, F.col("business_type")) - 1
    )
    scored_df = (
        NaiveBayes().fit(with_features(labelled_df)).transform(with_features(test_df))
    )
    return scored_df.withColumns(
        {
            "predicted_type": F.get(classes, F.col("prediction").cast("int")),
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }
    )
