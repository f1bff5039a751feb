"""Train/test split and feature extraction shared by the supervised models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5
NUM_HASH_FEATURES = 2**16


def is_held_out() -> Column:
    """Return whether a place belongs to the holdout set. The split is deterministic across runs."""
    return F.col("sighting_id") % HOLDOUT_MODULUS == 0


def with_features(df: DataFrame) -> DataFrame:
    """Add binary ``features`` from the ``terms`` array. Feature hashing bounds model size without dropping terms."""
    return HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    ).transform(df)
