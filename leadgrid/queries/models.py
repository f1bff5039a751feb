"""Jobs that train ML models on the input tables. Supervised models log their holdout score."""

from pyspark.sql import DataFrame, SparkSession

from leadgrid.history.latest import get_latest_per_place
from leadgrid.models import zones
from leadgrid.models.business_type import classify_business_types
from leadgrid.models.footfall import estimate_footfall
from leadgrid.models.load_volume import score_load_volumes
from leadgrid.queries.defaults import read_leads_with_coordinates
from leadgrid.sources.inputs import read_input


def business_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the business type of each place in the holdout set from its name."""
    return classify_business_types(
        get_latest_per_place(read_input(spark, data_dir, "sightings"))
    ).predictions


def footfall_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log-scale review counts for places without reviews and for the holdout set."""
    return estimate_footfall(
        get_latest_per_place(read_input(spark, data_dir, "sightings"))
    ).predictions


def sales_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster callable leads into twelve compact sales zones."""
    return zones.assign_sales_zones(
        read_leads_with_coordinates(spark, data_dir, "has_phone")
    )


def row_count_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily load against the row count predicted from the trend and day of week."""
    return score_load_volumes(read_input(spark, data_dir, "sightings"))
