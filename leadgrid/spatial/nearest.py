"""Nearest-neighbour enrichment of leads: hub assignment and area name imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.quality.suites import detect_row_defects
from leadgrid.sources.scratch import materialize
from leadgrid.spatial.points import select_valid_locations, filter_valid_hubs
from leadgrid.spatial.proximity import find_nearest_within_radius

HUB_SEARCH_RADIUS_M = 20_000.0
DONOR_SEARCH_RADIUS_M = 500.0


def nearest_hub(
    hubs: DataFrame, leads: DataFrame, radius: float = HUB_SEARCH_RADIUS_M
) -> DataFrame:
    """Return the nearest hub within ``radius`` metres, or nulls, for each callable lead with a valid location."""
    points = materialize(
        select_valid_locations(leads.filter("has_phone"), "priority_tier")
    )
    nearest = find_nearest_within_radius(
        points, filter_valid_hubs(hubs).withColumnRenamed("hub_id", "target_id"), radius
    )
    return points.join(nearest, "place_id", "left").selectExpr(
        "place_id", "target_id AS hub_id", "distance_m", "priority_tier"
    )


def area_repair(leads: DataFrame, radius: float = DONOR_SEARCH_RADIUS_M) -> DataFrame:
    """For each geolocated lead with an invalid area, return the nearest valid area within ``radius``, or nulls."""
    has_valid_area = (
        F.size(detect_row_defects(["missing_area", "generic_area", "short_area"])) == 0
    )
    points = materialize(
        select_valid_locations(leads, "area").withColumn("sound", has_valid_area)
    )
    invalid_leads = points.filter("NOT sound").withColumnRenamed("area", "old_area")
    donors = points.filter("sound").withColumnsRenamed(
        {"place_id": "target_id", "area": "new_area"}
    )
    imputed_areas = find_nearest_within_radius(invalid_leads, donors, radius).join(
        donors.select("target_id", "new_area"), "target_id"
    )
    return invalid_leads.join(imputed_areas, "place_id", "left").selectExpr(
        "place_id", "old_area", "new_area", "target_id AS donor_place_id", "distance_m"
    )
