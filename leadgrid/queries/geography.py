"""Jobs for geospatial lead analysis and duplicate listing detection."""

from pyspark.sql import DataFrame, SparkSession

from leadgrid.history.latest import get_latest_per_place
from leadgrid.operators import similar_names
from leadgrid.queries.defaults import read_current_leads, read_leads_with_coordinates
from leadgrid.sources.inputs import read_input, read_inputs
from leadgrid.spatial import clusters, coverage, nearest, polygons, spherical


def place_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lead to its hexagonal grid cell."""
    return coverage.place_cells(read_leads_with_coordinates(spark, data_dir))


def spherical_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every lead, hub and territory on the H3 grid at resolution 8."""
    return spherical.cell_index(
        read_leads_with_coordinates(spark, data_dir),
        *read_inputs(spark, data_dir, "hubs", "territories")
    )


def global_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that would be missed even if every H3 cell were searched."""
    return spherical.unreachable_leads(read_leads_with_coordinates(spark, data_dir))


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each planned cell to all leads within its 500 m search radius."""
    leads = read_leads_with_coordinates(spark, data_dir, "business_type")
    return coverage.radius_search(read_input(spark, data_dir, "search_cells"), leads)


def nearby_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest known places per planned cell and business type."""
    cells, sightings = read_inputs(spark, data_dir, "search_cells", "sightings")
    return coverage.nearby_places(cells, get_latest_per_place(sightings))


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each cell that are covered by zero, one or multiple search circles."""
    return coverage.coverage_audit(
        read_input(spark, data_dir, "search_cells"),
        read_leads_with_coordinates(spark, data_dir),
    )


def lead_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each cell and in its ring of neighbouring cells."""
    return coverage.lead_density(
        read_leads_with_coordinates(spark, data_dir, "has_phone", "priority_tier")
    )


def territory_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lead to the sales territories that contain it."""
    leads = read_leads_with_coordinates(spark, data_dir, "has_phone", "priority_tier")
    return polygons.territory_leads(read_input(spark, data_dir, "territories"), leads)


def nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each callable lead to the nearest sales hub within 20 km."""
    leads = read_leads_with_coordinates(spark, data_dir, "has_phone", "priority_tier")
    return nearest.nearest_hub(read_input(spark, data_dir, "hubs"), leads)


def area_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing area from the nearest lead with a known area."""
    return nearest.area_repair(read_leads_with_coordinates(spark, data_dir, "area"))


def lead_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of leads that a salesperson can cover on foot."""
    return clusters.lead_hotspots(read_leads_with_coordinates(spark, data_dir))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby listings that share a phone number or name."""
    return clusters.duplicate_listing_clusters(
        read_leads_with_coordinates(spark, data_dir, "name", "phone_clean")
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of leads in the same pincode with near-duplicate names."""
    return similar_names.similar_name_pairs(
        read_current_leads(spark, data_dir, "place_id", "pincode", "name")
    )
