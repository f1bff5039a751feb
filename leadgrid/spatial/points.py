"""Coordinate validation, planar projection and cell assignment for places and hubs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.functions.evaluation import pushdown_barrier


def has_valid_location() -> Column:
    """Check that a place has an id and valid coordinates other than (0, 0), a common placeholder for missing data."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        F.isnotnull("place_id")
        & hexgrid.is_valid_coordinate(latitude, longitude)
        & ((latitude != 0) | (longitude != 0))
    )


def with_position(df: DataFrame, lat_col: str, lng_col: str) -> DataFrame:
    """Add the planar coordinates ``x`` and ``y``."""
    return df.withColumns(
        {"x": hexgrid.to_x(F.col(lng_col)), "y": hexgrid.to_y(F.col(lat_col))}
    )


def select_valid_locations(places: DataFrame, *columns: str) -> DataFrame:
    """Select ``place_id``, ``x``, ``y`` and any extra ``columns`` for places with a valid location."""
    return with_position(
        places.filter(has_valid_location()), "latitude", "longitude"
    ).select("place_id", "x", "y", *columns)


def filter_valid_hubs(hubs: DataFrame) -> DataFrame:
    """Filter to hubs with valid coordinates and add ``x`` and ``y``."""
    return with_position(
        hubs.filter(hexgrid.is_valid_coordinate(F.col("lat"), F.col("lng"))),
        "lat",
        "lng",
    )


def with_cell(points: DataFrame) -> DataFrame:
    """Add ``q`` and ``r`` of the cell containing each point, and the ``distance`` to that cell's centre."""
    assigned = points.withColumn(
        "_cell", pushdown_barrier(hexgrid.nearest_cell(F.col("x"), F.col("y")))
    )
    return assigned.select(*points.columns, "_cell.*")
