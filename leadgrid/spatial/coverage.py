"""Cell assignment, search coverage and density metrics for leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.functions.scoring import is_high_priority
from leadgrid.operators.skew import top_per_group
from leadgrid.settings import BUSINESS_TYPES, MAX_RESULTS, SEARCH_RADIUS_M
from leadgrid.sources.scratch import materialize
from leadgrid.spatial.points import (
    has_valid_location,
    select_valid_locations,
    with_cell,
    with_position,
)
from leadgrid.spatial.proximity import join_within_radius


def _get_cell_centres(cells: DataFrame) -> DataFrame:
    return with_position(cells, "lat", "lng").selectExpr(
        "cell_id", "x AS centre_x", "y AS centre_y"
    )


def place_cells(leads: DataFrame) -> DataFrame:
    """Return each lead's cell, the cell centre and the distance to it, or nulls if the location is invalid."""
    masked_leads = leads.withColumns(
        {
            name: F.when(has_valid_location(), F.col(name))
            for name in ("latitude", "longitude")
        }
    )
    q, r = F.col("q"), F.col("r")
    lat, lng = hexgrid.centre(q, r)
    return with_cell(with_position(masked_leads, "latitude", "longitude")).select(
        "place_id",
        hexgrid.cell_id(q, r).alias("cell_id"),
        lat.alias("center_lat"),
        lng.alias("center_lng"),
        F.col("distance").alias("distance_m"),
    )


def radius_search(
    cells: DataFrame, places: DataFrame, radius: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Join each cell to all places within ``radius`` of its centre."""
    pairs = join_within_radius(
        materialize(select_valid_locations(places, "business_type")),
        _get_cell_centres(cells),
        radius,
        spread_by="place_id",
    )
    return pairs.select("cell_id", "place_id", "business_type", "distance_m")


def nearby_places(
    cells: DataFrame, places: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Simulate a search over known places, returning the nearest ``limit`` per cell and business type."""
    in_range = materialize(
        radius_search(
            cells, places.filter(F.col("business_type").isin(*BUSINESS_TYPES))
        )
    )
    order = [F.asc("distance_m"), F.asc("place_id")]
    nearest = top_per_group(in_range, ["cell_id", "business_type"], order, limit)
    return nearest.selectExpr(
        "cell_id",
        "business_type",
        "rank AS nearness_rank",
        "place_id",
        "distance_m",
        "group_size AS in_range",
    )


def coverage_audit(
    cells: DataFrame, leads: DataFrame, radius: float = SEARCH_RADIUS_M
) -> DataFrame:
    """For each cell containing leads, count the leads covered by zero, one or multiple search circles."""
    circle_count = F.col("circles")
    lead_coverage = (
        join_within_radius(
            materialize(with_cell(select_valid_locations(leads))),
            _get_cell_centres(cells),
            radius,
            "left",
            spread_by="place_id",
        )
        .groupBy("place_id", "q", "r")
        .agg(F.count("cell_id").alias("circles"))
    )
    counts = lead_coverage.groupBy(
        hexgrid.cell_id(F.col("q"), F.col("r")).alias("cell_id")
    ).agg(
        F.count("*").alias("total_leads"),
        F.count_if(circle_count == 0).alias("unreached"),
        F.count_if(circle_count == 1).alias("reached_once"),
        F.count_if(circle_count > 1).alias("reached_more"),
        F.sum(F.greatest(circle_count - 1, F.lit(0))).alias("surplus_hits"),
    )
    audited = counts.join(
        cells.select("cell_id", F.lit(True).alias("planned")), "cell_id", "left"
    ).fillna(False)
    return audited.select("cell_id", "planned", *counts.columns[1:])


def lead_density(leads: DataFrame) -> DataFrame:
    """Count leads in each cell and its grid disk, pre-aggregating per cell before exploding to neighbours."""
    is_callable_high_priority = F.col("has_phone") & is_high_priority()
    cell_counts = (
        with_cell(select_valid_locations(leads, "has_phone", "priority_tier"))
        .groupBy("q", "r")
        .agg(
            F.count("*").alias("leads"),
            F.count_if("has_phone").alias("callable"),
            F.count_if(is_callable_high_priority).alias("callable_high"),
        )
    )
    return (
        cell_counts.select("*", hexgrid.explode_offsets(hexgrid.DISK_OFFSETS))
        .groupBy(hexgrid.cell_id(F.expr("q + dq"), F.expr("r + dr")).alias("cell_id"))
        .agg(
            F.sum(F.expr("if(dq = 0 AND dr = 0, leads, 0)")).alias("own_leads"),
            *(
                F.sum(metric).alias(f"disk_{metric}")
                for metric in ("leads", "callable", "callable_high")
            ),
        )
    )
