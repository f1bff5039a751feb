"""Rasterisation and point-in-polygon joins for territory polygons.

Containment uses the even-odd rule, so winding order, unclosed rings and self-intersections need no repair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.operators.skew import salt_join_inputs
from leadgrid.session import get_parallelism
from leadgrid.sources.scratch import materialize
from leadgrid.spatial.points import select_valid_locations

# Points are joined to polygons by tile. Tiles are short to limit the edges per tile, and wide to limit the tile count.
TILE_HEIGHT_M, TILE_WIDTH_M = 1_000, 4_000


def extract_polygon_edges(territories: DataFrame, *columns: str) -> DataFrame:
    """Return one row ``(x1, y1, x2, y2)`` with ``y1 < y2`` per edge of each valid boundary.

    Horizontal edges are dropped because they never cross a horizontal ray.
    """
    boundary = F.col("boundary")
    has_valid_vertices = F.forall(
        boundary,
        lambda vertex: hexgrid.is_valid_coordinate(F.get(vertex, 1), F.get(vertex, 0))
        & (F.size(vertex) == 2),
    )

    def project_vertex(vertex: Column) -> Column:
        return F.struct(
            hexgrid.to_y(F.get(vertex, 1)).alias("y"),
            hexgrid.to_x(F.get(vertex, 0)).alias("x"),
        )

    def build_edge(vertex: Column, index: Column) -> Column:
        endpoints = project_vertex(vertex), project_vertex(
            F.get(boundary, (index + 1) % F.size(boundary))
        )
        return F.struct(
            F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
        )

    return (
        territories.filter((F.size(boundary) >= 3) & has_valid_vertices)
        .select("territory_id", *columns, F.inline(F.transform(boundary, build_edge)))
        .selectExpr(
            "territory_id",
            *columns,
            "low.x AS x1",
            "low.y AS y1",
            "high.x AS x2",
            "high.y AS y2",
        )
        .filter("y1 < y2")
    )


def _get_intersection_x(edge: Column, y: Column) -> Column:
    """Return the x coordinate where an edge crosses the scanline at ``y``, or null. The upper endpoint is excluded."""
    return F.when(
        (edge.y1 <= y) & (y < edge.y2),
        edge.x1 + (y - edge.y1) * (edge.x2 - edge.x1) / (edge.y2 - edge.y1),
    )


def compute_cell_spans(territories: DataFrame) -> DataFrame:
    """Return the cells whose centre is inside a territory, as spans ``(territory_id, r, block_q, first_q, last_q)``.

    Uses a scanline fill: each grid row is split at its edge intersections, and alternate intervals are inside.
    Cost scales with boundary length, and no group is larger than one boundary. Spans are split at block
    boundaries, so a large territory becomes many small rows.
    """
    r, crossings = F.col("r"), F.col("crossings")
    candidate_rows = hexgrid.explode_range(
        F.floor(F.col("y1") / hexgrid.ROW_HEIGHT_M),
        F.ceil(F.col("y2") / hexgrid.ROW_HEIGHT_M),
    )
    intersection_x = _get_intersection_x(
        F.struct("x1", "y1", "x2", "y2"), hexgrid.centre_y(r)
    )
    first_q = F.col("first_q")
    last_q = F.col("last_q")
    block_start = F.col("block_q") * hexgrid.BLOCK_CELLS
    intersections = (
        extract_polygon_edges(territories)
        .withColumn("r", candidate_rows)
        .select(
            "territory_id",
            r,
            F.ceil(intersection_x / hexgrid.CELL_WIDTH_M - r / 2).alias("next_q"),
        )
    )
    return (
        intersections.repartition(
            get_parallelism(intersections.sparkSession), "territory_id", "r"
        )
        .groupBy("territory_id", "r")
        .agg(F.sort_array(F.collect_list("next_q")).alias("crossings"))
        .select("*", F.posexplode(crossings).alias("position", "first_q"))
        .filter("position % 2 = 0")
        .withColumn("last_q", F.get(crossings, F.col("position") + 1) - 1)
        .filter(first_q <= last_q)
        .withColumn(
            "block_q",
            hexgrid.explode_range(hexgrid.block(first_q), hexgrid.block(last_q)),
        )
        .select(
            "territory_id",
            "r",
            "block_q",
            F.greatest(first_q, block_start).alias("first_q"),
            F.least(last_q, block_start + hexgrid.BLOCK_CELLS - 1).alias("last_q"),
        )
    )


def build_edge_bands(territories: DataFrame, band_height: float) -> DataFrame:
    """Split each territory into horizontal bands, collecting the overlapping ``edges`` and their x extent."""
    bands = hexgrid.explode_range(
        F.floor(F.col("y1") / band_height), F.floor(F.col("y2") / band_height)
    )
    return (
        extract_polygon_edges(territories, "territory_name")
        .withColumn("band", bands)
        .groupBy("territory_id", "territory_name", "band")
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
        )
    )


def contains_point(x: Column, y: Column) -> Column:
    """Test containment by ray casting against a :func:`build_edge_bands` row; ``y`` must lie within the row's band."""
    eastward_crossings = F.size(
        F.filter("edges", lambda edge: _get_intersection_x(edge, y) > x)
    )
    return x.between(F.col("west"), F.col("east")) & (eastward_crossings % 2 == 1)


def territory_leads(territories: DataFrame, leads: DataFrame) -> DataFrame:
    """Left join each lead with a valid location to every territory that contains it.

    A lead is tested only against the territories that overlap its tile, using only the edges in its band.
    """
    column_indices = hexgrid.explode_range(
        F.floor(F.col("west") / TILE_WIDTH_M), F.floor(F.col("east") / TILE_WIDTH_M)
    )
    tiles = build_edge_bands(territories, TILE_HEIGHT_M).withColumn(
        "column", column_indices
    )
    x, y = F.col("x"), F.col("y")
    points = materialize(select_valid_locations(leads, "priority_tier", "has_phone"))
    points = points.withColumns(
        {"column": F.floor(x / TILE_WIDTH_M), "band": F.floor(y / TILE_HEIGHT_M)}
    )
    points, tiles, join_keys = salt_join_inputs(
        points, tiles, ["column", "band"], spread_by=["place_id"]
    )
    key_aliases = {key: f"{key}_of_lead" for key in join_keys}
    tile_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    assigned = points.withColumnsRenamed(key_aliases).join(
        tiles, [*tile_conditions, contains_point(x, y)], "left"
    )
    return assigned.select(
        "place_id", "territory_id", "territory_name", "priority_tier", "has_phone"
    )
