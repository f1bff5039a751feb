"""Global hexagonal grid (H3) indexing at resolution 8, for archives keyed by H3 cell id.

A cell is represented as an icosahedron ``face`` with axial coordinates ``q`` and ``r``, computed entirely with column
expressions. Planning, landing and loading accept these cells in the same way as planar grid cells.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.functions.evaluation import pushdown_barrier
from leadgrid.session import repartition_by_hash
from leadgrid.settings import SEARCH_RADIUS_M
from leadgrid.sources.scratch import materialize
from leadgrid.spatial import icosahedron
from leadgrid.spatial.points import (
    has_valid_location,
    filter_valid_hubs,
    with_cell,
    with_position,
)
from leadgrid.spatial.polygons import build_edge_bands, contains_point
from leadgrid.spatial.tiling import explode_disk_offsets

RESOLUTION = 8
EARTH_RADIUS_M = 6_371_007
# A square with this side length, centred on a cell, fits inside even the smallest cell.
PROBE_SPACING_M = 400

# H3 index layout: mode, resolution and base cell, then 15 octal digits, with unused digits set to 7.
# _CHILD_DIGITS lists the digits for the children at 0, 60, 120, 180, 240 and 300 degrees.
_ID_HEADER = (1 << 59) | (RESOLUTION << 52)
_BASE_CELL_SHIFT = 45
_ID_DIGITS = 15
_CHILD_DIGITS = "462315"

_CELLS_PER_BASE_STEP = 7 ** (RESOLUTION // 2)
# Scales a face's lattice to match the planar grid, so that the planar cell rounding can be reused.
_PLANE_UNITS = hexgrid.CELL_WIDTH_M * _CELLS_PER_BASE_STEP / icosahedron.BASE_STEP


def point_cells(points: DataFrame) -> DataFrame:
    """Replace each row's ``lat`` and ``lng`` with the ``cell_id`` and centre of its cell."""
    return _with_cell_id(_with_centre(_project_to_grid(points)))


def hub_cells(hubs: DataFrame) -> DataFrame:
    """Return ``hub_id``, ``steps``, ``cell_id`` and centre for every cell within each hub's rings."""
    disks = explode_disk_offsets(
        _project_to_grid(
            filter_valid_hubs(hubs).select("hub_id", "rings", "lat", "lng")
        )
    )
    grid_distance = hexgrid.hex_distance(F.col("dq"), F.col("dr")).cast("int")
    cells = disks.select(
        "hub_id",
        grid_distance.alias("steps"),
        "face",
        F.expr("q + dq AS q"),
        F.expr("r + dr AS r"),
    )
    # Going halfway around an icosahedron vertex takes three face crossings.
    for _ in range(3):
        cells = _wrap_to_adjacent_faces(cells)
    cells_on_face = _with_cell_id(
        _with_centre(cells.filter(F.size(_get_crossed_edges()) == 0))
    )
    return cells_on_face.groupBy("hub_id", "cell_id").agg(
        *(F.min(name).alias(name) for name in ("lat", "lng", "steps"))
    )


def territory_cells(territories: DataFrame) -> DataFrame:
    """Return ``territory_id``, ``cell_id`` and centre for every cell whose centre lies in a territory.

    Territories are sampled on a square grid. A cell is emitted only by the sample whose square contains its centre,
    so the output needs no deduplication.
    """
    column_indices = hexgrid.explode_range(
        F.floor(F.col("west") / PROBE_SPACING_M),
        F.floor(F.col("east") / PROBE_SPACING_M),
    )
    samples = (
        repartition_by_hash(
            build_edge_bands(territories, PROBE_SPACING_M), "territory_id", "band"
        )
        .withColumn("column", column_indices)
        .withColumn(
            "lat",
            F.least(
                F.greatest(
                    hexgrid.to_lat((F.col("band") + 0.5) * PROBE_SPACING_M), F.lit(-90)
                ),
                F.lit(90),
            ),
        )
        .withColumn("lng", hexgrid.to_lng((F.col("column") + 0.5) * PROBE_SPACING_M))
    )
    x, y = F.col("x"), F.col("y")
    is_in_sample_square = (F.floor(x / PROBE_SPACING_M) == F.col("column")) & (
        F.floor(y / PROBE_SPACING_M) == F.col("band")
    )
    contained_cells = with_position(
        _with_centre(_project_to_grid(samples)), "lat", "lng"
    ).filter(is_in_sample_square & contains_point(x, y))
    return _with_cell_id(contained_cells).select(
        "territory_id", "cell_id", "lat", "lng"
    )


def cell_index(leads: DataFrame, hubs: DataFrame, territories: DataFrame) -> DataFrame:
    """Union the cells of all leads, hubs and territories into one table, tagged by ``source``."""
    points = leads.filter(has_valid_location()).selectExpr(
        "place_id", "latitude AS lat", "longitude AS lng"
    )

    def tag_source(source: str, cells: DataFrame, id_col: str) -> DataFrame:
        return cells.select(
            F.lit(source).alias("source"),
            F.col(id_col).cast("string").alias("source_id"),
            "cell_id",
            "lat",
            "lng",
        )

    return (
        tag_source("lead", point_cells(points), "place_id")
        .union(tag_source("hub", hub_cells(hubs), "hub_id"))
        .union(tag_source("territory", territory_cells(territories), "territory_id"))
    )


def unreachable_leads(leads: DataFrame, radius: float = SEARCH_RADIUS_M) -> DataFrame:
    """Return the leads farther than ``radius`` from every cell centre, with the nearest cell and its distance.

    H3 cells vary in size, and the corners of the larger ones lie outside every search circle.
    """
    points = leads.filter(has_valid_location()).select(
        "place_id", "latitude", "longitude"
    )
    centre_distance = _great_circle_distance(
        *map(F.col, ("latitude", "longitude", "lat", "lng"))
    )
    assigned = _with_centre(
        _project_to_grid(points.selectExpr("*", "latitude AS lat", "longitude AS lng"))
    )
    candidate_leads = materialize(
        assigned.filter(centre_distance > radius).select(*points.columns)
    )
    nearby_cells = hub_cells(
        candidate_leads.selectExpr(
            "place_id AS hub_id", "latitude AS lat", "longitude AS lng", "1 AS rings"
        )
    )
    return (
        candidate_leads.join(nearby_cells, F.col("place_id") == F.col("hub_id"))
        .groupBy(*points.columns)
        .agg(
            F.min(F.struct(centre_distance.alias("distance_m"), "cell_id")).alias(
                "nearest"
            )
        )
        .select(*points.columns, "nearest.cell_id", "nearest.distance_m")
        .filter(F.col("distance_m") > radius)
    )


def _great_circle_distance(
    lat: Column, lng: Column, other_lat: Column, other_lng: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    return (
        F.asin(
            F.sqrt(
                haversine(lat - other_lat)
                + cos_lat_product * haversine(lng - other_lng)
            )
        )
        * 2
        * EARTH_RADIUS_M
    )


def _table(entries: list, element_type: str) -> Column:
    """Build a constant array column, which Spark evaluates once during query planning."""
    return F.from_json(F.lit(json.dumps(entries)), f"array<{element_type}>")


def _face_axes() -> Column:
    axes = [
        icosahedron.face_axes(face).tolist() for face in range(len(icosahedron.FACES))
    ]
    return _table(axes, "array<array<double>>")[F.col("face")]


def _project_to_grid(points: DataFrame) -> DataFrame:
    """Replace ``lat`` and ``lng`` with ``face``, ``q`` and ``r`` by gnomonic projection onto the nearest face."""
    passthrough_cols = [name for name in points.columns if name not in ("lat", "lng")]
    centres = (icosahedron.face_axes(face)[0] for face in range(len(icosahedron.FACES)))
    dot_products_sql = ", ".join(
        f"struct({x}D * px + {y}D * py + {z}D * pz, {face} AS face)"
        for face, (x, y, z) in enumerate(centres)
    )
    local_z, local_x, local_y = (
        F.expr(f"axes[{axis}][0] * px + axes[{axis}][1] * py + axes[{axis}][2] * pz")
        for axis in range(3)
    )
    projected = (
        points.selectExpr(
            *passthrough_cols,
            "cos(radians(lat)) * cos(radians(lng)) AS px",
            "cos(radians(lat)) * sin(radians(lng)) AS py",
            "sin(radians(lat)) AS pz",
        )
        .withColumn("face", F.expr(f"greatest({dot_products_sql}).face"))
        .withColumn("axes", _face_axes())
        .select(
            *passthrough_cols,
            "face",
            (local_x / local_z * _PLANE_UNITS).alias("x"),
            (local_y / local_z * _PLANE_UNITS).alias("y"),
        )
    )
    return with_cell(projected).select(*passthrough_cols, "face", "q", "r")


def _with_centre(cells: DataFrame) -> DataFrame:
    """Add the ``lat`` and ``lng`` of each cell's centre. Cells must lie within their face."""
    x = hexgrid.centre_x(F.col("q"), F.col("r")) / _PLANE_UNITS
    y = hexgrid.centre_y(F.col("r")) / _PLANE_UNITS
    axes = F.col("axes")
    px, py, pz = (
        axes[0][index] + axes[1][index] * x + axes[2][index] * y for index in range(3)
    )
    centre = F.struct(
        F.degrees(F.atan2(pz, hexgrid.length(px, py))).alias("lat"),
        F.degrees(F.atan2(py, px)).alias("lng"),
    )
    return (
        cells.withColumn("axes", _face_axes())
        .withColumn("centre", pushdown_barrier(centre))
        .select(*cells.columns, "centre.*")
    )


def _with_cell_id(cells: DataFrame) -> DataFrame:
    """Replace ``face``, ``q`` and ``r`` with ``cell_id``, traversing up to the base cell two resolutions at a time."""
    descendants = _table(
        icosahedron.build_descendant_lookup(), "struct<q:bigint,r:bigint,path:string>"
    )
    ancestors = cells.withColumn("path", F.lit(""))
    for _ in range(RESOLUTION // 2):
        ancestors = ancestors.withColumn(
            "step", descendants[F.expr("pmod(q, 7) * 7 + pmod(r, 7)")]
        ).withColumns(
            {
                "q": F.expr("(q - step.q) div 7"),
                "r": F.expr("(r - step.r) div 7"),
                "path": F.expr("step.path || path"),
            }
        )
    base_cells = _table(
        icosahedron.base_cells(), "struct<number:bigint,turns:array<int>>"
    )
    rotations_sql = "base.turns[int(left(trim(LEADING '0' FROM path) || '0', 1))]"
    digits_sql = f"translate(path, '123456', substr('{_CHILD_DIGITS * 2}', {rotations_sql} + 1, 6))"
    digit_bits_sql = f"bigint(conv(rpad({digits_sql}, {_ID_DIGITS}, '7'), 8, 10))"
    index_sql = (
        f"{_ID_HEADER} + shiftleft(base.number, {_BASE_CELL_SHIFT}) + {digit_bits_sql}"
    )
    return (
        ancestors.withColumn(
            "base", base_cells[F.expr("face * 25 + (q + 2) * 5 + r + 2")]
        )
        .withColumn("cell_id", F.expr(f"lower(hex({index_sql}))"))
        .drop("face", "q", "r", "path", "step", "base")
    )


def _get_crossed_edges() -> Column:
    """Return the indices of the face edges that a position lies beyond."""
    normal_projections = ("q + 2 * r", "-2 * q - r", "q - r")
    return F.array_compact(
        F.array(
            *(
                F.when(F.expr(sql) > 2 * _CELLS_PER_BASE_STEP, edge)
                for edge, sql in enumerate(normal_projections)
            )
        )
    )


def _wrap_to_adjacent_faces(cells: DataFrame) -> DataFrame:
    """Transform positions beyond an edge onto the adjacent face; a position beyond two edges yields a row for each."""
    face_transforms = _table(
        icosahedron.build_face_transforms(),
        "struct<face:int,turn:struct<q:int,r:int>,shift:struct<q:int,r:int>>",
    )
    transform_exprs = {
        "face": "way.face",
        "q": f"q * way.turn.q - r * way.turn.r + way.shift.q * {_CELLS_PER_BASE_STEP}",
        "r": f"q * way.turn.r + r * (way.turn.q + way.turn.r) + way.shift.r * {_CELLS_PER_BASE_STEP}",
    }
    return (
        cells.withColumn("edge", F.explode_outer(_get_crossed_edges()))
        .withColumn("way", face_transforms[F.expr("face * 3 + edge")])
        .withColumns(
            {
                name: F.coalesce(F.expr(sql), name)
                for name, sql in transform_exprs.items()
            }
        )
        .drop("edge", "way")
    )
