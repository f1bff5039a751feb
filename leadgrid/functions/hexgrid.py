"""Planar hexagonal grid geometry.

Degrees are projected linearly to metres around 16 N, 82 E, the centre of the sales region; within the region,
the east-west distance error is under 2%. A cell has axial coordinates ``(q, r)`` and the id ``q_r``.
Cells with the same ``r`` form a row from west to east.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGIN_LNG, ORIGIN_LAT = 82.0, 16.0
METRES_PER_LNG = 107_000.0
METRES_PER_LAT = 111_000.0
EDGE_M = 461.0
CELL_WIDTH_M = EDGE_M * math.sqrt(3)
ROW_HEIGHT_M = EDGE_M * 1.5
BLOCK_CELLS = 64

# Using only the three forward offsets visits each pair of adjacent cells exactly once.
FORWARD_OFFSETS = ((1, 0), (0, 1), (-1, 1))
NEIGHBOUR_OFFSETS = (*FORWARD_OFFSETS, *((-dq, -dr) for dq, dr in FORWARD_OFFSETS))
DISK_OFFSETS = ((0, 0), *NEIGHBOUR_OFFSETS)


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check whether both coordinates are non-null and in range. Never returns null."""
    return (lat.between(-90, 90) & lng.between(-180, 180)).eqNullSafe(True)


def to_x(lng: Column) -> Column:
    """Convert longitude to metres east of the origin."""
    return (lng - ORIGIN_LNG) * METRES_PER_LNG


def to_y(lat: Column) -> Column:
    """Convert latitude to metres north of the origin."""
    return (lat - ORIGIN_LAT) * METRES_PER_LAT


def to_lng(x: Column) -> Column:
    """Convert ``x`` to longitude; the inverse of :func:`to_x`."""
    return x / METRES_PER_LNG + ORIGIN_LNG


def to_lat(y: Column) -> Column:
    """Convert ``y`` to latitude; the inverse of :func:`to_y`."""
    return y / METRES_PER_LAT + ORIGIN_LAT


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of the vector ``(dx, dy)``."""
    return F.sqrt(dx * dx + dy * dy)


def centre_x(q: Column, r: Column) -> Column:
    """Return the x coordinate of a cell's centre, in metres east of the origin."""
    return (q + r / 2) * CELL_WIDTH_M


def centre_y(r: Column) -> Column:
    """Return the y coordinate of the cell centres in a row, in metres north of the origin."""
    return r * ROW_HEIGHT_M


def centre(q: Column, r: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cell's centre, aliased as ``lat`` and ``lng``."""
    return to_lat(centre_y(r)).alias("lat"), to_lng(centre_x(q, r)).alias("lng")


def cell_id(q: Column, r: Column) -> Column:
    """Build the cell id, or return null if either coordinate is null."""
    return F.concat(q.cast("string"), F.lit("_"), r.cast("string"))


def parse_axial_coords(cell: Column) -> dict[str, Column]:
    """Parse ``q`` and ``r`` from a cell id. Both are null unless the id is two integers of at most nine digits."""
    pattern = r"\A(-?[0-9]{1,9})_(-?[0-9]{1,9})\z"
    return {
        name: F.regexp_extract(cell, pattern, group).try_cast("long")
        for name, group in (("q", 1), ("r", 2))
    }


def block(coordinate: Column) -> Column:
    """Return the map block index of an axial coordinate along one axis."""
    return F.floor(coordinate / BLOCK_CELLS).cast("int")


def nearest_cell(x: Column, y: Column) -> Column:
    """Return the cell containing a point as a ``(distance, q, r)`` struct, breaking ties by lowest q, then lowest r.

    The nearest centre is always in the row directly below or directly above the point.
    """

    def nearest_in_row(r: Column) -> Column:
        q = F.ceil(x / CELL_WIDTH_M - r / 2 - 0.5)
        distance = length(x - centre_x(q, r), y - centre_y(r))
        return F.struct(distance.alias("distance"), q.alias("q"), r.alias("r"))

    row_below = F.floor(y / ROW_HEIGHT_M)
    return F.least(nearest_in_row(row_below), nearest_in_row(row_below + 1))


def hex_distance(dq: Column, dr: Column) -> Column:
    """Return the grid distance, in steps, between two cells offset by ``(dq, dr)``."""
    return F.greatest(F.abs(dq), F.abs(dr), F.abs(dq + dr))


def explode_offsets(offsets: Iterable[tuple[int, int]]) -> Column:
    """Generate one ``(dq, dr)`` row per offset."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr"))
                for dq, dr in offsets
            )
        )
    )


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
