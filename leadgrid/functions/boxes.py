"""Planar bounding boxes, represented as structs of ``west``, ``east``, ``south`` and ``north``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadgrid.functions.hexgrid import length

# Well above the floating-point error of a squared distance within the region.
_TOLERANCE_M2 = 1e-3


def bounding_box() -> Column:
    """Aggregate a group's ``x`` and ``y`` into a bounding box."""
    return F.expr(
        "struct(min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north)"
    )


def point_box(x: str, y: str) -> Column:
    """Return the zero-area bounding box of a single point."""
    return F.expr(f"struct({x} AS west, {x} AS east, {y} AS south, {y} AS north)")


def min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the minimum distance between a point in ``box_a`` and a point in ``box_b``."""
    dx = F.greatest(box_a.west - box_b.east, box_b.west - box_a.east, F.lit(0.0))
    dy = F.greatest(box_a.south - box_b.north, box_b.south - box_a.north, F.lit(0.0))
    return length(dx, dy)


def max_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the maximum distance between a point in ``box_a`` and a point in ``box_b``."""
    dx = F.greatest(box_a.east - box_b.west, box_b.east - box_a.west)
    dy = F.greatest(box_a.north - box_b.south, box_b.north - box_a.south)
    return length(dx, dy)


def is_box_closer_to(box: Column, point_a: Column, point_b: Column) -> Column:
    """Check whether the entire box is closer to ``point_a`` than to ``point_b``, by more than the tolerance.

    Both points are ``(x, y)`` structs. Only the corner furthest in the direction from A to B needs testing.
    """
    x = F.when(point_b.x > point_a.x, box.east).otherwise(box.west)
    y = F.when(point_b.y > point_a.y, box.north).otherwise(box.south)
    return (x - point_a.x) ** 2 + (y - point_a.y) ** 2 + _TOLERANCE_M2 < (
        x - point_b.x
    ) ** 2 + (y - point_b.y) ** 2
