"""Planar distance joins, implemented as equi-joins on square tiles."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.boxes import (
    bounding_box,
    max_box_distance,
    min_box_distance,
    is_box_closer_to,
    point_box,
)
from leadgrid.functions.hexgrid import explode_range, length
from leadgrid.operators.skew import first_per_key, salt_join_inputs, salted_join
from leadgrid.sources.scratch import materialize

TILE_COLUMNS = ["tile_x", "tile_y"]
# Nearest-neighbour search splits tiles by at least SUBDIVISION_FACTOR per axis until a point has about this many candidates.
CANDIDATE_THRESHOLD = 64
SUBDIVISION_FACTOR = 4

_SUBTILE_COLUMNS = ["part_x", "part_y"]
_TARGET_COLUMNS = ["target_id", "centre_x", "centre_y"]


def with_tile(points: DataFrame, tile_size: float) -> DataFrame:
    """Add the coordinates of the tile containing each point ``(x, y)``."""
    return points.withColumns(
        {
            name: F.floor(F.col(axis) / tile_size)
            for name, axis in zip(TILE_COLUMNS, "xy", strict=True)
        }
    )


def _assign_join_tiles(
    points: DataFrame, centres: DataFrame, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Assign each point to its tile and replicate each centre to the four tiles its circle can overlap."""
    tile_size = 2 * radius
    for name, axis in zip(
        TILE_COLUMNS, (F.col("centre_x"), F.col("centre_y")), strict=True
    ):
        first_tile = F.floor((axis - radius) / tile_size)
        last_tile = F.floor((axis + radius) / tile_size)
        centres = centres.withColumn(name, explode_range(first_tile, last_tile))
    return with_tile(points, tile_size), centres


def join_within_radius(
    points: DataFrame,
    centres: DataFrame,
    radius: float,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join each point ``(x, y)`` to every centre ``(centre_x, centre_y)`` within ``radius``, adding ``distance_m``.

    ``centres`` is replicated, so it should be the smaller side. Both join inputs come directly from a shuffle,
    which lets adaptive query execution split tiles that are skewed by byte size. If each point matches many
    centres, set ``spread_by`` to a column of ``points`` to salt skewed tiles based on their row count.
    """
    tiled_points, tiled_centres = _assign_join_tiles(points, centres, radius)
    join_keys = TILE_COLUMNS
    if spread_by:
        tiled_points, tiled_centres, join_keys = salt_join_inputs(
            tiled_points, tiled_centres, join_keys, spread_by=[spread_by]
        )
    key_aliases = {key: f"{key}_of_centre" for key in join_keys}
    join_conditions = [
        *(F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
        _distance() <= radius,
    ]
    pairs = tiled_points.join(
        tiled_centres.withColumnsRenamed(key_aliases), join_conditions, how
    )
    return pairs.withColumn("distance_m", _distance()).drop(
        *join_keys, *key_aliases.values()
    )


def find_nearest_within_radius(
    points: DataFrame, targets: DataFrame, radius: float
) -> DataFrame:
    """Return ``place_id``, nearest ``target_id`` and ``distance_m`` for each point with a target within ``radius``.

    Points are ``(place_id, x, y)`` and are read more than once; targets are ``(target_id, x, y)``. Ties are broken
    by the lowest ``target_id``, so targets with identical coordinates are deduplicated to that id up front.

    Targets are pruned per tile before the join. Tiles that still have many points and many targets are
    subdivided and pruned again, so cost in dense areas grows linearly rather than quadratically.
    """
    targets_by_location = targets.groupBy(
        F.col("x").alias("centre_x"), F.col("y").alias("centre_y")
    )
    centres = materialize(
        targets_by_location.agg(F.min("target_id").alias("target_id"))
    )
    points, candidates = _assign_join_tiles(
        points.select("place_id", "x", "y"), centres, radius
    )
    max_pairs = CANDIDATE_THRESHOLD * points.count()
    pair_dfs = []
    tile_size = radius / SUBDIVISION_FACTOR
    while True:
        candidates, points = materialize(
            _refine_candidates(points, candidates, tile_size, radius)
        ), with_tile(points, tile_size)
        tile_counts = (
            candidates.filter("extent > 0")
            .groupBy(*TILE_COLUMNS, "points", "extent")
            .count()
        )
        dense_tiles = tile_counts.filter(
            F.least("points", "count") > CANDIDATE_THRESHOLD
        )
        dense_pair_count, max_extent = dense_tiles.selectExpr(
            "sum(double(points) * count)", "max(extent)"
        ).first()
        if (dense_pair_count or 0) <= max_pairs:
            break
        pair_dfs.append(
            _join_candidates(
                points, candidates.join(dense_tiles, TILE_COLUMNS, "left_anti")
            )
        )
        points, candidates = (
            materialize(df.join(dense_tiles, TILE_COLUMNS, "left_semi"))
            for df in (points, candidates)
        )
        tile_size /= SUBDIVISION_FACTOR
        while tile_size > max_extent / 2:
            tile_size /= 2
    pairs_in_range = reduce(
        DataFrame.union, pair_dfs, _join_candidates(points, candidates)
    ).filter(F.col("distance_m") <= radius)
    return first_per_key(
        pairs_in_range, ["place_id"], [F.asc("distance_m"), F.asc("target_id")]
    )


def _refine_candidates(
    points: DataFrame, candidates: DataFrame, tile_size: float, radius: float
) -> DataFrame:
    """Subdivide each tile and keep, per subtile, the candidates that could be nearest to one of its points.

    Each subtile has a reference candidate. A target is pruned if the reference is closer everywhere in the bounding
    box of the subtile's points (Kanungo et al., "An Efficient k-Means Clustering Algorithm", 2002).
    """
    box = F.col("box")
    target_box = point_box("centre_x", "centre_y")
    is_in_range = min_box_distance(box, target_box) <= radius
    subtiles = (
        points.groupBy(
            *TILE_COLUMNS,
            *(F.floor(F.col(axis) / tile_size).alias(f"part_{axis}") for axis in "xy"),
        )
        .agg(bounding_box().alias("box"), F.count("*").alias("points"))
        .withColumn("extent", max_box_distance(box, box))
    )
    candidates = candidates.select(*TILE_COLUMNS, *_TARGET_COLUMNS)
    candidates, subtiles, join_keys = salt_join_inputs(
        candidates, materialize(subtiles), TILE_COLUMNS, spread_by=["target_id"]
    )
    target_position = F.expr("struct(centre_x AS x, centre_y AS y)")
    reference_position = F.min_by(
        target_position, max_box_distance(box, target_box)
    ).alias("favourite")
    reference_candidates = (
        candidates.join(subtiles, join_keys)
        .filter(is_in_range)
        .groupBy(*_SUBTILE_COLUMNS)
        .agg(reference_position)
    )
    return (
        candidates.join(
            subtiles.join(reference_candidates, _SUBTILE_COLUMNS), join_keys
        )
        .filter(
            is_in_range & ~is_box_closer_to(box, F.col("favourite"), target_position)
        )
        .selectExpr(
            "part_x AS tile_x", "part_y AS tile_y", "points", "extent", *_TARGET_COLUMNS
        )
    )


def _join_candidates(points: DataFrame, candidates: DataFrame) -> DataFrame:
    pairs = salted_join(points, candidates, TILE_COLUMNS, spread_by=["place_id"])
    return pairs.select("place_id", "target_id", _distance().alias("distance_m"))


def _distance() -> Column:
    return length(F.col("x") - F.col("centre_x"), F.col("y") - F.col("centre_y"))
