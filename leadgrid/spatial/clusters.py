"""Spatial clustering of leads by transitively linking points within a radius.

Linking every pair of leads within the radius would be quadratic in dense areas. The plane is instead partitioned into
tiles whose diagonal is the radius: all points in a tile are connected without distance checks, so only
connectivity between tiles has to be computed (Gan and Tao, "DBSCAN Revisited", SIGMOD 2015).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.boxes import bounding_box, min_box_distance, point_box
from leadgrid.functions.hexgrid import explode_range, length
from leadgrid.functions.names import normalize_name
from leadgrid.operators.components import connected_components
from leadgrid.operators.skew import first_per_key, salted_join, with_group_size
from leadgrid.sources.scratch import materialize
from leadgrid.spatial.points import select_valid_locations
from leadgrid.spatial.proximity import (
    TILE_COLUMNS,
    SUBDIVISION_FACTOR,
    with_tile,
    join_within_radius,
)

DUPLICATE_RADIUS_M = 100.0
WALKING_DISTANCE_M = 250.0
MIN_CORE_LEADS = 10

_IDENTITY_KEYS = ("kind", "identity")
_PAIR_KEYS = ["a", "b"]
_BRUTE_FORCE_MAX_POINTS = 64
# Tiles up to two apart can contain points within the radius. The join key is a patch of 8 by 8 tiles.
_TILE_REACH, _PATCH_TILES = 2, 8
_DIRECTIONS = ((1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1))


def build_connectivity_edges(
    points: DataFrame, radius: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build edges ``(a, b)`` that give the same connected components as linking all points within ``radius``.

    Points are ``(place_id, x, y)``, are scanned several times, and are linked only if they match on ``group_cols``.
    There are at most 13 edges per point: one to its tile's representative (``leader``), plus those between leaders.
    """
    tiled = _with_tile(points, radius)
    keys = [*group_cols, *TILE_COLUMNS]
    extreme_points = (
        F.max_by(F.struct("x", "y"), F.col("x") * dx + F.col("y") * dy)
        for dx, dy in _DIRECTIONS
    )
    tiles = materialize(
        tiled.groupBy(*keys).agg(
            F.count("*").alias("count"),
            F.min("place_id").alias("leader"),
            bounding_box().alias("box"),
            F.array_distinct(F.array(*extreme_points)).alias("outline"),
        )
    )

    def join_points(tile_df: DataFrame) -> DataFrame:
        return salted_join(tiled, tile_df, keys, spread_by=["place_id"], sizes=tiles)

    pairs = materialize(_find_candidate_tile_pairs(tiles, radius, group_cols))
    both_sides = F.expr(
        "stack(2, true, tile_a, box_b, false, tile_b, box_a) AS (is_a, tile, opposite)"
    )
    unresolved = (
        pairs.filter("NOT outlines_touch")
        .select(*group_cols, "a", "b", both_sides)
        .select("*", "tile.*")
    )
    return (
        join_points(tiles)
        .selectExpr("leader AS a", "place_id AS b")
        .union(pairs.filter("outlines_touch").select("a", "b"))
        .union(_resolve_remaining_tile_pairs(join_points(unresolved), radius))
    )


def _with_tile(points: DataFrame, radius: float) -> DataFrame:
    """Add ``tile_x`` and ``tile_y``. The tile diagonal is slightly under the radius to allow for rounding error."""
    return with_tile(points, radius / math.sqrt(2) * (1 - 1e-9))


def _find_candidate_tile_pairs(
    tiles: DataFrame, radius: float, group_cols: Sequence[str]
) -> DataFrame:
    """Find tile pairs whose bounding boxes are within the radius, and flag those whose extreme points are too."""

    def to_patch_index(tile: Column) -> Column:
        return F.floor(tile / _PATCH_TILES)

    def is_near_other_outline(point: Column) -> Column:
        return F.exists(
            "other.outline",
            lambda vertex: length(point.x - vertex.x, point.y - vertex.y) <= radius,
        )

    tile_x, tile_y = map(F.col, TILE_COLUMNS)
    tile_summary = F.struct(
        F.struct(*TILE_COLUMNS).alias("tile"), "leader", "box", "outline"
    )
    replicated_tiles = (
        tiles.withColumn(
            "patch_x",
            explode_range(to_patch_index(tile_x), to_patch_index(tile_x + _TILE_REACH)),
        )
        .withColumn(
            "patch_y",
            explode_range(
                to_patch_index(tile_y - _TILE_REACH),
                to_patch_index(tile_y + _TILE_REACH),
            ),
        )
        .select(*group_cols, "patch_x", "patch_y", tile_summary.alias("one"))
    )
    tiles_by_patch = tiles.select(
        *group_cols,
        to_patch_index(tile_x).alias("patch_x"),
        to_patch_index(tile_y).alias("patch_y"),
        tile_summary.alias("other"),
    )
    return (
        replicated_tiles.join(tiles_by_patch, [*group_cols, "patch_x", "patch_y"])
        .filter(
            F.expr("one.tile < other.tile")
            & (min_box_distance(F.col("one.box"), F.col("other.box")) <= radius)
        )
        .withColumn("outlines_touch", F.exists("one.outline", is_near_other_outline))
        .selectExpr(
            *group_cols,
            "one.leader AS a",
            "one.tile AS tile_a",
            "one.box AS box_a",
            "other.leader AS b",
            "other.tile AS tile_b",
            "other.box AS box_b",
            "outlines_touch",
        )
    )


def _resolve_remaining_tile_pairs(pair_points: DataFrame, radius: float) -> DataFrame:
    """Resolve the remaining pairs exactly, using each tile's points within the radius of the other's bounding box.

    Two subtiles are compared by brute force once either has few points. Dense pairs are subdivided instead, keeping
    only subtile pairs whose boxes are within the radius, unless a sample point from each already proves a link.
    """
    is_near_other_box = (
        min_box_distance(point_box("x", "y"), F.col("opposite")) <= radius
    )
    candidate_points = materialize(
        pair_points.filter(is_near_other_box)
        .select(*_PAIR_KEYS, "is_a", "x", "y")
        .distinct()
    )
    parent = subtile = F.lit(0)
    pairs = candidate_points.select(
        *_PAIR_KEYS, subtile.alias("part_a"), subtile.alias("part_b")
    ).distinct()
    edge_dfs, side_length = [], radius / SUBDIVISION_FACTOR
    while True:
        points = candidate_points.withColumns({"parent": parent, "part": subtile})
        pairs = materialize(_find_candidate_subtile_pairs(points, pairs, radius))
        linked = pairs.filter(_is_within_radius(radius)).select(*_PAIR_KEYS).distinct()
        unresolved = pairs.join(linked, _PAIR_KEYS, "left_anti")
        is_dense = F.least("count_a", "count_b") > _BRUTE_FORCE_MAX_POINTS
        edge_dfs += [
            linked,
            _find_pairs_within_radius(points, unresolved.filter(~is_dense), radius),
        ]
        if (pairs := unresolved.filter(is_dense)).isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        side_length /= SUBDIVISION_FACTOR
        parent = subtile
        subtile = F.struct(
            *(F.floor(F.col(axis) / side_length).alias(axis) for axis in "xy")
        )


def _find_candidate_subtile_pairs(
    points: DataFrame, parent_pairs: DataFrame, radius: float
) -> DataFrame:
    """Find each parent pair's subtile pairs with boxes within the radius, with a count and sample point per side."""
    subtiles = points.groupBy(*_PAIR_KEYS, "is_a", "parent", "part").agg(
        bounding_box().alias("box"),
        F.count("*").alias("count"),
        F.min(F.struct("x", "y")).alias("spot"),
    )
    subtiles_a, subtiles_b = _split_by_side(
        subtiles, "parent", "part", "box", "count", "spot"
    )
    pairs = parent_pairs.selectExpr(
        *_PAIR_KEYS, "part_a AS parent_a", "part_b AS parent_b"
    )
    pairs = pairs.join(subtiles_a, [*_PAIR_KEYS, "parent_a"]).join(
        subtiles_b, [*_PAIR_KEYS, "parent_b"]
    )
    return pairs.filter(min_box_distance(F.col("box_a"), F.col("box_b")) <= radius)


def _find_pairs_within_radius(
    points: DataFrame, pairs: DataFrame, radius: float
) -> DataFrame:
    points_a, points_b = _split_by_side(
        points.withColumn("spot", F.struct("x", "y")), "part", "spot"
    )
    joined_a = salted_join(
        points_a,
        pairs.select(*_PAIR_KEYS, "part_a", "part_b"),
        [*_PAIR_KEYS, "part_a"],
        spread_by=["spot_a"],
    )
    point_pairs = salted_join(
        points_b, joined_a, [*_PAIR_KEYS, "part_b"], spread_by=["spot_b"]
    )
    return point_pairs.filter(_is_within_radius(radius)).select(*_PAIR_KEYS).distinct()


def _split_by_side(df: DataFrame, *columns: str) -> list[DataFrame]:
    """Split into the rows of tile ``a`` and tile ``b``, suffixing ``columns`` with ``_a`` or ``_b``."""
    return [
        df.filter(F.col("is_a") == (side == "a")).selectExpr(
            *_PAIR_KEYS, *(f"{name} AS {name}_{side}" for name in columns)
        )
        for side in _PAIR_KEYS
    ]


def _is_within_radius(radius: float) -> Column:
    return (
        length(F.expr("spot_a.x - spot_b.x"), F.expr("spot_a.y - spot_b.y")) <= radius
    )


def duplicate_listing_clusters(
    leads: DataFrame, radius: float = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Assign each lead to a cluster of duplicates: nearby listings that share a phone number or normalized name."""
    listings = materialize(
        leads.dropna(subset="place_id").select(
            "place_id", "name", "phone_clean", "latitude", "longitude"
        )
    )
    match_keys = (
        select_valid_locations(listings, "name", "phone_clean")
        .select(
            "place_id",
            "x",
            "y",
            F.posexplode(F.array("phone_clean", normalize_name(F.col("name")))).alias(
                *_IDENTITY_KEYS
            ),
        )
        .filter(F.col("identity") != "")
    )
    candidates = materialize(
        with_group_size(
            match_keys, _IDENTITY_KEYS, "bearers", spread_by=["place_id"]
        ).filter("bearers > 1")
    )
    clusters = connected_components(
        build_connectivity_edges(candidates, radius, _IDENTITY_KEYS)
    ).toDF("place_id", "cluster_id")
    clusters_with_size = with_group_size(
        clusters, ["cluster_id"], "cluster_size", spread_by=["place_id"]
    )
    return listings.join(clusters_with_size, "place_id", "left").select(
        "place_id",
        F.coalesce("cluster_id", "place_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def lead_hotspots(
    leads: DataFrame,
    radius: float = WALKING_DISTANCE_M,
    min_points: int = MIN_CORE_LEADS,
) -> DataFrame:
    """Find dense, arbitrarily shaped clusters of leads with DBSCAN.

    A lead is core if at least ``min_points`` leads, including itself, are within ``radius``. Connected core leads form
    a hotspot, identified by its lowest core id. Other leads join the hotspot of the nearest core lead within the radius.
    """
    points = materialize(
        _with_core_flag(materialize(select_valid_locations(leads)), radius, min_points)
    )
    core_points = points.filter("is_core")
    non_core_points = points.filter("NOT is_core").selectExpr(
        "place_id AS member", "x AS centre_x", "y AS centre_y"
    )
    nearby_cores = join_within_radius(
        core_points, non_core_points, radius, spread_by="place_id"
    )
    hotspots = materialize(
        first_per_key(
            nearby_cores, ["member"], [F.asc("distance_m"), F.asc("place_id")]
        )
        .selectExpr("member AS place_id", "place_id AS node")
        .union(core_points.selectExpr("place_id", "place_id AS node"))
        .join(
            connected_components(build_connectivity_edges(core_points, radius)),
            "node",
            "left",
        )
        .select("place_id", F.coalesce("component", "node").alias("hotspot_id"))
    )
    hotspots_with_size = with_group_size(
        hotspots, ["hotspot_id"], "hotspot_size", spread_by=["place_id"]
    )
    return points.join(hotspots_with_size, "place_id", "left").select(
        "place_id", "is_core", "hotspot_id", "hotspot_size"
    )


def _with_core_flag(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Add ``is_core``. Points in dense tiles are always core, so neighbours are counted only for sparse tiles."""
    sparse_tile_points = (
        with_group_size(
            _with_tile(points, radius),
            TILE_COLUMNS,
            "tile_size",
            spread_by=["place_id"],
        )
        .filter(F.col("tile_size") < min_points)
        .selectExpr("place_id AS candidate", "x AS centre_x", "y AS centre_y")
    )
    neighbour_counts = (
        join_within_radius(points, sparse_tile_points, radius, spread_by="place_id")
        .groupBy(F.col("candidate").alias("place_id"))
        .count()
    )
    is_core = F.isnull("count") | (F.col("count") >= min_points)
    return points.join(neighbour_counts, "place_id", "left").select(
        *points.columns, is_core.alias("is_core")
    )
