"""Per-cell search metrics: yield, overlap with neighbouring cells, and places that are no longer returned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.history.latest import SIGHTING_ORDER, filter_with_place_id
from leadgrid.operators.skew import salted_join
from leadgrid.settings import MAX_RESULTS
from leadgrid.sources.scratch import materialize

SEARCH_KEYS = ("cell_id", "business_type")


def cell_overlap(sightings: DataFrame) -> DataFrame:
    """Return the shared place count and Jaccard overlap for each pair of neighbouring cells with places in common.

    Each (place, cell) row is joined only to its three forward neighbours. A place that appears in many cells
    therefore costs three lookups per cell rather than a quadratic self-join.
    """
    place_cells = (
        filter_with_place_id(sightings).select("place_id", "cell_id").distinct()
    )
    place_cells = materialize(
        place_cells.withColumns(hexgrid.parse_axial_coords(F.col("cell_id")))
    )
    forward_neighbours = place_cells.select(
        "*", hexgrid.explode_offsets(hexgrid.FORWARD_OFFSETS)
    ).selectExpr("place_id", "cell_id AS neighbour", "q + dq AS q", "r + dr AS r")
    shared_counts = (
        forward_neighbours.join(place_cells, ["place_id", "q", "r"])
        .groupBy(
            F.least("cell_id", "neighbour").alias("cell_a"),
            F.greatest("cell_id", "neighbour").alias("cell_b"),
        )
        .agg(F.count("*").alias("shared_places"))
    )
    place_counts = place_cells.groupBy("cell_id").count()
    return (
        shared_counts.join(place_counts.toDF("cell_a", "places_a"), "cell_a")
        .join(place_counts.toDF("cell_b", "places_b"), "cell_b")
        .selectExpr(
            *shared_counts.columns,
            "places_a",
            "places_b",
            "shared_places / (places_a + places_b - shared_places) AS overlap"
        )
    )


def cell_yield(cells: DataFrame, sightings: DataFrame) -> DataFrame:
    """Count the places that each planned cell returned in total, found first, and found exclusively."""
    activity = sightings.groupBy("cell_id").agg(
        F.count_distinct("sighting_id").alias("sighting_count"),
        F.count_distinct("place_id").alias("places"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    discoveries = (
        filter_with_place_id(sightings)
        .groupBy("place_id")
        .agg(
            F.min_by("cell_id", F.struct(*SIGHTING_ORDER)).alias("first_cell"),
            (F.min("cell_id") == F.max("cell_id")).alias("exclusive"),
        )
        .groupBy(F.col("first_cell").alias("cell_id"))
        .agg(
            F.count_if("exclusive").alias("exclusive_places"),
            F.count("*").alias("first_found"),
        )
    )
    return (
        cells.join(activity, "cell_id", "left")
        .join(discoveries, "cell_id", "left")
        .select(
            "cell_id",
            "sighting_count",
            "places",
            "exclusive_places",
            "first_found",
            "last_fetched_at",
        )
        .fillna(0)
    )


def vanished_places(sightings: DataFrame) -> DataFrame:
    """Return places missing from the latest response of every search that previously returned them.

    Each of those responses must have fewer than ``MAX_RESULTS`` results, which rules out truncation.
    """
    search_stats = materialize(
        sightings.groupBy(*SEARCH_KEYS, "fetched_at")
        .agg(F.count_distinct("sighting_id").alias("size"))
        .groupBy(*SEARCH_KEYS)
        .agg(
            F.max("fetched_at").alias("checked_at"),
            F.max_by("size", "fetched_at").alias("latest_size"),
            F.sum("size").alias("count"),
        )
    )
    last_seen = (
        filter_with_place_id(sightings)
        .groupBy(*SEARCH_KEYS, "place_id")
        .agg(F.max("fetched_at").alias("last_seen_at"))
    )
    return (
        salted_join(
            last_seen,
            search_stats,
            SEARCH_KEYS,
            spread_by=["place_id"],
            sizes=search_stats,
        )
        .groupBy("place_id")
        .agg(
            F.max("last_seen_at").alias("last_seen_at"),
            F.count("*").alias("slots"),
            F.max("checked_at").alias("checked_at"),
            F.every(
                (F.col("last_seen_at") < F.col("checked_at"))
                & (F.col("latest_size") < MAX_RESULTS)
            ).alias("gone"),
        )
        .filter("gone")
        .drop("gone")
    )
