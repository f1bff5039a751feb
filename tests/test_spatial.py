"""Tests comparing grid, distance and graph jobs with brute-force reference implementations."""

import math
import random
from collections import deque
from itertools import product

import pytest

from leadgrid.functions.hexgrid import NEIGHBOUR_OFFSETS
from leadgrid.operators.components import connected_components
from leadgrid.operators.similar_names import similar_name_pairs
from leadgrid.queries.defaults import read_current_leads
from leadgrid.sources.inputs import read_inputs
from leadgrid.sources.literals import create_dataframe
from leadgrid.spatial.clusters import (
    build_connectivity_edges,
    duplicate_listing_clusters,
)
from leadgrid.spatial.connectivity import expansion_waves
from leadgrid.spatial.points import with_cell
from leadgrid.spatial.proximity import find_nearest_within_radius
from leadgrid.spatial.tiling import hub_cells
from tests.builders import make_cell, document, make_df, leads, location, collect_sorted
from tests.comparison import assert_same_rows, load_records, run_reference_sql

POINTS_SCHEMA = "place_id long, x double, y double"


def generate_cluster(rng, size, x, y, stddev):
    return [(rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(size)]


def make_points_df(spark, points):
    return create_dataframe(
        spark,
        [(place_id, *point) for place_id, point in enumerate(points)],
        POINTS_SCHEMA,
    )


def reference_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return sorted((node, min(component)) for node, component in components.items())


def test_boundary_point_is_assigned_to_cell_with_lower_coordinates(spark):
    half_width = 461 * math.sqrt(3) / 2
    cells_df = with_cell(make_points_df(spark, [(half_width, 0.0), (-half_width, 0.0)]))
    assert collect_sorted(cells_df, "place_id", "q", "r") == [(0, 0, 0), (1, -1, 0)]


@pytest.mark.parametrize(("rings", "cells"), [(-1, 0), (0, 1), (None, 7), (6, 127)])
def test_single_hub_selects_full_grid_disk(spark, rings, cells):
    assert (
        hub_cells(
            make_df(
                spark, "hubs", [{"hub_id": 1, "lat": 17.4, "lng": 78.4, "rings": rings}]
            )
        ).count()
        == cells
    )


def test_finds_nearest_target_within_and_between_dense_clusters(spark):
    rng = random.Random(3)
    targets = [
        *generate_cluster(rng, 700, 50, 50, 2),
        *generate_cluster(rng, 200, 0, 0, 900),
        *[(7.0, 7.0)] * 300,
        (9_500.0, 0.0),
    ]
    points = [
        *generate_cluster(rng, 300, 50, 50, 3),
        *generate_cluster(rng, 300, 300, 90, 1),
        *generate_cluster(rng, 200, 0, 0, 1_500),
    ]
    points += [*[(7.0, 7.0)] * 100, (9_000.0, 0.0), (8_999.99, 0.0)]
    result_df = find_nearest_within_radius(
        make_points_df(spark, points),
        make_points_df(spark, targets).toDF("target_id", "x", "y"),
        500,
    )
    nearest = [
        min(
            (math.dist(point, target), target_id)
            for target_id, target in enumerate(targets)
        )
        for point in points
    ]
    expected = [
        (place_id, target_id, pytest.approx(distance))
        for place_id, (distance, target_id) in enumerate(nearest)
        if distance <= 500
    ]
    assert collect_sorted(result_df, "place_id", "target_id", "distance_m") == expected


def test_connectivity_edges_preserve_all_pairs_components_with_fewer_edges(
    spark, small_slices
):
    rng = random.Random(4)
    points = [
        *generate_cluster(rng, 300, 0, 0, 30),
        *generate_cluster(rng, 400, 0, 0, 600),
        (5_000.0, 0.0),
        (5_060.0, 80.0),
    ]
    pairs = [
        (a, b)
        for a, b in product(range(len(points)), repeat=2)
        if a < b and math.dist(points[a], points[b]) <= 100
    ]
    edges = collect_sorted(build_connectivity_edges(make_points_df(spark, points), 100))
    assert reference_components(edges) == reference_components(pairs)
    assert len(edges) < len(pairs) / 10


def test_name_match_does_not_connect_distant_listings_with_same_phone(spark):
    listings = {
        "a": (1, 1, "A", "1"),
        "b": (69, 69, "B", "1"),
        "c": (69, 1, "A", "2"),
        "d": (130, -60, "D", "1"),
    }
    documents = [
        document(
            place_id, name, location=location(x, y), internationalPhoneNumber=phone
        )
        for place_id, (x, y, name, phone) in listings.items()
    ]
    clusters_df = duplicate_listing_clusters(leads(spark, *documents))
    assert dict(collect_sorted(clusters_df, "place_id", "cluster_id")) == {
        "a": "a",
        "b": "a",
        "c": "a",
        "d": "d",
    }


def test_connected_components_merge_across_partitions(spark, small_slices):
    rng = random.Random(5)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
        (555, 555),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    assert collect_sorted(
        connected_components(create_dataframe(spark, edges, "a long, b long"))
    ) == reference_components(edges)


def test_expansion_waves_match_breadth_first_search(spark, data_dir):
    labels = dict.fromkeys(
        (row["cell_id"] for row in load_records("search_cells", data_dir)), (None, None)
    )
    queue = deque(
        sorted(
            (0, hub["hub_id"], hub["q"], hub["r"])
            for hub in load_records("located_hubs", data_dir)
        )
    )
    while queue:
        wave, hub_id, q, r = queue.popleft()
        if labels.get(f"{q}_{r}") == (None, None):
            labels[f"{q}_{r}"] = wave, hub_id
            queue.extend(
                (wave + 1, hub_id, q + dq, r + dr) for dq, dr in NEIGHBOUR_OFFSETS
            )
    waves_df = expansion_waves(
        *read_inputs(spark, data_dir, "hubs", "search_cells"), tile_cells=4
    )
    assert {row[0]: row[1:] for row in collect_sorted(waves_df)} == labels


def test_expansion_waves_follow_long_indirect_paths(spark):
    path = [
        *((q, 0) for q in range(150)),
        (149, 1),
        *((q, 2) for q in range(148, -1, -1)),
    ]
    hubs_df = make_df(spark, "hubs", [{"hub_id": 1, "lat": 16.0, "lng": 82.0}])
    waves_df = expansion_waves(
        hubs_df,
        make_df(
            spark, "search_cells", [make_cell(*coords) for coords in [*path, (0, 9)]]
        ),
    )
    expected = {f"{q}_{r}": wave for wave, (q, r) in enumerate(path)}
    assert dict(collect_sorted(waves_df, "cell_id", "wave")) == expected | {"0_9": None}


def test_similar_name_pairs_match_reference_when_frequent_trigrams_are_split_into_blocks(
    spark, awkward_dir
):
    pairs_df = similar_name_pairs(read_current_leads(spark, awkward_dir), block_rows=2)
    assert_same_rows(
        pairs_df.toArrow(), run_reference_sql("similar_name_pairs", awkward_dir)
    )


@pytest.mark.parametrize(("bulge", "streets"), [(0.9, 2), (1.1, 1)])
def test_dense_parallel_lines_connect_only_when_a_point_is_within_radius(
    spark, bulge, streets
):
    position_expr = "(id div 2) / 100e0"
    offset_expr = f"if(id = 4001, 101 - {bulge}, id % 2 * 101)"
    diagonal_exprs = (
        f"({position_expr} + {offset_expr}) / sqrt(2) AS x",
        f"({position_expr} * 1e0 - {offset_expr}) / sqrt(2) AS y",
    )
    rotation_exprs = ("x * 0.96e0 - y * 0.28e0 AS x", "x * 0.28e0 + y * 0.96e0 AS y")
    points_df = (
        spark.range(20_000)
        .selectExpr("id AS place_id", *diagonal_exprs)
        .selectExpr("place_id", *rotation_exprs)
    )
    assert (
        connected_components(build_connectivity_edges(points_df, 100.0))
        .select("component")
        .distinct()
        .count()
        == streets
    )
