"""Tests for the global hexagonal grid: H3 reference IDs, round trips and neighbourhoods."""

import math
import random
from collections import Counter

import pytest

from leadgrid.queries.geography import spherical_cell_index
from leadgrid.queries.planning import global_search_points
from leadgrid.sources.literals import create_dataframe
from leadgrid.spatial.spherical import (
    hub_cells,
    point_cells,
    territory_cells,
    unreachable_leads,
)
from leadgrid.spatial.tiling import create_single_territory
from tests.builders import document, make_df, leads, collect_sorted
from tests.comparison import load_records

# Points from the H3 documentation, mapped to their cell IDs at resolution 8.
KNOWN_CELLS = {
    (37.776702349, -122.418459323): "8828308281fffff",
    (40.689167, -74.044444): "882a1072b5fffff",
    (64.700000128, 10.536199075): "8808000001fffff",
}
PENTAGON = (64.700000128, 10.536199075)


def collect_point_cells(spark, points):
    points_df = create_dataframe(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "n int, lat double, lng double",
    )
    return [
        row[1:]
        for row in collect_sorted(point_cells(points_df), "n", "cell_id", "lat", "lng")
    ]


def distance_metres(point_a, point_b):
    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) * 6_371_000


def test_cell_ids_match_h3_reference(spark):
    assert [row[0] for row in collect_point_cells(spark, KNOWN_CELLS)] == list(
        KNOWN_CELLS.values()
    )


def test_cell_centres_are_near_input_points_and_round_trip_globally(spark):
    rng = random.Random(6)
    points = [
        (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        for _ in range(5_000)
    ]
    points += [(90.0, 0.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    cells = collect_point_cells(spark, points)
    assert (
        max(
            distance_metres(point, row[1:])
            for point, row in zip(points, cells, strict=True)
        )
        < 600
    )
    assert [
        row[0] for row in collect_point_cells(spark, [row[1:] for row in cells])
    ] == [row[0] for row in cells]
    assert {int(row[0], 16) >> 45 & 127 for row in cells} == set(range(122))


def test_ring_size_grows_by_six_for_hexagons_and_five_for_pentagons(spark):
    hubs = [
        {"hub_id": sides, "lat": lat, "lng": lng, "rings": 3}
        for sides, (lat, lng) in {6: (17.4, 78.4), 5: PENTAGON}.items()
    ]
    ring_sizes = Counter(
        collect_sorted(hub_cells(make_df(spark, "hubs", hubs)), "hub_id", "steps")
    )
    assert ring_sizes == {
        (sides, steps): max(1, sides * steps) for sides in (5, 6) for steps in range(4)
    }


def test_territory_cells_match_dense_sampling(spark):
    samples = [
        (16.98 + lat_step / 1_000, 77.98 + lng_step / 1_000)
        for lat_step in range(140)
        for lng_step in range(140)
    ]
    expected_cells = {
        (cell_id,)
        for cell_id, lat, lng in collect_point_cells(spark, samples)
        if lat > 17 and lng > 78 and lat + lng < 95.1
    }
    triangle = create_single_territory(
        spark, [(78.0, 17.0), (78.1, 17.0), (78.0, 17.1)]
    )
    assert collect_sorted(territory_cells(triangle), "cell_id") == sorted(
        expected_cells
    )


def test_cell_index_includes_all_valid_leads_and_hubs(spark, awkward_dir):
    cell_counts = Counter(
        collect_sorted(
            spherical_cell_index(spark, awkward_dir).filter("source != 'territory'"),
            "source",
            "source_id",
        )
    )
    expected = {
        ("lead", lead["place_id"]): 1
        for lead in load_records("located_leads", awkward_dir)
    }
    for hub in load_records("located_hubs", awkward_dir):
        if hub["rings"] >= 0:
            expected["hub", str(hub["hub_id"])] = (
                3 * hub["rings"] * (hub["rings"] + 1) + 1
            )
    assert cell_counts == expected


def test_search_points_are_distinct_hub_and_territory_cells(spark, awkward_dir):
    index_df = spherical_cell_index(spark, awkward_dir).filter("source != 'lead'")
    assert collect_sorted(
        global_search_points(spark, awkward_dir), "cell_id"
    ) == sorted(set(collect_sorted(index_df, "cell_id")))


def test_unreachable_leads_are_outside_search_radius_of_all_cell_centres(spark):
    rng = random.Random(8)
    points = {
        str(i): (rng.uniform(17, 17.03), rng.uniform(78, 78.03)) for i in range(1_000)
    }
    samples = [
        (16.98 + lat_step / 500, 77.98 + lng_step / 500)
        for lat_step in range(35)
        for lng_step in range(35)
    ]
    centres = {row[1:] for row in collect_point_cells(spark, samples)}
    min_distances = {
        place_id: min(distance_metres(point, centre) for centre in centres)
        for place_id, point in points.items()
    }
    places = [
        document(place_id, location={"latitude": lat, "longitude": lng})
        for place_id, (lat, lng) in points.items()
    ]
    actual = dict(
        collect_sorted(
            unreachable_leads(leads(spark, *places, document("x", location=None))),
            "place_id",
            "distance_m",
        )
    )
    assert actual and actual == pytest.approx(
        {
            place_id: distance
            for place_id, distance in min_distances.items()
            if distance > 500
        },
        rel=1e-5,
    )
