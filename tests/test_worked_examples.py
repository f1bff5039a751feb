"""Small test cases with hand-computed results, covering nulls, ties and boundary conditions for each job."""

from datetime import timedelta

import pytest

from leadgrid.queries import archive, geography, history, marts, planning
from tests.builders import (
    NEW_YEAR,
    make_cell,
    to_degrees,
    document,
    make_landed_file,
    location,
    make_raw_rows,
    make_sighting,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_territory(territory_id, *vertices):
    return {
        "territory_id": territory_id,
        "boundary": [list(to_degrees(*vertex)[::-1]) for vertex in vertices],
    }


def make_document_at(place_id, x, y):
    return document(place_id, location=location(x, y))


def day(offset):
    return NEW_YEAR + timedelta(days=offset)


# Rectangle enclosing the centres of cells 0_0 and 1_0, which are 798.5 m apart.
STRIP = ((-100, -100), (900, -100), (900, 100), (-100, 100))


def test_cell_is_assigned_to_each_valid_territory_containing_its_centre(run):
    territories = [
        make_territory(1, *STRIP),
        make_territory(2, *STRIP[::-1], STRIP[-1]),
        make_territory(3, (-100, -100), (798, -100), (798, 100), (-100, 100)),
        make_territory(4, *STRIP, *STRIP),
        make_territory(5, *STRIP[:2]),
        {
            "territory_id": 6,
            "boundary": [*make_territory(6, *STRIP)["boundary"], [82.0]],
        },
        {"territory_id": 7},
    ]
    cells = collect_sorted(
        run(planning.region_cells, territories=territories), "territory_id", "cell_id"
    )
    assert cells == [(1, "0_0"), (1, "1_0"), (2, "0_0"), (2, "1_0"), (3, "0_0")]


def test_radius_search_matches_lead_to_every_cell_in_range(run):
    places = make_raw_rows(
        make_document_at("inside", 0, 499.9),
        make_document_at("out", 0, 500.1),
        make_document_at("both", 400, 0),
        document("lost", location={}),
    )
    matches = collect_sorted(
        run(
            geography.radius_search,
            raw_places=places,
            search_cells=[make_cell(0, 0), make_cell(1, 0), make_cell(9, 9)],
        )
    )
    distances = {
        (cell_id, place_id): distance for cell_id, place_id, _, distance in matches
    }
    assert distances == pytest.approx(
        {("0_0", "both"): 400, ("0_0", "inside"): 499.9, ("1_0", "both"): 398.4754}
    )


def test_lead_has_one_row_per_territory_or_null_territory_if_unmatched(run):
    places = make_raw_rows(
        make_document_at("in two", 0, 99),
        make_document_at("in none", 0, 101),
        document("lost", location=None),
    )
    assignments_df = run(
        geography.territory_leads,
        raw_places=places,
        territories=[make_territory(n, *STRIP) for n in (1, 2)],
    )
    assert collect_sorted(assignments_df, "place_id", "territory_id") == [
        ("in none", None),
        ("in two", 1),
        ("in two", 2),
    ]


def test_hotspot_requires_ten_leads_and_does_not_expand_past_border_points(run):
    core_places = [
        *(make_document_at(f"m{i}", 0, 0) for i in range(9)),
        make_document_at("tenth", 249, 0),
    ]
    noise_places = [make_document_at(f"n{i}", 5_000, 0) for i in range(9)]
    hotspots_df = run(
        geography.lead_hotspots,
        raw_places=make_raw_rows(
            *core_places,
            *noise_places,
            make_document_at("edge", 498, 0),
            make_document_at("beyond", 700, 0),
        ),
    )
    hotspot_by_place = {row[0]: row[1:] for row in collect_sorted(hotspots_df)}
    assert hotspot_by_place["m8"] == hotspot_by_place["tenth"] == (True, "m0", 11)
    assert hotspot_by_place["edge"] == (False, "m0", 11)
    assert hotspot_by_place["beyond"] == hotspot_by_place["n0"] == (False, None, None)


def test_percentiles_interpolate_and_ignore_nulls(run):
    values = [(1, "hostel"), (2, "hostel"), (2, None), (7, None), (None, "restaurant")]
    places = make_raw_rows(
        *(
            document(str(value), rating=value[0], _business_type=value[1])
            for value in values
        )
    )
    ratings = {
        row[0]: row[2:]
        for row in collect_sorted(run(marts.tier_thresholds, raw_places=places))
        if row[1] == "rating"
    }
    assert ratings[None] == pytest.approx((4, 1.75, 2, 2))
    assert ratings["hostel"] == pytest.approx((2, 1.25, 1.5, 1.6))
    assert ratings["restaurant"] == (0, None, None, None)


def test_coverage_counts_empty_area_and_phone_but_excludes_nulls(run):
    places = make_raw_rows(
        document("a", _business_type="restaurant", rating=3.8),
        document(
            "b",
            _business_type="hostel",
            rating=3.95,
            formattedAddress="",
            internationalPhoneNumber="",
        ),
        document(
            "c", rating=None, formattedAddress=None, internationalPhoneNumber=None
        ),
        ingested_at=NEW_YEAR,
    )
    stats = collect_sorted(run(marts.coverage_stats, raw_places=places))
    assert stats == [
        (3, 2, 1, 66.7, 3.88, 2, 2, NEW_YEAR, '{"hostel":1,"restaurant":1}')
    ]


def test_reverting_values_creates_new_version_even_at_same_timestamp(run):
    rows = [
        *[make_sighting(1, "p")] * 2,
        make_sighting(2, "p", 1),
        make_sighting(3, "p", 2, name=None),
        make_sighting(4, "p", 2),
    ]
    versions_df = run(history.place_history, sightings=[*rows, make_sighting(5, None)])
    assert collect_sorted(
        versions_df, "version_no", "name", "valid_from", "valid_to", "sighting_count"
    ) == [
        (1, "Corner Cafe", day(0), day(2), 2),
        (2, None, day(2), day(2), 1),
        (3, "Corner Cafe", day(2), None, 1),
    ]


def test_rows_without_id_count_as_one_insert_per_load(run):
    first_load = [
        make_sighting(1, "a"),
        make_sighting(1, "a"),
        make_sighting(2, "b"),
        make_sighting(3, None),
        make_sighting(4, None),
    ]
    second_load = [
        make_sighting(5, "a", 1),
        make_sighting(6, "a", 1),
        make_sighting(7, None, 1),
        make_sighting(8, "c", 1, ingested_at=None),
    ]
    counts = [
        row[1:]
        for row in collect_sorted(
            run(history.merge_outcome_counts, sightings=first_load + second_load)
        )
    ]
    assert counts == [(4, 1, 0, 3, 0, 3), (3, 1, 1, 1, 2, 4)]


def test_place_is_flagged_vanished_only_if_no_later_response_hit_result_limit(run):
    earlier_rows = [
        make_sighting(1, "gone"),
        make_sighting(2, "crowded out"),
        make_sighting(3, "crowded out", cell_id="1_0"),
    ]
    below_limit_rows = [make_sighting(100 + i, None, 5) for i in range(19)]
    at_limit_rows = [make_sighting(200 + i, None, 6, cell_id="1_0") for i in range(20)]
    vanished_df = run(
        history.vanished_places,
        sightings=earlier_rows + below_limit_rows * 2 + at_limit_rows,
    )
    assert collect_sorted(vanished_df) == [("gone", day(0), 1, day(5))]


def test_schema_drift_inspects_two_nesting_levels_without_type_coercion(run):
    files = [
        make_landed_file("0_0", "hostel", [{"a": "4.5"}, {"a": {"b": {"c": 1}}}, 7]),
        make_landed_file("0_1", "hostel", [{"a": "x", "A": None}, {}], day(3)),
    ]
    assert collect_sorted(run(archive.payload_schema_drift, landed_files=files)) == [
        ("A", "null", 1, 0.25, day(3), day(3)),
        ("a", "object", 1, 0.25, day(0), day(0)),
        ("a", "string", 2, 0.5, day(0), day(3)),
        ("a.b", "object", 1, 0.25, day(0), day(0)),
    ]
