"""Tests for stale search refreshes, sighting history and backlog catch-up loads."""

import re
from datetime import datetime, timedelta

import pytest

from leadgrid.operators.leads import LEAD_COLUMNS
from leadgrid.plans.locations import Locations
from leadgrid.plans.sightings import SightingHistory
from leadgrid.queries.archive import sightings_from_archive
from leadgrid.queries.daily import fetch_places_live, refresh_run, warehouse_catch_up
from leadgrid.queries.history import place_history
from leadgrid.settings import BUSINESS_TYPES
from leadgrid.sources.call_list_csv import read_call_list
from leadgrid.sources.versions import read_table
from tests.builders import (
    RUN_AT,
    make_cell,
    document,
    make_landed_file,
    make_raw_rows,
    make_response,
    collect_sorted,
    write_tables,
)
from tests.comparison import load_records
from tests.executions import executed_plans, count_rows_read, count_parquet_scans

OLD_PHONE = "+910000012345"
NEW_PHONE = "+910000099999"
TAGS = {"_search_lat": 16.0, "_search_lng": 82.0}


def test_refresh_updates_phone_in_call_list_and_history_once_file_is_stale(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    stale_at = RUN_AT + timedelta(days=31)
    fresh_files = [
        make_landed_file("0_0", business_type, [], stale_at)
        for business_type in ("restaurant", "grocery_store")
    ]

    def refresh_and_collect(run_at, phone):
        responses = [
            make_response(
                1,
                "0_0",
                "hostel",
                {"places": [document("p", internationalPhoneNumber=phone)]},
            ),
            make_response(2, "0_0", "restaurant", {"places": [document("unasked")]}),
            make_response(3, "0_0", "catering_service", {"places": [document("new")]}),
        ]
        data_dir = write_tables(
            tmp_path / f"{run_at:%j}{phone[1:]}",
            search_cells=[make_cell(0, 0)],
            landed_files=[
                *fresh_files,
                make_landed_file("0_0", "hostel", [document("p")]),
            ],
            api_responses=[
                response | {"requested_at": run_at} for response in responses
            ],
            raw_places=make_raw_rows(document("p"), document("gone")),
        )
        return collect_sorted(
            refresh_run(spark, data_dir, output_dir, run_at),
            "place_id",
            "phone_clean",
            "file_key",
            "old_phone",
        )

    expected_first_day = [
        ("gone", OLD_PHONE, None, OLD_PHONE),
        ("new", OLD_PHONE, "raw/0_0/catering_service.json", None),
        ("p", OLD_PHONE, "refresh/2025-04-01/0_0/hostel.json", OLD_PHONE),
    ]
    assert (
        refresh_and_collect(RUN_AT, OLD_PHONE)
        == refresh_and_collect(RUN_AT, NEW_PHONE)
        == expected_first_day
    )
    assert refresh_and_collect(RUN_AT + timedelta(days=30), NEW_PHONE)[-1] == (
        "p",
        OLD_PHONE,
        None,
        OLD_PHONE,
    )
    assert refresh_and_collect(stale_at, NEW_PHONE)[-1] == (
        "p",
        NEW_PHONE,
        "refresh/2025-05-02/0_0/hostel.json",
        OLD_PHONE,
    )

    locations = Locations.under(output_dir)
    assert (NEW_PHONE,) in collect_sorted(
        read_call_list(spark, locations.exports, stale_at.date()), "phone"
    )
    versions_df = place_history(
        spark, SightingHistory(spark, locations).data_dir
    ).filter("place_id = 'p'")
    assert collect_sorted(versions_df, "phone", "valid_from", "sighting_count") == [
        (OLD_PHONE, RUN_AT, 1),
        (NEW_PHONE, stale_at, 1),
    ]


def test_history_ingests_each_file_once_and_rejects_invalid_input(spark, tmp_path):
    first_load_at = datetime(2025, 3, 1, 6)
    files = [
        make_landed_file(
            "0_0",
            "hostel",
            [document("a", **TAGS), 7, document(None, **TAGS), document("untagged")],
            first_load_at,
        ),
        make_landed_file(
            "0_1",
            "hostel",
            [document("a", **TAGS)],
            first_load_at + timedelta(microseconds=1),
        ),
        make_landed_file("0_2", "hostel", ""),
        make_landed_file("town", "hostel", [document("b", **TAGS)]),
    ]
    history_df = sightings_from_archive(
        spark, write_tables(tmp_path, landed_files=files), str(tmp_path)
    )
    assert collect_sorted(
        history_df, "sighting_id", "cell_id", "doc_index", "place_id", "ingested_at"
    ) == [
        (1, "0_0", 0, "a", first_load_at),
        (2, "0_0", 2, None, first_load_at),
        (3, "0_1", 0, "a", RUN_AT),
    ]
    rejects = collect_sorted(
        SightingHistory(spark, Locations.under(str(tmp_path))).rejects(),
        "place_id",
        "reason",
    )
    assert rejects == [
        (None, "unreadable_file"),
        ("b", "unusable_search"),
        ("untagged", "unusable_search"),
    ]


def test_sample_history_includes_all_documents_with_search_coordinates(
    spark, sample_dir
):
    history_df = sightings_from_archive(spark, sample_dir)
    scanned_rows = load_records("scan_landed_files", sample_dir)
    valid_rows = (
        row
        for row in scanned_rows
        if None not in (row["search_lat"], row["search_lng"])
    )
    expected = [(row["file_key"], row["doc_index"]) for row in valid_rows]
    assert collect_sorted(history_df, "file_key", "doc_index") == sorted(expected)
    assert history_df.select("sighting_id").distinct().count() == len(expected)


@pytest.mark.parametrize(("phone", "exported"), [(OLD_PHONE, 3), ("12", 0)])
def test_catch_up_loads_backlog_and_daily_batch_once(spark, tmp_path, phone, exported):
    backlog = [
        make_landed_file("0_1", "hostel", [document("listed"), document(None)]),
        make_landed_file("0_1", "restaurant", ""),
    ]
    file_keys = [*(file["file_key"] for file in backlog), "raw/0_0/hostel.json"]
    response_body = {
        "places": [
            document("today", internationalPhoneNumber=phone),
            document(None),
            document("bad", rating=9),
        ]
    }
    data_dir = write_tables(
        tmp_path,
        search_cells=[make_cell(0, 0), make_cell(0, 1)],
        landed_files=backlog,
        fetch_tasks=[
            {
                "task_id": 1,
                "run_date": RUN_AT.date(),
                "cell_id": "0_1",
                "file_keys": file_keys,
            }
        ],
        api_responses=[
            make_response(i, "0_0", business_type, response_body)
            for i, business_type in enumerate(BUSINESS_TYPES)
        ],
        raw_places=make_raw_rows(document("stored")),
    )
    assert dict(collect_sorted(warehouse_catch_up(spark, data_dir))) == {
        "place_files": 6,
        "unreadable_files": 1,
        "cells_to_fetch": 1,
        "missing_files": 2,
        "raw.places": 6,
        "staging.stg_places": 6,
        "prod.leads": 3,
        "prod.leads_by_area": 2,
        "prod.coverage_stats": 1,
        "export": exported,
    }


def test_catch_up_merges_once_and_preserves_duplicate_and_null_ids(spark, tmp_path):
    # The malformed document and file are synthetic test data.
    existing_rows = make_raw_rows(
        document("twice"),
        document("twice"),
        document("kept"),
        document(None),
        "{",
        None,
    )
    backlog_documents = [
        document("twice", "Backlog"),
        document("listed", "Backlog"),
        document(None),
    ]
    backlog = [
        make_landed_file("0_1", "hostel", backlog_documents),
        make_landed_file("0_2", "hostel", "[{"),
    ]
    file_keys = [*(file["file_key"] for file in backlog), None] * 2
    response_body = {"places": [document("twice", "Today"), document(None)]}
    data_dir = write_tables(
        tmp_path / "tables",
        search_cells=[make_cell(0, 0)],
        landed_files=backlog,
        fetch_tasks=[
            {
                "task_id": 1,
                "run_date": RUN_AT.date(),
                "cell_id": "0_1",
                "file_keys": file_keys,
            }
        ],
        api_responses=[
            make_response(i, "0_0", business_type, response_body)
            for i, business_type in enumerate(BUSINESS_TYPES)
        ],
        raw_places=existing_rows,
    )
    with executed_plans(spark) as plans:
        counts = dict(
            collect_sorted(
                warehouse_catch_up(spark, data_dir, str(tmp_path), prefix="caught_up_")
            )
        )
    assert (counts["raw.places"], counts["export"]) == (9, 3)
    leads = collect_sorted(spark.table("caught_up_prod.leads"), "place_id", "name")
    assert leads == [("kept", "Corner Cafe"), ("listed", "Backlog"), ("twice", "Today")]
    # A single merge scans the previous snapshot twice: once for IDs and once for documents.
    assert count_parquet_scans(plans, r"raw/places/\d+-initial") == 2
    (rejects_plan,) = (plan for plan in plans if "load_rejects" in plan)
    assert not re.search("ReadSchema: .*raw_data", rejects_plan)
    rejects_df = read_table(
        spark, Locations.under(str(tmp_path)).table("quarantine", "load_rejects")
    )
    assert collect_sorted(rejects_df) == [
        ("raw/0_2/hostel.json", None, "unreadable_file", None)
    ]


def test_catch_up_avoids_unnecessary_reads(spark, tmp_path):
    backlog = [make_landed_file("0_0", "hostel", [document("listed"), document(None)])]
    response_body = {"places": [document("today"), document("bad", rating=9)]}
    data_dir = write_tables(
        tmp_path / "tables",
        search_cells=[make_cell(0, 0)],
        landed_files=backlog,
        fetch_tasks=[
            {
                "task_id": 1,
                "run_date": RUN_AT.date(),
                "cell_id": "0_0",
                "file_keys": ["raw/0_0/hostel.json"],
            }
        ],
        api_responses=[
            make_response(i, "0_0", business_type, response_body)
            for i, business_type in enumerate(BUSINESS_TYPES)
        ],
        raw_places=make_raw_rows(document("twice"), document("twice"), None),
    )
    with executed_plans(spark) as plans:
        warehouse_catch_up(spark, data_dir, str(tmp_path))
    locations = Locations.under(str(tmp_path))
    leads_df, quarantined_df = (
        read_table(spark, locations.table(layer, "leads"))
        for layer in ("prod", "quarantine")
    )
    assert collect_sorted(leads_df, "place_id") == [("listed",), ("today",), ("twice",)]
    assert collect_sorted(quarantined_df, "place_id", "reasons") == [
        (None, ["missing_place_id"]),
        ("bad", ["rating_range"]),
    ]
    assert (leads_df.columns, quarantined_df.columns) == (
        [*LEAD_COLUMNS],
        [*LEAD_COLUMNS, "reasons"],
    )

    # The backlog load scans the table for keys and for bodies; daily planning and the daily batch each scan it once.
    assert count_parquet_scans(plans, "landed_files") <= 4
    assert count_parquet_scans(plans, "fetch_tasks") == 3
    listing_plans = [plan for plan in plans if "is_folder" in plan]
    assert len(listing_plans) == 2
    quarantine_plans = [plan for plan in plans if "quarantine/leads" in plan]
    assert [
        bool(re.search("PartitionFilters: .*verdict", plan))
        for plan in quarantine_plans
    ] == [True, True]
    assert not any(re.search(r"verdict#\d+ ASC", plan) for plan in plans)
    assert (
        count_rows_read(
            spark, read_call_list(spark, locations.exports, RUN_AT.date()).count
        )
        == 3
    )


def test_replays_recorded_responses_in_order_until_success(spark, tmp_path):
    responses = [
        *[make_response(1, "0_0", "hostel", "slow down", status_code=429)] * 2,
        make_response(2, "0_0", "hostel", {"places": []}),
        make_response(3, "0_0", "hostel", {}),
        make_response(4, "9_9", "hostel", {}),
    ]
    calls_df = fetch_places_live(
        spark,
        write_tables(tmp_path, search_cells=[make_cell(0, 0)], api_responses=responses),
    )
    no_response_calls = [
        (kind, attempt, None, None)
        for kind in BUSINESS_TYPES
        if kind != "hostel"
        for attempt in (1, 2, 3)
    ]
    expected = sorted(
        [
            *no_response_calls,
            ("hostel", 1, 429, None),
            ("hostel", 2, 200, '{"places":[]}'),
        ]
    )
    assert (
        collect_sorted(calls_df, "business_type", "attempt", "status_code", "answer")
        == expected
    )
