"""Tests for the daily run's stages, quality gates and crash recovery."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from leadgrid.operators.merge import build_store_report
from leadgrid.plans.daily_load import DailyInputs, DailyLoad, make_replay_fetcher
from leadgrid.plans.daily_run import (
    QUARANTINE_DEFECTS,
    STAGES,
    run_day,
    run_day_with_quarantine,
)
from leadgrid.plans.locations import Locations
from leadgrid.plans.raw_store import RawStore
from leadgrid.quality.checks import QualityGateError
from leadgrid.queries import daily
from leadgrid.settings import BUSINESS_TYPES
from leadgrid.sources import filesystem
from leadgrid.sources.archive_folder import ArchiveFolder
from leadgrid.sources.call_list_csv import read_call_list
from leadgrid.sources.places_service import fetch_places
from leadgrid.sources.versions import list_versions, read_table
from tests.builders import (
    RUN_AT,
    make_cell,
    document,
    make_df,
    make_landed_file,
    make_raw_rows,
    make_response,
    collect_sorted,
)
from tests.comparison import assert_same_rows, load_records, run_reference_sql


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def locations(tmp_path):
    return Locations.under(str(tmp_path / "with space"))


def run_single_cell_day(
    spark, places, raw_rows=(), answered_types=BUSINESS_TYPES, files=()
):
    """Build daily inputs for a single cell where every search response contains the same places."""
    responses = [
        make_response(i, "0_0", business_type, {"places": places})
        for i, business_type in enumerate(answered_types)
    ]
    return DailyInputs(
        make_df(spark, "search_cells", [make_cell(0, 0)]),
        make_replay_fetcher(make_df(spark, "api_responses", responses)),
        make_df(spark, "landed_files", files),
        make_df(spark, "raw_places", raw_rows),
    )


def archived_files(locations):
    return {
        file: (file.stat().st_mtime_ns, file.read_text())
        for file in Path(locations.archive).rglob("*.json")
    }


def test_clean_data_passes_all_stages(spark, locations):
    report = run_day(
        run_single_cell_day(
            spark, [document("new", "New")], make_raw_rows(document("old", "Old"))
        ),
        locations,
        RUN_AT,
    )
    expected_counts = (1, 4, 2, 0, 2, 0, 2, 0, 2)
    assert [row[2:] for row in collect_sorted(report.stages(spark))] == [
        ("ok", count, None) for count in expected_counts
    ]
    assert collect_sorted(
        read_call_list(spark, locations.exports, RUN_AT.date()), "name"
    ) == [("New",), ("Old",)]
    assert (
        read_table(spark, locations.table("prod", "coverage_stats")).first().total_leads
        == 2
    )
    assert (
        read_table(spark, locations.table("quality", "check_results"))
        .filter("passed")
        .count()
        == 3 + 5 + 9
    )


@pytest.mark.parametrize(
    ("stored", "stage", "check"),
    [
        (
            make_raw_rows(document("a"), ingested_at=None),
            "check_raw",
            "missing_ingested_at",
        ),
        (
            make_raw_rows(document("a"), document("a")),
            "check_staging",
            "duplicate_place_id",
        ),
        (make_raw_rows(document("a", rating=9)), "check_leads", "rating_range"),
    ],
)
def test_failed_quality_gate_skips_downstream_stages(
    spark, locations, stored, stage, check
):
    report = run_day(
        run_single_cell_day(spark, [document("new")], stored), locations, RUN_AT
    )
    failed_index = STAGES.index(stage)
    outcomes = [row[2:] for row in collect_sorted(report.stages(spark))]
    assert outcomes[failed_index:] == [("failed", 1, check)] + [
        ("skipped", None, None)
    ] * (8 - failed_index)
    assert bool(list_versions(spark, locations.table("prod", "leads"))) == (
        stage == "check_leads"
    )
    assert not Path(locations.exports).exists()
    with pytest.raises(QualityGateError, match=check):
        report.raise_if_failed()


def test_each_lead_is_published_or_quarantined_and_rerun_is_idempotent(
    spark, locations
):
    inputs = run_single_cell_day(
        spark,
        [document("good"), document("bad", None, rating=9)],
        make_raw_rows(document("bad")),
    )
    for _ in range(2):
        assert run_day_with_quarantine(inputs, locations, RUN_AT).passed
        assert collect_sorted(
            read_table(spark, locations.table("prod", "leads")), "place_id"
        ) == [("good",)]
        quarantined_df = read_table(spark, locations.table("quarantine", "leads"))
        assert collect_sorted(quarantined_df, "place_id", "reasons") == [
            ("bad", ["missing_name", "rating_range"])
        ]
        assert read_call_list(spark, locations.exports, RUN_AT.date()).count() == 1


def test_stage_counts_match_reference_sql(spark, sample_dir):
    new_files = {row["file_key"] for row in load_records("land_responses", sample_dir)}
    expected = [
        load_records("unprocessed_cells", sample_dir),
        new_files,
        load_records("daily_load_restart", sample_dir),
    ]
    assert [
        row[3] for row in collect_sorted(daily.daily_run(spark, sample_dir))[:3]
    ] == list(map(len, expected))


def test_call_list_after_quarantine_matches_reference_sql_on_valid_rows(
    spark, sample_dir
):
    store = run_reference_sql("store_after_daily_load", sample_dir).rename_columns(
        {"doc": "raw_data"}
    )
    latest_per_place = duckdb.from_arrow(store).query(
        "store",
        """SELECT row_number() OVER () AS load_seq, raw_data, ingested_at FROM (
            SELECT DISTINCT ON (raw_data ->> '$.id') * FROM store ORDER BY ingested_at DESC NULLS FIRST, load_seq DESC
        )""",
    )
    rows = pa.table(latest_per_place)
    failed_rows = run_reference_sql(
        "failed_rows", sample_dir, raw_places=rows
    ).to_pylist()
    quarantined_seqs = {
        row["load_seq"] for row in failed_rows if row["reason"] in QUARANTINE_DEFECTS
    }
    valid_rows = rows.filter(
        [load_seq not in quarantined_seqs for load_seq in rows["load_seq"].to_pylist()]
    )
    exported = daily.daily_run_with_quarantine(spark, sample_dir).toArrow()
    assert_same_rows(
        exported,
        run_reference_sql("call_list_export", sample_dir, raw_places=valid_rows),
    )


def test_landed_file_contains_requested_fields_and_search_metadata(spark, locations):
    place = document("p", 'Café "9"', rating="4.5")
    load = DailyLoad(
        run_single_cell_day(
            spark, [None, place | {"unrequested": 1}], answered_types=["hostel"]
        ),
        locations,
        RUN_AT,
    )
    assert (load.land(), load.land()) == (1, 0)
    metadata = {
        "_business_type": "hostel",
        "_search_lat": 16.0,
        "_search_lng": 82.0,
        "_h3_index": "0_0",
    }
    assert json.loads(Path(locations.archive, "raw/0_0/hostel.json").read_bytes()) == [
        place | metadata
    ]


@pytest.mark.parametrize(
    "failing_write",
    ["journal/plans", "journal/answers", "raw/places", "journal/finished"],
)
def test_restart_after_crash_causes_no_data_loss_or_duplicates(
    spark, locations, monkeypatch, failing_write
):
    inputs = run_single_cell_day(
        spark,
        [document("a", "New"), document(None, "No id")],
        make_raw_rows(document("a"), document("b", "B")),
    )
    original_create_marker = filesystem.create_marker

    def crash_before_commit(session, path):
        if failing_write in path:
            raise SimulatedCrash
        original_create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "create_marker", crash_before_commit)
        DailyLoad(inputs, locations, RUN_AT).run()
    files_before_restart = archived_files(locations)

    report_df = build_store_report(DailyLoad(inputs, locations, RUN_AT).run())
    expected = [
        (None, "No id", "inserted"),
        ("a", "New", "updated"),
        ("b", "B", "kept"),
    ]
    assert collect_sorted(report_df, "place_id", "name", "action") == expected
    assert archived_files(locations).items() >= files_before_restart.items()


def test_restart_does_not_repeat_api_calls(spark, locations):
    inputs = run_single_cell_day(spark, [document("a")])
    DailyLoad(inputs, locations, RUN_AT).new_files()
    offline_inputs = replace(
        inputs, fetch=lambda _cells: pytest.fail("the service was called again")
    )
    assert DailyLoad(offline_inputs, locations, RUN_AT).run().count() == 1


def test_next_run_loads_files_landed_by_interrupted_run(spark, locations):
    interrupted_load = DailyLoad(
        run_single_cell_day(spark, [document("a"), document(None)]), locations, RUN_AT
    )
    interrupted_load.land()
    next_load = DailyLoad(
        run_single_cell_day(spark, [document("unasked")]),
        locations,
        RUN_AT + timedelta(days=1),
    )
    assert collect_sorted(next_load.run(), "place_id") == [(None,), ("a",)]
    assert collect_sorted(interrupted_load.run(), "place_id") == [(None,), ("a",)]


def test_cell_is_not_loaded_until_all_its_files_have_landed(spark, locations):
    existing_files = [
        make_landed_file("0_0", BUSINESS_TYPES[0], [document("archived")])
    ]
    partial_inputs = run_single_cell_day(
        spark,
        [document("first")],
        answered_types=BUSINESS_TYPES[:3],
        files=existing_files,
    )
    assert DailyLoad(partial_inputs, locations, RUN_AT).run().isEmpty()
    next_load = DailyLoad(
        run_single_cell_day(spark, [document("second")], files=existing_files),
        locations,
        RUN_AT + timedelta(days=1),
    )
    assert collect_sorted(next_load.run(), "place_id") == [
        ("archived",),
        ("first",),
        ("second",),
    ]


def test_run_resumes_from_existing_archive_with_h3_cell_ids(spark, locations):
    processed_cell = "8828308281fffff"
    pending_cell = "882a1072b5fffff"
    archive = ArchiveFolder(spark, locations.archive)
    archive.create(
        make_df(
            spark,
            "landed_files",
            [
                make_landed_file(processed_cell, business_type, [document("old")])
                for business_type in BUSINESS_TYPES
            ],
        )
    )
    RawStore(spark, locations).rebuild(archive.scan())
    response_body = json.dumps({"places": [document("new")]})
    inputs = replace(
        run_single_cell_day(spark, []),
        search_cells=make_df(
            spark,
            "search_cells",
            [
                make_cell(0, 0) | {"cell_id": cell_id}
                for cell_id in (processed_cell, pending_cell)
            ],
        ),
        fetch=lambda cells: fetch_places(cells, lambda _search: (200, response_body)),
    )
    load = DailyLoad(inputs, locations, RUN_AT)
    assert collect_sorted(load.run(), "place_id", "action") == [
        ("new", "inserted"),
        ("old", "kept"),
    ]
    assert collect_sorted(load.open_cells(), "cell_id") == [(pending_cell,)]
