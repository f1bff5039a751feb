"""Tests for the archive folder, versioned tables and the scratch folder. The malformed files are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from leadgrid.operators.merge import build_store_report
from leadgrid.operators.planning import unprocessed_cells
from leadgrid.plans.compaction import compact_archive
from leadgrid.plans.locations import Locations
from leadgrid.plans.raw_store import RawStore
from leadgrid.queries.archive import (
    archive_backfill,
    landed_key_inventory,
    scan_landed_files,
)
from leadgrid.queries.daily import build_warehouse_layers, merge_listed_files
from leadgrid.queries.planning import missing_cell_types
from leadgrid.sources.archive_folder import ArchiveFolder
from leadgrid.sources.inputs import read_inputs
from leadgrid.sources.scratch import materialize, get_shared_folder
from leadgrid.sources.versions import new_version, read_table, replace_table
from tests.builders import (
    RUN_AT,
    make_cell,
    document,
    make_df,
    make_landed_file,
    make_raw_rows,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_same_rows, run_reference_sql

FILES = [
    make_landed_file("0_0", "hostel", [document("a"), None, document(None)]),
    make_landed_file("0_1", "hostel", []),
    make_landed_file("0_2", "hostel", '[{"id": "cut off"'),
]


def test_archive_folder_scan_matches_table_scan(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", landed_files=FILES)
    archive_dir = str(tmp_path / "my archive")
    assert (
        ArchiveFolder(spark, archive_dir).create(make_df(spark, "landed_files", FILES))
        == 3
    )
    archive_df = scan_landed_files(
        spark, data_dir, str(tmp_path), archive_dir=archive_dir
    ).drop("landed_at")
    assert collect_sorted(archive_df) == collect_sorted(
        scan_landed_files(spark, data_dir).drop("landed_at")
    )
    assert collect_sorted(archive_df, "doc_index", "place_id") == [(0, "a"), (2, None)]
    unreadable_df = read_table(
        spark, Locations.under(str(tmp_path)).table("quarantine", "unreadable_files")
    )
    assert collect_sorted(unreadable_df, "file_key") == [("raw/0_2/hostel.json",)]


def test_landed_file_is_never_overwritten(spark, tmp_path):
    archive = ArchiveFolder(spark, str(tmp_path))
    first_df, second_df = (
        make_df(spark, "landed_files", [make_landed_file("0_0", "hostel", body)])
        for body in ("[1]", "[2]")
    )
    assert (archive.create(first_df), archive.create(second_df)) == (1, 0)
    assert archive.read(second_df).first().body == "[1]"


def test_archive_rejects_path_traversal_in_file_key(spark, tmp_path):
    with pytest.raises(PythonException, match="inside the archive"):
        ArchiveFolder(spark, str(tmp_path)).create(
            make_df(spark, "landed_files", [make_landed_file("../..", "hostel", [])])
        )


def test_backfill_quarantines_unreadable_files_and_documents_without_id(
    spark, tmp_path
):
    store_df = archive_backfill(
        spark, write_tables(tmp_path / "tables", landed_files=FILES), str(tmp_path)
    )
    assert collect_sorted(store_df, "place_id") == [("a",)]
    rejects_df = read_table(
        spark, Locations.under(str(tmp_path)).table("quarantine", "load_rejects")
    )
    assert collect_sorted(rejects_df, "doc_index", "reason") == [
        (None, "unreadable_file"),
        (2, "missing_place_id"),
    ]


def test_merge_is_idempotent_for_documents_with_id(spark, tmp_path):
    task = {
        "task_id": 1,
        "run_date": RUN_AT.date(),
        "cell_id": "0_0",
        "file_keys": [FILES[0]["file_key"]],
    }
    data_dir = write_tables(tmp_path / "tables", landed_files=FILES, fetch_tasks=[task])

    def run_merge(day):
        store_df = merge_listed_files(
            spark, data_dir, str(tmp_path), RUN_AT.replace(day=day), prefix="again_"
        )
        return [row[0] for row in collect_sorted(store_df, "place_id")]

    assert [run_merge(1), run_merge(1), run_merge(2)] == [
        [None, "a"],
        [None, "a"],
        [None, None, "a"],
    ]
    assert spark.table("again_raw.places").count() == 3


def test_staging_view_includes_all_batches_with_same_run_timestamp(spark, tmp_path):
    files = [
        make_landed_file("0_0", "hostel", []),
        make_landed_file("0_1", "hostel", [document("new")]),
    ]

    def write_inputs(file_index):
        task = {
            "task_id": 1,
            "run_date": RUN_AT.date(),
            "cell_id": "0_0",
            "file_keys": [files[file_index]["file_key"]],
        }
        return write_tables(
            tmp_path / str(file_index),
            fetch_tasks=[task],
            raw_places=make_raw_rows(document("old"), "{"),
        )

    archive_dir = str(tmp_path / "archive")
    output_dir = str(tmp_path / "out")
    ArchiveFolder(spark, archive_dir).create(make_df(spark, "landed_files", files))
    merge_listed_files(
        spark, write_inputs(0), output_dir, prefix="one_", archive_dir=archive_dir
    )
    assert spark.table("one_raw.places").count() == 2
    build_warehouse_layers(spark, write_inputs(0), output_dir, prefix="one_")
    merge_listed_files(
        spark, write_inputs(1), output_dir, prefix="one_", archive_dir=archive_dir
    )
    assert collect_sorted(spark.table("one_staging.stg_places"), "place_id") == [
        (None,),
        ("new",),
        ("old",),
    ]


def test_reading_pending_batches_matches_sequential_merges(spark, tmp_path):
    stored_df = make_df(
        spark,
        "raw_places",
        make_raw_rows(*(document(place_id, "stored") for place_id in "aabc")),
    )
    store = RawStore(spark, Locations.under(str(tmp_path)), stored_df)
    for name, place_ids in (
        ("first", ["a", "b", "d", "e", None]),
        ("second", ["a", "d", "f", None]),
    ):
        store.load(
            make_df(
                spark,
                "landed_files",
                [
                    make_landed_file(
                        name,
                        "hostel",
                        [document(place_id, name) for place_id in place_ids],
                    )
                ],
            ),
            RUN_AT,
        )
    rows_before_compaction = collect_sorted(
        build_store_report(store.read()), "place_id", "load_seq", "name", "action"
    )
    assert rows_before_compaction == [
        (None, None, "first", "kept"),
        (None, None, "second", "inserted"),
        ("a", 1, "second", "updated"),
        ("a", 2, "second", "updated"),
        ("b", 3, "first", "kept"),
        ("c", 4, "stored", "kept"),
        ("d", None, "second", "updated"),
        ("e", None, "first", "kept"),
        ("f", None, "second", "inserted"),
    ]
    store.compact()
    assert (
        collect_sorted(
            build_store_report(store.read()), "place_id", "load_seq", "name", "action"
        )
        == rows_before_compaction
    )


def test_zero_byte_file_is_landed_but_unreadable_and_unexpected_files_are_listed(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, search_cells=[make_cell(0, 0)], landed_files=None)
    archive_dir = tmp_path / "archive"
    for key, body in {
        "raw/0_0/hostel.json": "",
        "raw/0_0/hostel.json.tmp": "[",
        "a/b/c/d/e/notes": "é",
    }.items():
        (archive_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / key).write_bytes(body.encode())
    inventory_df = landed_key_inventory(spark, data_dir, str(archive_dir))
    assert collect_sorted(inventory_df, "size_bytes", "kind") == [
        (0, "planned"),
        (1, "stray"),
        (2, "stray"),
    ]
    assert missing_cell_types(spark, data_dir, str(archive_dir)).count() == 3
    assert scan_landed_files(spark, data_dir, str(tmp_path), str(archive_dir)).isEmpty()
    unreadable_df = read_table(
        spark, Locations.under(str(tmp_path)).table("quarantine", "unreadable_files")
    )
    assert collect_sorted(unreadable_df, "file_key") == [("raw/0_0/hostel.json",)]


def test_nothing_is_written_when_no_key_is_listed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", landed_files=FILES, raw_places=make_raw_rows(document("b"))
    )
    assert collect_sorted(
        merge_listed_files(spark, data_dir, str(tmp_path / "out")), "place_id", "action"
    ) == [("b", "kept")]
    assert not (tmp_path / "out").exists()


def test_compacted_manifest_yields_same_unprocessed_cells_as_archive(
    spark, awkward_dir, tmp_path
):
    cells_df, files_df = read_inputs(spark, awkward_dir, "search_cells", "landed_files")
    manifest_df = compact_archive(files_df, Locations.under(str(tmp_path))).manifest
    assert_same_rows(
        unprocessed_cells(cells_df, manifest_df).toArrow(),
        run_reference_sql("unprocessed_cells", awkward_dir),
    )


def test_table_replacement_is_atomic(spark, tmp_path):
    table_dir = str(tmp_path)
    replace_table(spark.range(2), table_dir)
    with pytest.raises(InterruptedError), new_version(spark, table_dir) as path:
        spark.range(99).write.parquet(path)
        raise InterruptedError
    replace_table(read_table(spark, table_dir).selectExpr("id + 10 AS id"), table_dir)
    assert collect_sorted(read_table(spark, table_dir)) == [(10,), (11,)]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(shared_dir) for file in files
    )
