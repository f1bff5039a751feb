"""Tests for the command-line interface."""

import pytest

from leadgrid.cli import API_KEY_VARIABLE, main
from leadgrid.queries.listing import all_jobs
from leadgrid.settings import BUSINESS_TYPES
from tests.builders import (
    make_cell,
    document,
    make_raw_rows,
    make_response,
    collect_sorted,
    write_tables,
)


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == all_jobs().keys()


def test_run_saves_job_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_places=make_raw_rows(document("a")))
    assert main(["run", "top_call_list", data_dir, "--save", f"{tmp_path}/calls"]) == 0
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/calls"), "call_order", "place_id"
    ) == [(1, "a")]


@pytest.mark.parametrize(
    ("run_at", "status"), [("2025-04-01T06:00", 0), ("2025-04-09", 1)]
)
def test_check_exit_code_reflects_quality_gate_result(spark, tmp_path, run_at, status):
    data_dir = write_tables(tmp_path, raw_places=make_raw_rows(document("a")))
    assert main(["check", "raw_checks", data_dir, "--run-at", run_at]) == status


def test_daily_run_fails_quality_gate_until_alternate_closed_status_is_filtered(
    spark, tmp_path
):
    raw_rows = make_raw_rows(
        document("a"), document("b", businessStatus="CLOSED_PERMANENTLY")
    )
    command = [
        "day",
        write_tables(tmp_path, raw_places=raw_rows),
        f"{tmp_path}/out",
        "--run-at",
        "2025-04-01T06:00",
    ]
    assert [main(command), main([*command, "--closed", "CLOSED_PERMANENTLY"])] == [1, 0]


def test_initial_run_needs_no_history_and_stream_ingests_its_archive(
    spark, tmp_path, capsys
):
    responses = [
        make_response(i, "0_0", business_type, {"places": [document(f"id-{i}")]})
        for i, business_type in enumerate(BUSINESS_TYPES)
    ]
    data_dir = write_tables(
        tmp_path,
        search_cells=[make_cell(0, 0)],
        api_responses=responses,
        landed_files=None,
        raw_places=None,
    )
    assert main(["day", data_dir, f"{tmp_path}/out", "--prefix", "first_"]) == 0
    assert spark.table("first_prod.leads").count() == 4
    assert (
        main(["stream", "file_ingest", f"{tmp_path}/out/archive", f"{tmp_path}/stream"])
        == 0
    )
    assert "id-3" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "stg_places", "tables", "--day", "2025-01-01"],
        ["day", "tables", "out", "--service-url", "https://places.example"],
        ["stream", "cell_completion", "inbox", "out"],
    ],
)
def test_rejects_invalid_argument_combinations(arguments, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
