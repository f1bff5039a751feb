"""Micro-batch tests for the streaming jobs, covering late-arriving rows, restarts and replays."""

from collections import Counter
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadgrid.queries.streams import stream_new_lead_alerts
from leadgrid.settings import BUSINESS_TYPES
from leadgrid.sources.inputs import SCHEMAS
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.versions import list_versions
from leadgrid.streaming.archive import CellCompletion, FileIngest
from leadgrid.streaming.leads import (
    AreaSummary,
    LeadsUpsert,
    NewLeadAlerts,
    StatusChanges,
)
from leadgrid.streaming.monitors import FreshnessGaps, HourlyQuality
from leadgrid.streaming.replay import replay, watch_folder
from leadgrid.streaming.tables import AppendTable, KeyedTable
from tests.builders import (
    make_arrow_table,
    make_cell,
    document,
    make_df,
    make_landed_file,
    make_sighting,
    collect_sorted,
)
from tests.comparison import load_records
from tests.executions import executed_plans, count_parquet_scans

CLOSED = {"business_status": "PERMANENTLY_CLOSED"}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to the input directory, runs a new job instance and returns it."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def run_job(job_factory, *rows, table="sightings"):
        if rows:
            pq.write_table(
                make_arrow_table(table, rows),
                input_dir / f"{next(file_counter)}.parquet",
            )
        job = job_factory(
            watch_folder(spark, str(input_dir), SCHEMAS[table]), str(tmp_path)
        )
        job.catch_up()
        return job

    return run_job


def test_only_newer_sighting_reopens_closed_place(deliver):
    assert (
        deliver(
            LeadsUpsert, make_sighting(1, "p", 1), make_sighting(2, "p", 5, **CLOSED)
        )
        .result()
        .isEmpty()
    )
    assert deliver(LeadsUpsert, make_sighting(3, "p", 4)).result().isEmpty()
    assert collect_sorted(
        deliver(LeadsUpsert, make_sighting(4, "p", 6)).result(), "sighting_id"
    ) == [(4,)]


def test_summary_updates_both_groups_when_lead_changes_area(deliver):
    deliver(
        AreaSummary,
        make_sighting(1, "p"),
        make_sighting(2, "q", address=None, rating=3.0),
    )
    summary_df = deliver(AreaSummary, make_sighting(3, "p", 1, address=None)).result()
    assert collect_sorted(summary_df, "area", "total_leads", "avg_rating") == [
        (None, 2, 3.75)
    ]


def test_summary_scans_stored_leads_once_and_preserves_null_and_empty_group_keys(
    spark, deliver
):
    def make_typed_sighting(sighting_id, place_id, business_type, **fields):
        return make_sighting(
            sighting_id,
            place_id,
            sighting_id,
            address=None,
            business_type=business_type,
            **fields,
        )

    initial_rows = [
        make_typed_sighting(1, "p", "hostel"),
        make_typed_sighting(2, "q", "", rating=None),
        make_typed_sighting(3, "r", "restaurant"),
        make_typed_sighting(4, None, "hostel"),
    ]
    deliver(
        AreaSummary,
        *initial_rows,
        *initial_rows,
        make_typed_sighting(5, "s", "grocery_store", rating=2.0),
    )
    updated_row = make_typed_sighting(6, "p", None, rating=3.0)
    with executed_plans(spark) as plans:
        job = deliver(
            AreaSummary,
            *initial_rows,
            updated_row,
            updated_row,
            make_typed_sighting(7, "r", "restaurant", **CLOSED),
        )
    summary = collect_sorted(
        job.result(), "area", "business_type", "total_leads", "avg_rating"
    )
    assert Counter(summary) == Counter(
        [(None, None, 1, 3.0), (None, "", 1, None), (None, "grocery_store", 1, 2.0)]
    )
    assert count_parquet_scans(plans, r"/leads/\d+/") == 1


def test_late_sightings_revise_and_add_status_changes(deliver):
    def run_batch(*rows):
        return collect_sorted(
            deliver(StatusChanges, *rows).result(),
            "sighting_id",
            "old_status",
            "new_status",
        )

    def make_status_row(day, status, place_id="p"):
        return make_sighting(day, place_id, day, business_status=status)

    unaffected_change = (31, "A", "B")
    assert run_batch(
        make_status_row(1, "A"),
        make_status_row(2, "A"),
        make_status_row(9, "B"),
        make_status_row(30, "A", "q"),
        make_status_row(31, "B", "q"),
    )[0] == (9, "A", "B")
    assert run_batch(make_status_row(5, "B")) == [(5, "A", "B"), unaffected_change]
    assert run_batch(make_status_row(7, "C")) == [
        (5, "A", "B"),
        (7, "B", "C"),
        (9, "C", "B"),
        unaffected_change,
    ]
    assert run_batch(make_status_row(0, "C"))[:2] == [(1, "C", "A"), (5, "A", "B")]


def test_status_changes_ignore_nulls_and_duplicates_even_on_batch_replay(deliver):
    class CrashingJob(StatusChanges):
        def apply(self, batch_df, batch_id):
            self.seen.append(batch_df, batch_id)
            raise InterruptedError

    def make_status_row(day, status, place_id="p"):
        return make_sighting(day, place_id, day, business_status=status)

    assert (
        deliver(StatusChanges, make_status_row(2, None), make_status_row(3, "X", None))
        .result()
        .isEmpty()
    )
    deliver(
        StatusChanges,
        make_status_row(1, "A"),
        make_status_row(9, ""),
        make_status_row(9, ""),
        make_status_row(4, "Y", None),
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            CrashingJob,
            make_status_row(5, ""),
            make_status_row(5, ""),
            make_status_row(9, ""),
            make_status_row(10, "a"),
        )
    changes_df = deliver(StatusChanges).result()
    assert collect_sorted(changes_df, "sighting_id", "old_status", "new_status") == [
        (5, "A", ""),
        (10, "", "a"),
    ]


def test_late_sighting_shortens_freshness_gap(deliver):
    assert collect_sorted(
        deliver(
            FreshnessGaps, make_sighting(1, "p", 0), make_sighting(2, "p", 3)
        ).result(),
        "severity",
    ) == [("error",)]
    assert collect_sorted(
        deliver(FreshnessGaps, make_sighting(3, "p", 1)).result(), "severity"
    ) == [("warn",)]
    assert deliver(FreshnessGaps, make_sighting(4, "p", 2)).result().isEmpty()


def test_alerts_are_not_duplicated_or_retracted(deliver):
    deliver(NewLeadAlerts, make_sighting(1, "p", 5), make_sighting(2, "q", rating=3.0))
    alerts_df = deliver(
        NewLeadAlerts,
        make_sighting(3, "p", 1),
        make_sighting(4, "p", 9, **CLOSED),
        make_sighting(5, "q"),
    ).result()
    assert collect_sorted(alerts_df, "place_id", "sighting_id") == [("p", 1), ("q", 5)]


def test_every_place_that_ever_qualified_has_one_alert(spark, data_dir):
    alerts_df = stream_new_lead_alerts(spark, data_dir)
    qualifying_rows = {
        tuple(row[name] for name in alerts_df.columns)
        for row in load_records("judged_sightings", data_dir)
        if row["place_id"] is not None
        and row["is_open"]
        and row["has_phone"]
        and row["priority_tier"] == "HIGH"
    }
    assert set(collect_sorted(alerts_df)) <= qualifying_rows
    assert Counter(row[0] for row in collect_sorted(alerts_df)) == Counter(
        {row[0] for row in qualifying_rows}
    )


def test_cell_completion_is_emitted_once_when_last_file_arrives(spark, deliver):
    job_factory = partial(
        CellCompletion, cells=make_df(spark, "search_cells", [make_cell(0, 0)])
    )
    *initial_files, last_file = (
        make_landed_file("0_0", business_type, []) for business_type in BUSINESS_TYPES
    )
    assert (
        deliver(job_factory, *initial_files, initial_files[0], table="landed_files")
        .result()
        .isEmpty()
    )
    for _ in range(2):
        assert collect_sorted(
            deliver(job_factory, last_file, table="landed_files").result(),
            "cell_id",
            "empty_files",
        ) == [("0_0", 4)]


def test_ingest_quarantines_rejects_and_writes_nothing_for_empty_batch(spark, deliver):
    files = [
        make_landed_file(
            "0_0", "hostel", [document("a"), document(None), document(None)]
        ),
        make_landed_file("0_1", "hostel", "{"),
    ]
    deliver(FileIngest, *files, table="landed_files")
    job = deliver(
        FileIngest, make_landed_file("0_2", "hostel", []), table="landed_files"
    )
    assert collect_sorted(job.quarantine.read(), "reason") == [
        ("missing_place_id",)
    ] * 2 + [("unreadable_file",)]
    assert len(list_versions(spark, f"{job.store.folder}/*")) == 1


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (HourlyQuality, "row_count"),
        (AreaSummary, "total_leads"),
        (NewLeadAlerts, "sighting_id"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(deliver, job, column):
    class CrashingJob(job):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        deliver(CrashingJob, make_sighting(1, "p"))
    assert collect_sorted(deliver(job, make_sighting(1, "p")).result(), column) == [
        (1,)
    ]


def test_history_replay_is_idempotent(spark, tmp_path):
    history_df = make_df(
        spark,
        "landed_files",
        [make_landed_file(f"0_{r}", "hostel", [document("a")]) for r in range(2)],
    ).coalesce(1)
    for _ in range(2):
        store_df = replay(history_df, FileIngest, str(tmp_path))
        assert collect_sorted(store_df, "file_key", "documents") == [
            ("raw/0_1/hostel.json", 2)
        ]


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(
        spark,
        str(tmp_path),
        create_dataframe(spark, [], schema).schema,
        ["key"],
        compact_after=2,
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {"a": 0, None: 3}, {"b": 0}, {"a": 5}]
    ):
        previous_state = expected
        changes_df = create_dataframe(spark, list(changes.items()), schema)
        table.upsert(changes_df, batch_id, remove_where=changes_df.value == 0)
        expected = {
            key: value for key, value in (previous_state | changes).items() if value
        }
        assert dict(collect_sorted(table.read())) == expected
        assert dict(collect_sorted(table.read(before_batch=batch_id))) == previous_state


def test_append_table_stores_each_batch_once_across_compactions_and_folders(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema, merge_after=3)
    batch_ids = [0, 1, 99, 100, 250]
    for batch_id in batch_ids:
        for _ in range(2):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted(table.read()) == [(batch_id,) for batch_id in batch_ids]
    assert len(table.read().inputFiles()) == 3
