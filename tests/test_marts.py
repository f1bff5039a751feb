"""Tests for the leads mart, its summaries, the catalog layers and the call list export."""

import csv
from datetime import date, timedelta
from pathlib import Path

from leadgrid.functions.scoring import LeadRules
from leadgrid.operators.call_lists import filter_callable_leads
from leadgrid.operators.leads import build_leads
from leadgrid.operators.staging import stage_places
from leadgrid.operators.summaries import leads_by_area
from leadgrid.queries.daily import build_warehouse_layers
from leadgrid.sources.call_list_csv import (
    CSV_COLUMNS,
    export_call_list,
    read_call_list,
    read_call_lists,
)
from tests.builders import (
    RUN_AT,
    document,
    make_df,
    leads,
    make_raw_rows,
    stage_documents,
    collect_sorted,
)
from tests.comparison import assert_same_rows, run_reference_sql

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)


def test_priority_tiers_change_exactly_at_thresholds(spark):
    cases = {
        (4.2, 300): "HIGH",
        (4.2, 299): "MEDIUM",
        (4.1, 300): "MEDIUM",
        (4.0, 10): "MEDIUM",
        (4.0, 9): "LOW",
    }
    cases |= {
        (3.5, 50): "MEDIUM",
        (3.5, 49): "LOW",
        (3.4, 900): "LOW",
        (None, 500): "LOW",
        (4.9, None): "LOW",
    }
    leads_df = leads(
        spark,
        *(
            document(str(case), rating=case[0], userRatingCount=case[1])
            for case in cases
        ),
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted(leads_df, "rating", "review_count", "priority_tier")
    } == cases


def test_non_null_phone_is_callable_unless_toll_free(spark):
    cases = {
        "+91 00000 12345": True,
        "000-12": True,
        "": True,
        "+91 1800 000": False,
        "18 60 0": False,
        None: False,
    }
    leads_df = leads(
        spark,
        *(document(str(phone), internationalPhoneNumber=phone) for phone in cases),
    )
    assert dict(collect_sorted(leads_df, "phone", "has_phone")) == cases


def test_stale_record_does_not_override_closed_status(spark):
    closed_row, stale_open_row = make_raw_rows(
        document("p", businessStatus="PERMANENTLY_CLOSED"), document("p")
    )
    stale_open_row["ingested_at"] = RUN_AT - timedelta(days=9)
    assert build_leads(
        stage_places(make_df(spark, "raw_places", [closed_row, stale_open_row]))
    ).isEmpty()


def test_closed_statuses_are_configurable(spark):
    places_df = stage_documents(
        spark, document("p", businessStatus="CLOSED_PERMANENTLY")
    )
    assert build_leads(places_df).count() == 1
    assert build_leads(
        places_df, LeadRules(closed_statuses=["CLOSED_PERMANENTLY"])
    ).isEmpty()


def test_means_round_half_away_from_zero(spark):
    ratings = zip("abcd", [3.8, 3.9, 3.9, 3.9], [1, 2, None, None], strict=True)
    leads_df = leads(
        spark,
        *(
            document(place_id, rating=rating, userRatingCount=count)
            for place_id, rating, count in ratings
        ),
    )
    assert collect_sorted(
        leads_by_area(leads_df), "avg_rating", "avg_review_count"
    ) == [(3.88, 2.0)]


def test_catalog_layers_match_reference_sql_after_rebuild(
    spark, awkward_dir, empty_dir, tmp_path
):
    for data_dir in (empty_dir, awkward_dir):
        build_warehouse_layers(spark, data_dir, str(tmp_path), prefix="rebuilt_")
    relations = {
        "staging.stg_places": "stg_places",
        "prod.leads": "leads_mart",
        "prod.leads_by_area": "leads_by_area",
    }
    for relation, job in relations.items():
        assert_same_rows(
            spark.table(f"rebuilt_{relation}").toArrow(),
            run_reference_sql(job, awkward_dir),
        )


def test_csv_export_preserves_call_order_and_special_characters_across_readers(
    spark, tmp_path
):
    names = [
        'Say "Hi", Cafe',
        "Back\\slash\\",
        "Two\nLines",
        "Dos\r\nLines",
        "Old\rMac",
        " padded ",
        "#1",
        "🍛",
        '"',
    ]
    leads_df = leads(
        spark,
        *(
            document(name, name, userRatingCount=900 - rank)
            for rank, name in enumerate(names)
        ),
    )
    export_dir = export_call_list(
        filter_callable_leads(leads_df), str(tmp_path), MONDAY, rows_per_file=2
    )
    exported_names = []
    for file in sorted(Path(export_dir).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(CSV_COLUMNS)
        exported_names += [row[0] for row in rows]
    assert exported_names == names
    assert collect_sorted(
        read_call_list(spark, str(tmp_path), MONDAY), "call_order", "name"
    ) == list(enumerate(names, 1))


def test_export_overwrites_only_its_run_date_partition(spark, tmp_path):
    for name, run_date in [("first", MONDAY), ("second", TUESDAY), ("third", MONDAY)]:
        export_call_list(
            filter_callable_leads(leads(spark, document("p", name))),
            str(tmp_path),
            run_date,
        )
    exports = collect_sorted(
        read_call_lists(spark, str(tmp_path)), "run_date", "call_order", "name"
    )
    assert exports == [(MONDAY, 1, "third"), (TUESDAY, 1, "second")]


def test_smaller_export_reuses_file_names_and_leaves_no_stale_rows(spark, tmp_path):
    for names in ("abcde", "xy"):
        leads_df = leads(spark, *(document(name, name) for name in names))
        export_call_list(
            filter_callable_leads(leads_df), str(tmp_path), MONDAY, rows_per_file=2
        )
    files = sorted((tmp_path / f"run_date={MONDAY}").rglob("*.csv"))
    assert files[0].name == "leads-00000.csv"
    assert [
        row["name"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ] == ["x", "y"]


def test_mean_is_rounded_once_regardless_of_magnitude(spark):
    ratings_by_type = {
        "fine": [0.0049999999996],
        "large": [1e15, -1e15 + 1, 0.0],
        "huge": [1e250, 3e250],
    }
    places = [
        (business_type, rating)
        for business_type, ratings in ratings_by_type.items()
        for rating in ratings
    ]
    leads_df = leads(
        spark,
        *(
            document(str(place), _business_type=place[0], rating=place[1])
            for place in places
        ),
    )
    means = dict(collect_sorted(leads_by_area(leads_df), "business_type", "avg_rating"))
    assert means == {"fine": 0.0, "large": 0.33, "huge": (1e250 + 3e250) / 2}
