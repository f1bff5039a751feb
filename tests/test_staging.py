"""Tests for parsing and type casting of raw documents. The malformed JSON is synthetic test data."""

import json

from pyspark.sql import functions as F

from leadgrid.operators.archive import parse_typed_entries
from leadgrid.operators.documents import (
    PLACE_SCHEMA,
    with_document_fields,
    with_parsed_json,
    with_raw_fields,
)
from leadgrid.operators.staging import find_cast_failures
from leadgrid.session import temporary_settings
from tests.builders import (
    document,
    make_df,
    make_landed_file,
    make_raw_rows,
    stage_documents,
    collect_sorted,
)


def staged_values(spark, field, values, *columns):
    """Stage one document per value of `field` and return the requested columns in input order."""
    staged_df = stage_documents(
        spark, *(document("p", **{field: value}) for value in values)
    )
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in collect_sorted(staged_df, "load_seq", *columns)
    ]


def test_address_components_are_parsed_from_the_right(spark):
    cases = {
        "1, Mill Rd, Old Bazaar, Testpur, Nowhere 500016, India": (
            "Old Bazaar",
            "Testpur",
            "",
            "500016",
        ),
        "12, New Colony, Road, Testpur, Nowhere 500073, India": (
            "New Colony",
            "Testpur",
            "",
            "500073",
        ),
        "12, Main, Road, Testpur, Nowhere 500073, India": (
            "Main",
            "Testpur",
            "",
            "500073",
        ),
        "12, New Colony, road, Testpur, Nowhere, India": ("road", "Testpur", "", None),
        "Road, Testpur,Nowhere Pradesh 5000167,India": (
            "",
            "Testpur",
            "Nowhere",
            "500016",
        ),
        "Plot 123456,\tTabbed , Testpur, Nowhere 500001, India": (
            "\tTabbed",
            "Testpur",
            "",
            "123456",
        ),
        "Testpur, Nowhere ५००००१, India": ("", "Testpur", "", None),
        "": ("", "", "", None),
        None: (None, None, None, None),
    }
    assert staged_values(
        spark, "formattedAddress", cases, "area", "city", "state", "pincode"
    ) == [*cases.values()]


def test_numeric_cast_accepts_only_numbers_and_decimal_strings(spark):
    valid_values = [4, 4.5, "4.5", "-.5", "1e1"]
    invalid_values = [
        "good",
        "",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "4,5",
        True,
        [4.5],
        {"value": 4.5},
        None,
    ]
    assert (
        staged_values(spark, "rating", valid_values + invalid_values, "rating")
        == [4, 4.5, 4.5, -0.5, 10] + [None] * 11
    )


def test_review_counts_round_half_away_from_zero(spark):
    cases = {
        2.5: 3,
        -2.5: -3,
        4.4: 4,
        "7.5": 8,
        2**31 - 1: 2**31 - 1,
        2**31: None,
        1e30: None,
    }
    assert staged_values(spark, "userRatingCount", cases, "review_count") == [
        *cases.values()
    ]


def test_string_cast_accepts_only_strings_and_numbers(spark):
    values = ["+91 1 2", 9112, "{quoted}", "[quoted]", "true", True, [1], {"a": 1}]
    expected = ["+9112", "9112", "{quoted}", "[quoted]", "true", None, None, None]
    assert (
        staged_values(spark, "internationalPhoneNumber", values, "phone_clean")
        == expected
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    staged_df = stage_documents(
        spark, document("p", displayName="Bare", location=[1, 2], rating="n/a")
    )
    assert collect_sorted(
        staged_df, "place_id", "name", "latitude", "rating", "review_count"
    ) == [("p", None, None, None, 400)]


def test_input_other_than_single_json_object_yields_nulls(spark):
    valid_json = '{"id": "p", "rating": 4}'
    invalid_inputs = [
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
        f"[{valid_json}]",
        f'{valid_json},"more":1',
        "{'id': 'p'}",
        "",
        None,
    ]
    invalid_inputs += [
        f'{valid_json},"end_of_text"',
        f'{valid_json},"end_of_text"]',
        f"{valid_json},1",
    ]
    staged_df = stage_documents(spark, *invalid_inputs, f"\n {valid_json}\n")
    assert collect_sorted(staged_df, "place_id", "rating") == [(None, None)] * len(
        invalid_inputs
    ) + [("p", 4)]


def test_json_string_and_variant_parsing_match(spark):
    values = [
        None,
        "",
        "7",
        "x",
        "{",
        "true",
        7,
        7.5,
        2**40,
        True,
        [],
        {},
        {"text": 5, "latitude": "1.5"},
    ]
    values += [12.0, 919876543210.0, 1e250, 10**120, "12.0"]
    fields = {field.path.split(".")[0] for field in PLACE_SCHEMA.values()}
    json_strings = [
        json.dumps(document("p", **{field: value}))
        for field in sorted(fields)
        for value in values
    ]
    raw_df = make_df(
        spark,
        "raw_places",
        make_raw_rows(
            *json_strings, '{"rating": 1e400}', '{"id": 1e400}', "[]", "7", None
        ),
    )
    variant_df = with_document_fields(
        with_parsed_json(raw_df, "document", F.col("raw_data")), *PLACE_SCHEMA
    )
    assert collect_sorted(
        with_raw_fields(raw_df), "load_seq", *PLACE_SCHEMA
    ) == collect_sorted(variant_df, "load_seq", *PLACE_SCHEMA)


def test_cast_failures_report_field_and_raw_value(spark):
    valid_doc = document("a", _search_lat=1, _search_lng="2")
    invalid_doc = document(
        "b",
        rating="good",
        userRatingCount=2**31,
        location={"latitude": [1], "longitude": None},
    )
    assert collect_sorted(
        find_cast_failures(
            make_df(
                spark, "raw_places", make_raw_rows(valid_doc, invalid_doc, "[]", None)
            )
        )
    ) == [
        (2, "location.latitude", "b", None),
        (2, "rating", "b", "good"),
        (2, "userRatingCount", "b", None),
        (3, "$", None, None),
    ]


def test_large_finite_numbers_are_cast_despite_malformed_sibling_field(spark):
    ratings = [1e250, "1e250", 10**120, "1e400"]
    staged_df = stage_documents(
        spark, *(document("p", rating=rating, location="unknown") for rating in ratings)
    )
    assert collect_sorted(staged_df, "load_seq", "rating") == [
        (1, 1e250),
        (2, 1e250),
        (3, 1e120),
        (4, None),
    ]


def test_duplicate_json_keys_are_accepted_regardless_of_session_config(spark):
    duplicate_key_json = '{"id": "first", "id": "last"}'
    with temporary_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        files_df = make_df(
            spark,
            "landed_files",
            [
                make_landed_file(
                    "0_0", "hostel", f'[{duplicate_key_json}, {{"id": "other"}}]'
                )
            ],
        )
        assert collect_sorted(parse_typed_entries(files_df), "place_id") == [
            ("last",),
            ("other",),
        ]
    with temporary_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert find_cast_failures(
            make_df(spark, "raw_places", make_raw_rows(duplicate_key_json))
        ).isEmpty()
