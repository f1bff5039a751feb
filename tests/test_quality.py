"""Tests for quality gates and user-defined data quality rules."""

import operator
import re
from collections import Counter
from datetime import timedelta

import pytest

from leadgrid.quality.checks import QualityGateError, gate, run_checks
from leadgrid.quality.rules import RULES_PER_PASS, evaluate_rules_gate, run_rules
from leadgrid.quality.suites import LEADS_CHECKS, raw_store_checks
from leadgrid.queries.quality import rule_driven_checks
from tests.builders import (
    RUN_AT,
    document,
    make_df,
    leads,
    make_raw_rows,
    stage_documents,
    collect_sorted,
)
from tests.comparison import load_records


def make_rule(metric, column_name=None, **overrides):
    defaults = {
        "dataset": "places",
        "metric": metric,
        "column_name": column_name,
        "comparator": "=",
        "threshold": 0,
    }
    return defaults | overrides


def evaluate_rules(spark, rules):
    places_df = stage_documents(
        spark,
        document("a", "ab"),
        document("a", "🍛🍛🍛", rating=6),
        document(None, None, rating=None),
    )
    rules_with_ids = [rule | {"rule_id": rule_id} for rule_id, rule in enumerate(rules)]
    return run_rules(
        make_df(spark, "check_rules", rules_with_ids), {"places": places_df}
    )


def reference_metric(rule, rows):
    if rule["metric"] == "row_count":
        return len(rows)
    values = [value for row in rows if (value := row[rule["column_name"]]) is not None]
    violation_predicates = {
        "valid_values": lambda value, allowed: value not in allowed,
        "invalid_values": lambda value, forbidden: value in forbidden,
        "valid_regex": lambda value, pattern: not re.search(pattern, value),
        "valid_min_length": lambda value, min_length: len(value) < min_length,
        "valid_min": operator.lt,
        "valid_max": operator.gt,
    }
    conditions = [
        (violates, rule[name])
        for name, violates in violation_predicates.items()
        if rule[name] is not None
    ]
    invalid_count = sum(
        any(violates(value, constraint) for violates, constraint in conditions)
        for value in values
    )
    return {
        "missing_count": len(rows) - len(values),
        "duplicate_count": sum(count > 1 for count in Counter(values).values()),
        "invalid_count": invalid_count,
        "invalid_percent": 100 * invalid_count / len(rows),
    }[rule["metric"]]


def test_rule_results_match_reference_implementation(spark, sample_dir):
    datasets = {
        "stg_places": load_records("stg_places", sample_dir),
        "leads": load_records("leads_mart", sample_dir),
    }
    expected = []
    for rule in load_records("check_rules", sample_dir):
        try:
            metric_value = reference_metric(rule, datasets[rule["dataset"]])
        except KeyError:
            expected.append((rule["rule_id"], None, "error"))
        else:
            compare = {"=": operator.eq, "<": operator.lt, ">": operator.gt}[
                rule["comparator"]
            ]
            outcome = "pass" if compare(metric_value, rule["threshold"]) else "fail"
            expected.append((rule["rule_id"], pytest.approx(metric_value), outcome))
    assert collect_sorted(rule_driven_checks(spark, sample_dir)) == sorted(expected)


def test_invalid_rules_report_errors_without_blocking_valid_rules(spark):
    invalid_rules = [
        make_rule("row_count", dataset="Places"),
        make_rule("row_count", comparator=">="),
        make_rule("median", "rating"),
        make_rule("missing_count", "NAME"),
        make_rule("missing_count"),
        make_rule("invalid_count", "name", valid_regex="(unclosed"),
        make_rule("invalid_count", "name", valid_min=1),
        make_rule("invalid_percent", "rating", valid_values=["4.5"]),
    ]
    results_df = evaluate_rules(
        spark,
        [*invalid_rules, make_rule("missing_count", "address", valid_regex="(unused")],
    )
    assert [row[1:] for row in collect_sorted(results_df)] == [(None, "error")] * len(
        invalid_rules
    ) + [(0, "pass")]
    assert len(evaluate_rules_gate(results_df).failed_checks) == len(invalid_rules)


def test_conditions_ignore_nulls_and_count_code_points(spark):
    cases = [
        (make_rule("invalid_count", "name"), 0),
        (make_rule("invalid_count", "name", valid_values=["ab", None]), 1),
        (make_rule("invalid_count", "name", valid_values=[]), 2),
        (make_rule("invalid_count", "name", invalid_values=[None]), 0),
        (make_rule("invalid_count", "name", valid_min_length=4), 2),
        (make_rule("invalid_count", "name", valid_regex="b"), 1),
        (make_rule("invalid_count", "rating", valid_min=4.5, valid_max=5), 1),
        (make_rule("duplicate_count", "place_id"), 1),
    ]
    cases *= RULES_PER_PASS // len(cases) + 1
    rules, expected = zip(*cases, strict=True)
    assert (
        tuple(row[1] for row in collect_sorted(evaluate_rules(spark, rules)))
        == expected
    )


def test_gate_error_lists_all_failed_checks(spark):
    gate(
        "leads", run_checks(leads(spark, document("a")), LEADS_CHECKS)
    ).raise_if_failed()
    gate_result = gate(
        "leads", run_checks(leads(spark, document("a", None, rating=9)), LEADS_CHECKS)
    )
    with pytest.raises(QualityGateError, match="missing_name, rating_range"):
        gate_result.raise_if_failed()


@pytest.mark.parametrize(
    ("age", "failed"),
    [(timedelta(days=1, microseconds=-1), []), (timedelta(1), ["freshness"])],
)
def test_raw_store_freshness_requires_age_under_one_day(spark, age, failed):
    raw_df = make_df(
        spark, "raw_places", make_raw_rows(document("a"), ingested_at=RUN_AT - age)
    )
    assert (
        gate("raw", run_checks(raw_df, raw_store_checks(RUN_AT))).failed_checks
        == failed
    )
