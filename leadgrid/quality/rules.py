"""User-defined data quality checks, configured as rows in a rules table."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from leadgrid.quality.checks import (
    COMPARATORS,
    ROW_COUNT,
    Check,
    Metric,
    ValidityConstraints,
    QualityGateResult,
    gate,
    run_checks,
)
from leadgrid.sources.literals import create_dataframe

logger = logging.getLogger(__name__)

# Rules must be collected to the driver to build expressions. They are configuration, so a
# table that exceeds this limit is assumed to be a mistake and rejected.
MAX_RULES = 10_000
# Spark allows 64 grouping columns, and each rule may need one.
RULES_PER_PASS = 60

_VALIDITY_METRICS = ("invalid_count", "invalid_percent")
_METRICS = ("row_count", "missing_count", "duplicate_count", *_VALIDITY_METRICS)


class InvalidRule(ValueError):
    """Raised when a rule definition cannot be evaluated."""


def run_rules(rules: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate the rules and return one row of ``rule_id``, ``measured`` and ``outcome`` per rule.

    The outcome is ``pass``, ``fail`` or, for an invalid rule, ``error``. Invalid rules do not block the others.
    """
    rule_rows = rules.take(MAX_RULES + 1)
    if len(rule_rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules are declared")
    checks_by_dataset = defaultdict(list)
    error_rows = []
    for rule in rule_rows:
        try:
            check = rule_to_check(rule, datasets)
        except InvalidRule as exc:
            logger.warning("rule %s: %s", rule.rule_id, exc)
            error_rows.append((rule.rule_id, None, "error"))
        else:
            checks_by_dataset[rule.dataset].append(check)
    outcome_dfs = (
        run_checks(datasets[dataset], batch).selectExpr(
            "bigint(check_name)", "measured", "if(passed, 'pass', 'fail')"
        )
        for dataset in checks_by_dataset
        for batch in batched(checks_by_dataset[dataset], RULES_PER_PASS)
    )
    errors_df = create_dataframe(
        rules.sparkSession,
        error_rows,
        "rule_id bigint, measured double, outcome string",
    )
    return reduce(DataFrame.union, outcome_dfs, errors_df)


def evaluate_rules_gate(outcomes: DataFrame) -> QualityGateResult:
    """Evaluate the output of :func:`run_rules` as a quality gate. Any failed or invalid rule fails the gate."""
    return gate(
        "check_rules",
        outcomes.selectExpr(
            "string(rule_id) AS check_name", "measured", "outcome = 'pass' AS passed"
        ),
    )


def rule_to_check(rule: Row, datasets: Mapping[str, DataFrame]) -> Check:
    """Validate a rule against its dataset's schema and convert it to a :class:`Check`."""
    for field_name, value, allowed_values in (
        ("dataset", rule.dataset, datasets),
        ("metric", rule.metric, _METRICS),
        ("comparator", rule.comparator, COMPARATORS),
    ):
        if value not in allowed_values:
            raise InvalidRule(f"unknown {field_name} {value!r}")
    df = datasets[rule.dataset]
    if rule.metric == "row_count":
        metric = ROW_COUNT
    elif rule.column_name not in df.columns:
        raise InvalidRule(f"unknown column {rule.column_name!r}")
    elif rule.metric in _VALIDITY_METRICS:
        metric = Metric(
            rule.metric, rule.column_name, _parse_validity_constraints(rule, df)
        )
    else:
        metric = Metric(rule.metric, rule.column_name)
    return Check(str(rule.rule_id), metric, rule.comparator, rule.threshold)


def _parse_validity_constraints(rule: Row, df: DataFrame) -> ValidityConstraints:
    column_type = df.schema[rule.column_name].dataType
    string_constraints = (
        _drop_nulls(rule.valid_values),
        _drop_nulls(rule.invalid_values),
        rule.valid_regex,
        rule.valid_min_length,
    )
    numeric_constraints = (rule.valid_min, rule.valid_max)
    for constraints, required_type in (
        (string_constraints, StringType),
        (numeric_constraints, NumericType),
    ):
        if any(constraint is not None for constraint in constraints) and not isinstance(
            column_type, required_type
        ):
            raise InvalidRule(
                f"a condition does not apply to {column_type.simpleString()} values"
            )
    if rule.valid_regex is not None and not _is_valid_pattern(
        df.sparkSession, rule.valid_regex
    ):
        raise InvalidRule(f"broken pattern {rule.valid_regex!r}")
    return ValidityConstraints(*string_constraints, *numeric_constraints)


def _drop_nulls(values: list[str | None] | None) -> tuple[str, ...] | None:
    return (
        None
        if values is None
        else tuple(value for value in values if value is not None)
    )


def _is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Validate the pattern by running it in Spark, whose regex dialect differs from Python's."""
    try:
        spark.sql("VALUES ('') AS sample(text)").select(
            F.col("text").rlike(pattern)
        ).collect()
    except PySparkException:
        return False
    return True
