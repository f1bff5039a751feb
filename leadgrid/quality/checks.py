"""Declarative data quality checks, evaluated together in a single table scan."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from leadgrid.functions.times import moment, seconds_between

logger = logging.getLogger(__name__)

COMPARATORS = {"=": operator.eq, "<": operator.lt, ">": operator.gt}


@dataclass(frozen=True)
class ValidityConstraints:
    """Constraints on a column's values. Constraints set to ``None`` are ignored."""

    valid_values: tuple[str, ...] | None = None
    invalid_values: tuple[str, ...] | None = None
    valid_regex: str | None = None
    valid_min_length: int | None = None
    valid_min: float | None = None
    valid_max: float | None = None

    def broken_by(self, value: Column) -> Column:
        """Return whether the value is non-null and violates a constraint. The result is never null."""
        constraints = (
            (self.valid_values, lambda allowed: ~value.isin(*allowed)),
            (self.invalid_values, lambda forbidden: value.isin(*forbidden)),
            (self.valid_regex, lambda pattern: ~value.rlike(pattern)),
            (self.valid_min_length, lambda min_length: F.length(value) < min_length),
            (self.valid_min, lambda min_value: value < min_value),
            (self.valid_max, lambda max_value: value > max_value),
        )
        violations = (
            predicate(setting)
            for setting, predicate in constraints
            if setting is not None
        )
        return value.isNotNull() & reduce(operator.or_, violations, F.lit(False))


@dataclass(frozen=True)
class Metric:
    """A numeric data quality metric computed over a table.

    ``kind`` is one of ``row_count``, ``missing_count`` (nulls), ``duplicate_count`` (values that occur
    more than once), ``invalid_count`` and ``invalid_percent`` (values that violate ``validity``), and
    ``freshness`` (seconds from the column's latest timestamp to ``as_of``).
    """

    kind: str
    column: str | None = None
    validity: ValidityConstraints = ValidityConstraints()
    as_of: datetime | None = None

    def counts_row(self) -> Column:
        """Return a predicate for the rows this metric counts. Only row-level metrics are supported."""
        if self.kind == "row_count":
            return F.lit(True)
        if self.kind == "missing_count":
            return F.isnull(self.column)
        if self.kind in ("invalid_count", "invalid_percent"):
            return self.validity.broken_by(F.col(self.column))
        raise ValueError(f"{self.kind!r} is not a metric that counts rows")


ROW_COUNT = Metric("row_count")


@dataclass(frozen=True)
class Check:
    """A named comparison of a metric against a threshold. By default, the metric must equal 0."""

    name: str
    metric: Metric
    comparator: str = "="
    threshold: float = 0


def checked_columns(checks: Sequence[Check]) -> list[str]:
    """Return the sorted names of the columns referenced by the checks."""
    return sorted({check.metric.column for check in checks} - {None})


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row of ``check_name``, ``measured`` and ``passed`` per check. A null metric fails its check."""
    metrics = dict.fromkeys([ROW_COUNT, *(check.metric for check in checks)])
    aliases = {metric: f"m{i}" for i, metric in enumerate(metrics)}

    def build_result_struct(check: Check) -> Column:
        measured = F.col(aliases[check.metric])
        passed = COMPARATORS[check.comparator](
            measured, F.lit(check.threshold)
        ).eqNullSafe(True)
        return F.struct(
            F.lit(check.name).alias("check_name"),
            measured.alias("measured"),
            passed.alias("passed"),
        )

    return _compute_metrics(df, aliases).select(
        F.inline(F.array(*map(build_result_struct, checks)))
    )


def _compute_metrics(df: DataFrame, aliases: dict[Metric, str]) -> DataFrame:
    """Compute all metrics as a single row.

    Each uniqueness column gets its own grouping set, and the empty grouping set covers all other
    metrics, so the table is scanned once regardless of the number of checks.
    """
    input_columns = []
    unique_keys = []
    partial_aggs = []
    final_aggs = {}
    for metric, alias in aliases.items():
        global_value = F.max(F.when(F.col("whole_table"), F.col(alias)))
        if metric.kind == "duplicate_count":
            input_columns.append(F.col(metric.column).alias(alias))
            unique_keys.append(alias)
            final_aggs[alias] = F.count_if(
                F.col(alias).isNotNull() & (F.col(aliases[ROW_COUNT]) > 1)
            )
        elif metric.kind == "freshness":
            input_columns.append(F.col(metric.column).alias(alias))
            partial_aggs.append(F.max(alias).alias(alias))
            final_aggs[alias] = seconds_between(global_value, moment(metric.as_of))
        else:
            input_columns.append(metric.counts_row().alias(alias))
            partial_aggs.append(F.count_if(alias).alias(alias))
            final_aggs[alias] = F.coalesce(global_value, F.lit(0))
            if metric.kind == "invalid_percent":
                final_aggs[alias] = (
                    final_aggs[alias]
                    * 100
                    / F.greatest(final_aggs[aliases[ROW_COUNT]], F.lit(1))
                )
    projected_df = df.select(*input_columns)
    if unique_keys:
        is_total = F.grouping_id() == 2 ** len(unique_keys) - 1
        grouped_df = projected_df.groupingSets(
            [[], *([key] for key in unique_keys)], *unique_keys
        ).agg(is_total.alias("whole_table"), *partial_aggs)
    else:
        grouped_df = projected_df.agg(F.lit(True).alias("whole_table"), *partial_aggs)
    return grouped_df.agg(
        *(expr.cast("double").alias(alias) for alias, expr in final_aggs.items())
    )


class QualityGateError(Exception):
    """Raised when data fails the quality checks required for the next stage."""


@dataclass(frozen=True)
class QualityGateResult:
    """Check results for a single quality gate."""

    gate: str
    results: tuple[Row, ...]

    @property
    def failed_checks(self) -> list[str]:
        """Sorted names of the failed checks."""
        return sorted(result.check_name for result in self.results if not result.passed)

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed_checks

    def raise_if_failed(self) -> None:
        """Raise :class:`QualityGateError` unless every check passed."""
        if not self.passed:
            raise QualityGateError(
                f"{self.gate} failed: {', '.join(self.failed_checks)}"
            )


def gate(name: str, results: DataFrame) -> QualityGateResult:
    """Collect and log the check results (one row per check) and return the quality gate result."""
    gate_result = QualityGateResult(name, tuple(results.collect()))
    for result in gate_result.results:
        level, outcome = (
            (logging.INFO, "passed") if result.passed else (logging.WARNING, "FAILED")
        )
        logger.log(
            level,
            "%s: %s %s (measured %s)",
            name,
            result.check_name,
            outcome,
            result.measured,
        )
    return gate_result
