"""Built-in check suites for the raw store, staging layer and leads table."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.times import DAY_SECONDS
from leadgrid.operators.documents import with_raw_fields
from leadgrid.operators.skew import with_group_size
from leadgrid.operators.staging import with_contact_details
from leadgrid.quality.checks import ROW_COUNT, Check, Metric, ValidityConstraints
from leadgrid.settings import COUNTRY, EXPECTED_STATUSES, PHONE_PATTERN, STREET_WORDS
from leadgrid.sources.scratch import materialize

MAX_BAD_PHONE_PERCENT = 5

# Row-level defects in staged data, used both as check metrics and as quarantine reasons.
ROW_DEFECTS = {
    "missing_place_id": Metric("missing_count", "place_id"),
    "missing_name": Metric("missing_count", "name"),
    "missing_area": Metric("missing_count", "area"),
    "missing_city": Metric("missing_count", "city"),
    "missing_ingested_at": Metric("missing_count", "ingested_at"),
    "generic_area": Metric(
        "invalid_count",
        "area",
        ValidityConstraints(invalid_values=(*STREET_WORDS, COUNTRY)),
    ),
    "short_area": Metric(
        "invalid_count", "area", ValidityConstraints(valid_min_length=3)
    ),
    "invalid_status": Metric(
        "invalid_count",
        "business_status",
        ValidityConstraints(valid_values=EXPECTED_STATUSES),
    ),
    "phone_format": Metric(
        "invalid_percent", "phone_clean", ValidityConstraints(valid_regex=PHONE_PATTERN)
    ),
    "rating_range": Metric(
        "invalid_count", "rating", ValidityConstraints(valid_min=0, valid_max=5)
    ),
}

_NON_EMPTY_CHECK = Check("row_count", ROW_COUNT, ">", 0)
_UNIQUE_ID_CHECK = Check("duplicate_place_id", Metric("duplicate_count", "place_id"))


def _build_defect_checks(*defects: str) -> tuple[Check, ...]:
    return tuple(Check(defect, ROW_DEFECTS[defect]) for defect in defects)


STAGING_CHECKS = (
    _UNIQUE_ID_CHECK,
    *_build_defect_checks(
        "missing_place_id", "missing_area", "generic_area", "short_area"
    ),
)
LEADS_CHECKS = (
    _NON_EMPTY_CHECK,
    _UNIQUE_ID_CHECK,
    Check("phone_format", ROW_DEFECTS["phone_format"], "<", MAX_BAD_PHONE_PERCENT),
    *_build_defect_checks(
        "missing_place_id",
        "missing_name",
        "missing_area",
        "missing_city",
        "invalid_status",
        "rating_range",
    ),
)


def raw_store_checks(as_of: datetime) -> tuple[Check, ...]:
    """Return the raw store checks: non-empty, loaded less than a day before ``as_of``, and no null ``ingested_at``."""
    freshness_check = Check(
        "freshness", Metric("freshness", "ingested_at", as_of=as_of), "<", DAY_SECONDS
    )
    return (
        _NON_EMPTY_CHECK,
        freshness_check,
        *_build_defect_checks("missing_ingested_at"),
    )


def detect_row_defects(defects: Iterable[str]) -> Column:
    """Return an array column listing which of the given ``ROW_DEFECTS`` apply to each row."""
    defects_csv = F.concat_ws(
        ",", *(F.when(ROW_DEFECTS[defect].counts_row(), defect) for defect in defects)
    )
    return F.array_remove(F.split(defects_csv, ","), "")


def failing_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Return the full raw rows that fail checks, with their ``place_id`` and an array of failure ``reasons``."""
    places = with_raw_fields(
        raw_df, "place_id", "name", "address", "phone", "rating", "business_status"
    )
    flagged_df = with_contact_details(places).select(
        "load_seq",
        "place_id",
        "raw_data",
        "ingested_at",
        detect_row_defects(ROW_DEFECTS).alias("reasons"),
    )
    reasons = F.when(
        F.col("copies") > 1, F.array_append("reasons", _UNIQUE_ID_CHECK.name)
    ).otherwise(F.col("reasons"))
    counted_df = with_group_size(
        materialize(flagged_df), ["place_id"], "copies", spread_by=["load_seq"]
    )
    return (
        counted_df.withColumn("reasons", reasons)
        .filter(F.size("reasons") > 0)
        .drop("copies")
    )
