"""Staging layer: parse raw place documents into typed, cleaned columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.addresses import ADDRESS_PARTS
from leadgrid.functions.evaluation import apply_projections, build_projection_query
from leadgrid.functions.json_values import is_object, get_json_text, get_json_value
from leadgrid.functions.phones import CLEAN_PHONE
from leadgrid.operators.documents import (
    PLACE_SCHEMA,
    variant_field_projections,
    with_parsed_json,
    with_raw_fields,
)

PLACE_COLUMNS = (
    "place_id",
    "name",
    "area",
    "city",
    "state",
    "pincode",
    "address",
    "phone",
    "phone_clean",
    "website",
    "google_maps_url",
    "rating",
    "review_count",
    "business_status",
    "latitude",
    "longitude",
    "business_type",
    "search_lat",
    "search_lng",
    "ingested_at",
)
STAGED_COLUMNS = ("load_seq", *PLACE_COLUMNS)

_CONTACT_DETAILS = {**ADDRESS_PARTS, "phone_clean": CLEAN_PHONE}
_SOURCE_FIELDS = {**dict.fromkeys(ADDRESS_PARTS, "address"), "phone_clean": "phone"}


def with_contact_details(places: DataFrame) -> DataFrame:
    """Add the parsed ``address`` components and the cleaned ``phone``."""
    return apply_projections(places, [_CONTACT_DETAILS])


def stage_places(raw: DataFrame, *columns: str) -> DataFrame:
    """Parse each raw row into a typed row. Malformed documents yield nulls, which the quality checks count.

    Spark cannot prune unused fields from a JSON parse, so pass ``columns`` if only some are needed.
    """
    columns = columns or STAGED_COLUMNS
    required_fields = {
        "place_id",
        *(_SOURCE_FIELDS.get(name, name) for name in columns),
    }
    parsed = with_raw_fields(
        raw, *(name for name in PLACE_SCHEMA if name in required_fields)
    )
    return parsed.selectExpr(
        *(f"{_CONTACT_DETAILS.get(name, name)} AS {name}" for name in columns)
    )


def staging_view_query(raw_table: str) -> str:
    """Return the SQL equivalent of :func:`stage_places` for a catalog table whose ``raw_data`` is a VARIANT."""
    projections = [
        *variant_field_projections("raw_data", PLACE_SCHEMA),
        _CONTACT_DETAILS,
    ]
    return build_projection_query(
        f"(SELECT load_seq, raw_data, ingested_at FROM {raw_table})",
        projections,
        STAGED_COLUMNS,
    )


def find_cast_failures(raw: DataFrame) -> DataFrame:
    """Return values that fail their numeric cast and become null in staging, one row per raw row and field.

    A document that is not a JSON object is reported as a single failure at the path ``$``.
    """
    numeric_paths = {
        column: field.path
        for column, field in PLACE_SCHEMA.items()
        if field.type != "string"
    }
    has_null = F.array_contains(F.array(*map(F.isnull, numeric_paths)), True)
    candidates = with_raw_fields(
        raw.dropna(subset="raw_data"), "place_id", *numeric_paths
    ).filter(has_null)
    document = F.col("document")

    def build_failure(path: str, bad_text: Column) -> Column:
        return F.struct(F.lit(path).alias("field_path"), bad_text.alias("bad_text"))

    failures = [F.when(~is_object(document), build_failure("$", F.lit(None)))]
    for column, path in numeric_paths.items():
        text = get_json_text(document, f"$.{path}")
        is_string = (
            F.schema_of_variant(get_json_value(document, f"$.{path}")) == "STRING"
        )
        failures.append(
            F.when(
                F.isnull(column) & text.isNotNull(),
                build_failure(path, F.when(is_string, text)),
            )
        )
    return (
        with_parsed_json(candidates, "document", F.col("raw_data"))
        .select("load_seq", "place_id", F.explode(F.array(*failures)).alias("failure"))
        .dropna(subset="failure")
        .select("load_seq", "failure.field_path", "place_id", "failure.bad_text")
    )
