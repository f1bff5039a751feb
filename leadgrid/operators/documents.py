"""Parse JSON strings and extract place document fields using the declared schema.

Spark's JSON parsers ignore trailing content after the first value. The input is therefore parsed with an end
marker appended, and is valid only if the marker directly follows the value. The marker is a hash of the input,
so the input cannot contain it. For duplicate keys, the last value is used.

Decimal strings are cast to numbers and numbers to strings; any other type mismatch makes that field null without
affecting the rest of the document.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from leadgrid.functions.evaluation import (
    Projection,
    pushdown_barrier,
    apply_projections,
)
from leadgrid.functions.json_values import get_json_text

_END = "leadgrid_end_mark"
_VALUES = "leadgrid_marked_values"
_PARSED_DOCUMENT = f"get(_parsed.{_VALUES}, 0)"
_RAW_DATA_HASH = "string(xxhash64(raw_data))"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# A cast alone would also accept NaN, Infinity and "1d".
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Matches anything from_json can produce when it reads a number into a string field.
_STRINGIFIED_NUMBER_PATTERN = r'\A(?:-?[0-9][0-9.eE+-]*|"-?Infinity")\z'


class Field(NamedTuple):
    """A column's JSON path within a document and its SQL type."""

    path: str
    type: str


PLACE_SCHEMA = {
    "place_id": Field("id", "string"),
    "name": Field("displayName.text", "string"),
    "address": Field("formattedAddress", "string"),
    "phone": Field("internationalPhoneNumber", "string"),
    "website": Field("websiteUri", "string"),
    "google_maps_url": Field("googleMapsUri", "string"),
    "rating": Field("rating", "double"),
    "review_count": Field("userRatingCount", "integer"),
    "business_status": Field("businessStatus", "string"),
    "latitude": Field("location.latitude", "double"),
    "longitude": Field("location.longitude", "double"),
    "business_type": Field("_business_type", "string"),
    "search_lat": Field("_search_lat", "double"),
    "search_lng": Field("_search_lng", "double"),
    "cell_id": Field("_h3_index", "string"),
}


def with_parsed_json(
    df: DataFrame, output_column: str, text: Column, data_type: str = "variant"
) -> DataFrame:
    """Parse ``text`` into ``output_column``; null unless it is exactly one JSON value castable to ``data_type``."""
    _allow_duplicate_json_keys(df.sparkSession)
    end_marker = F.xxhash64(text).cast("string")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), end_marker, F.lit("]"))
    )
    value = F.when(
        get_json_text(F.col("_marked"), "$[1]") == end_marker,
        F.try_variant_get("_marked", "$[0]", data_type),
    )
    return (
        df.withColumn("_marked", wrapped_json)
        .withColumn(output_column, pushdown_barrier(value))
        .drop("_marked")
    )


def variant_field_projections(
    document: str, columns: Iterable[str]
) -> list[Projection]:
    """Build projections that extract the given ``PLACE_SCHEMA`` columns from a VARIANT as strings, then cast them."""
    fields = {column: PLACE_SCHEMA[column] for column in columns}
    string_schema = _build_schema(
        Field(field.path, "string") for field in fields.values()
    )
    return [
        {
            "_texts": f"try_variant_get({document}, '$', '{string_schema.simpleString()}')"
        },
        {
            column: _cast_field_sql(field, f"_texts.{field.path}", document)
            for column, field in fields.items()
        },
    ]


def with_document_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Add the given ``PLACE_SCHEMA`` columns from the VARIANT ``document``, which is set to null if not an object."""
    string_projection, typed_projection = variant_field_projections("document", columns)
    extracted_df = df.withColumn(
        "_texts", pushdown_barrier(F.expr(string_projection["_texts"]))
    )
    return apply_projections(
        extracted_df,
        [{**typed_projection, "document": "if(_texts IS NULL, NULL, document)"}],
    ).drop("_texts")


def with_raw_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Add the given ``PLACE_SCHEMA`` columns (default: all) from ``raw_data``, a VARIANT or JSON string.

    Nearly all JSON strings match the schema and need only one typed parse. Those that need type coercion are
    reparsed as a VARIANT, which is several times slower but keeps the coercion logic in one place.
    """
    fields = {column: PLACE_SCHEMA[column] for column in columns or PLACE_SCHEMA}
    if isinstance(df.schema["raw_data"].dataType, VariantType):
        return with_document_fields(
            df.withColumn("document", F.col("raw_data")), *fields
        ).drop("document")
    _allow_duplicate_json_keys(df.sparkSession)
    wrapped_json = F.expr(
        f"""'{{"{_VALUES}":[' || raw_data || '],"{_END}":"' || {_RAW_DATA_HASH} || '"}}'"""
    )
    values_type = ArrayType(_build_schema(fields.values()))
    schema = (
        StructType().add(_VALUES, values_type).add(_END, "string").add("flaw", "string")
    )
    place_sql = f"if({_matches_schema_sql(fields)}, {_parsed_fields_sql(fields)}, {_fallback_parse_sql(fields)})"
    return (
        df.withColumn(
            "_parsed", F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("_place", F.expr(place_sql))
        .select(
            *(name for name in df.columns if name not in fields),
            F.inline(F.array("_place")),
        )
    )


def _allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys. Spark reads this session-only setting at execution time, so it must stay set."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _matches_schema_sql(fields: Mapping[str, Field]) -> str:
    """Build a schema check. ``from_json`` flags most mismatches, but not values coerced to strings or overflows."""
    mismatch_conditions = []
    for field in fields.values():
        value = f"{_PARSED_DOCUMENT}.{field.path}"
        if field.type == "string":
            mismatch_conditions += [
                _looks_like_json_sql(value),
                f"({value} < ':' AND {value} RLIKE r'{_STRINGIFIED_NUMBER_PATTERN}')",
            ]
        else:
            mismatch_conditions.append(f"abs(double({value})) = double('infinity')")
    is_single_valid_value = f"_parsed.{_END} = {_RAW_DATA_HASH} AND _parsed.flaw IS NULL AND size(_parsed.{_VALUES}) = 1"
    return f"if({is_single_valid_value}, ({' OR '.join(mismatch_conditions)}) IS NOT TRUE, false)"


def _parsed_fields_sql(fields: Mapping[str, Field]) -> str:
    field_exprs = (
        f"{_PARSED_DOCUMENT}.{field.path} AS {name}" for name, field in fields.items()
    )
    return f"struct({', '.join(field_exprs)})"


def _fallback_parse_sql(fields: Mapping[str, Field]) -> str:
    """Build the VARIANT fallback parse. Each single-element ``transform`` binds a value so it is evaluated once."""
    document_sql = f"if(try_variant_get(marked, '$[1]', 'string') = {_RAW_DATA_HASH}, try_variant_get(marked, '$[0]'), NULL)"
    field_exprs = []
    for name, field in fields.items():
        text = f"try_variant_get(whole, '$.{field.path}', 'string')"
        field_exprs.append(f"{_cast_field_sql(field, text, 'whole')} AS {name}")
    document_array_sql = f"transform(array(try_parse_json('[' || raw_data || ',' || {_RAW_DATA_HASH} || ']')), marked -> {document_sql})"
    return (
        f"transform({document_array_sql}, whole -> struct({', '.join(field_exprs)}))[0]"
    )


def _build_schema(fields: Iterable[Field]) -> StructType:
    schema = StructType()
    for field in fields:
        parent, _, leaf = field.path.rpartition(".")
        if parent and parent not in schema.names:
            schema.add(parent, StructType())
        (schema[parent].dataType if parent else schema).add(leaf, field.type)
    return schema


def _looks_like_json_sql(text: str) -> str:
    return f"(startswith({text}, '{{') OR startswith({text}, '[') OR {text} = 'true' OR {text} = 'false')"


def _cast_field_sql(field: Field, text: str, document: str) -> str:
    """Build SQL that casts a field to its declared type, given its ``text`` and the full VARIANT ``document``."""
    if field.type == "string":
        # Strings are the only JSON values that can be cast to binary.
        string_value = (
            f"string(try_variant_get({document}, '$.{field.path}', 'binary'))"
        )
        return f"if({_looks_like_json_sql(text)}, {string_value}, {text})"
    value = f"try_cast({text} AS double)"
    finite_value = f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('infinity'), {value}, NULL)"
    return (
        finite_value
        if field.type == "double"
        else f"try_cast(round({finite_value}) AS int)"
    )
