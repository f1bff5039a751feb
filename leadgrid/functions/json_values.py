"""Lenient accessors for JSON stored as VARIANT. Failed conversions return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only JSON objects can be cast to a struct, regardless of its fields.
ANY_OBJECT_SCHEMA = "struct<any:boolean>"


def get_json_value(value: Column, path: str) -> Column:
    """Return the JSON value at ``path``. A missing path gives SQL null; an explicit JSON null is preserved."""
    return F.try_variant_get(value, path, "variant")


def get_json_text(value: Column, path: str) -> Column:
    """Return the value at ``path`` as text. Strings are unquoted; other values are serialized as JSON."""
    return F.try_variant_get(value, path, "string")


def json_array_elements(value: Column, path: str = "$") -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def json_object_entries(value: Column) -> Column:
    """Return the (key, value) entries of a JSON object, or null for any other type."""
    return F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return F.try_variant_get(value, "$", ANY_OBJECT_SCHEMA).isNotNull()


def json_type(value: Column) -> Column:
    """Return the value's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    lookup = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(lookup, sql_type), F.lit("number"))
