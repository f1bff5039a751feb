"""Helpers for comparing DataFrames against DuckDB reference results."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from leadgrid.queries.sql import query_sql
from leadgrid.sources.inputs import SCHEMAS, input_path


def connect(data_dir):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


def run_reference_sql(name, data_dir, **table_overrides):
    """Run a query's reference SQL, optionally overriding inputs with Arrow tables."""
    connection = connect(data_dir)
    for table_name, arrow_table in table_overrides.items():
        connection.from_arrow(arrow_table).create_view(table_name)
    return pa.table(connection.sql(query_sql(name)))


def load_records(name, data_dir):
    """Return the rows of an input table or reference query result as dicts."""
    table = (
        pq.read_table(input_path(data_dir, name))
        if name in SCHEMAS
        else run_reference_sql(name, data_dir)
    )
    return table.to_pylist()


def _sorted_rows(table):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order, within a float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
