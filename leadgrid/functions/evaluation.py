"""Helpers for sharing projections between DataFrames and SQL views, and for evaluating an expression only once."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps new column names to SQL expressions over existing columns. Rules used by a catalog view take this form
# because a view can only be defined by SQL text.
Projection = Mapping[str, str]


def apply_projections(df: DataFrame, projections: Iterable[Projection]) -> DataFrame:
    """Add the columns of each projection in order."""
    for projection in projections:
        df = df.withColumns({name: F.expr(sql) for name, sql in projection.items()})
    return df


def build_projection_query(
    table: str, projections: Iterable[Projection], columns: Iterable[str]
) -> str:
    """Build a SQL query that applies ``projections`` to a table and selects ``columns``."""
    clauses = (
        "EXTEND " + ", ".join(f"{sql} AS {name}" for name, sql in projection.items())
        for projection in projections
    )
    return "\n|> ".join([f"FROM {table}", *clauses, f"SELECT {', '.join(columns)}"])


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters and joins reuse its result instead of re-evaluating it.

    Predicate pushdown inlines the projected expression into the filter, which would re-parse a
    document for every condition. Spark does not push filters through a generator.
    """
    return F.explode(F.array(value))
