"""Small DataFrames built from in-memory rows, such as a run report."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples. Passing them as an Arrow table avoids starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
