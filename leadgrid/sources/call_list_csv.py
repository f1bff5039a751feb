"""CSV export of the call list, partitioned by run date.

An export consists of files numbered from ``run_date=<date>/leads-00000.csv``, each with a header. File name order is
call order. Each task sorts and writes one range partition, so the list never has to fit on one machine.
"""

import shutil
from collections.abc import Iterator
from datetime import date
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadgrid.functions.scoring import call_order
from leadgrid.sources import filesystem
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize, new_scratch_folder
from leadgrid.sources.task_files import locate
from leadgrid.tasks import register_pickle_by_value

CSV_COLUMNS = {
    "name": "string",
    "area": "string",
    "city": "string",
    "business_type": "string",
    "phone": "string",
    "rating": "double",
    "review_count": "int",
    "priority_tier": "string",
    "website": "string",
    "google_maps_url": "string",
}

# Roughly the row limit of a spreadsheet.
ROWS_PER_FILE = 1_000_000

# Quotes are doubled as spreadsheets expect, and whitespace and line breaks within a value are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COPY_SCHEMA = "source string, target string"


def export_call_list(
    leads: DataFrame, folder: str, run_date: date, rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Write ``filter_callable_leads`` rows in call order to the run date's partition, and return its path.

    The full list is staged in a scratch folder, then overwrites that date's previous export file by file. No file is
    deleted: if the new list is shorter, leftover files are truncated to their header. Other dates are unaffected.
    """
    spark = leads.sparkSession
    partition_path = _partition_path(folder, run_date)
    ordered = leads.orderBy(*call_order()).select(*CSV_COLUMNS)
    staging = new_scratch_folder(spark, "export")
    with filesystem.temporary_folder(spark, staging):
        ordered.write.options(
            **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
        ).csv(f"{staging}/parts")
        part_uris = [
            filesystem.qualified_uri(spark, part)
            for part in filesystem.glob(spark, f"{staging}/parts/*.csv")
        ]
        uri = filesystem.qualified_uri(spark, partition_path)
        num_files = max(
            len(part_uris), len(_list_export_files(spark, partition_path)), 1
        )
        copies = list(
            zip_longest(
                part_uris,
                (f"{uri}/leads-{index:05d}.csv" for index in range(num_files)),
            )
        )
        filesystem.make_folder(spark, partition_path)
        register_pickle_by_value(_copy_files, locate)
        create_dataframe(spark, copies, _COPY_SCHEMA).mapInArrow(
            _copy_files, _COPY_SCHEMA
        ).collect()
    return partition_path


def read_call_list(spark: SparkSession, folder: str, run_date: date) -> DataFrame:
    """Read one date's export, with each row's position as ``call_order``. Empty strings are read as null."""
    files = _list_export_files(spark, _partition_path(folder, run_date))
    if not files:
        raise FileNotFoundError(f"{folder} has no call list for {run_date}")
    return _read_with_row_numbers(spark, files).drop("run_date")


def read_call_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports, with ``run_date`` and a ``call_order`` that starts at 1 for each date."""
    return _read_with_row_numbers(
        spark, _list_export_files(spark, _partition_path(folder, "*"))
    )


def empty_call_list(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the call list schema."""
    return _read_with_row_numbers(spark, []).drop("run_date")


def _partition_path(folder: str, run_date: date | str) -> str:
    return f"{folder}/run_date={run_date}"


def _list_export_files(spark: SparkSession, partition_path: str) -> list[str]:
    return filesystem.glob(spark, f"{partition_path}/leads-[0-9]*.csv")


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for copy in batch.to_pylist():
            store, path = locate(copy["target"])
            with store.open_output_stream(path) as target:
                if copy["source"] is None:
                    target.write(f"{','.join(CSV_COLUMNS)}\n".encode())
                else:
                    store, path = locate(copy["source"])
                    with store.open_input_stream(path) as source:
                        shutil.copyfileobj(source, target)
        yield batch


def _read_with_row_numbers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read and number the rows of each file, offset by the row count of that date's preceding files.

    A multi-line CSV file is read from start to end by one task, so its rows get consecutive ids. The broadcast table
    has one row per file, so its size is bounded by the number of ``paths``.
    """
    schema = ", ".join(f"{name} {data_type}" for name, data_type in CSV_COLUMNS.items())
    csv_df = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True).schema(schema).csv(paths)
    )
    df = materialize(
        csv_df.selectExpr(
            "*", "_metadata.file_path AS file", "monotonically_increasing_id() AS line"
        )
    )
    preceding_files = (
        Window.partitionBy("run_date")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = (
        df.groupBy("file")
        .agg(F.count("*").alias("count"), F.min("line").alias("first_line"))
        .withColumn(
            "run_date",
            F.regexp_extract("file", r".*/run_date=([^/]+)/", 1).cast("date"),
        )
        .withColumn(
            "rows_before", F.coalesce(F.sum("count").over(preceding_files), F.lit(0))
        )
    )
    position = F.expr("rows_before + line - first_line + 1 AS call_order")
    # Every row has a match. A left join lets Spark eliminate the join when a query does not use the row numbers.
    return df.join(F.broadcast(file_offsets), "file", "left").select(
        "run_date", position, *csv_df.columns
    )
