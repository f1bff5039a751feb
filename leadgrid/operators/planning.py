"""Plan which searches to run. The archive is the only record of progress: a search is done once its file exists."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.functions.file_keys import build_refresh_key, file_key
from leadgrid.functions.times import moment
from leadgrid.operators.archive import place_files, with_document_count
from leadgrid.settings import BUSINESS_TYPES, MAX_RESULTS

FILES_PER_CELL = len(BUSINESS_TYPES)
MAX_AGE = timedelta(days=30)


def expected_files(cells: DataFrame) -> DataFrame:
    """Return one row per cell and business type, with the ``file_key`` of that search."""
    searches_df = cells.withColumn(
        "business_type", F.explode(F.lit(list(BUSINESS_TYPES)))
    )
    return searches_df.withColumn(
        "file_key", file_key(F.col("cell_id"), F.col("business_type"))
    )


def missing_files(cells: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the expected files that have not landed."""
    missing_df = expected_files(cells).join(
        files_df.select("file_key"), "file_key", "left_anti"
    )
    return missing_df.select("cell_id", "business_type", "file_key", "lat", "lng")


def count_landed_files_per_cell(files_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the ``landed_files`` count and any ``extra_aggs`` for each cell with at least one file."""
    return (
        place_files(files_df)
        .groupBy("cell_id")
        .agg(F.count("*").cast("int").alias("landed_files"), *extra_aggs)
    )


def processed_cells(files_df: DataFrame) -> DataFrame:
    """Return the ids of the cells, planned or not, whose files have all landed."""
    return (
        count_landed_files_per_cell(files_df)
        .filter(F.col("landed_files") == FILES_PER_CELL)
        .select("cell_id")
    )


def cell_progress(
    cells: DataFrame, files_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add the ``missing_files`` count to ``cells``. Only file keys are read, never bodies."""
    joined_df = cells.join(
        count_landed_files_per_cell(files_df, *extra_aggs), "cell_id", "left"
    )
    missing_count = FILES_PER_CELL - F.coalesce("landed_files", F.lit(0))
    return joined_df.withColumn("missing_files", missing_count).drop("landed_files")


def unprocessed_cells(cells: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the cells with at least one missing file."""
    return cell_progress(cells, files_df).filter("missing_files > 0")


def plan_progress(cells: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row of progress counts. An incomplete cell is refetched for every business type, missing or not."""
    missing_count = F.col("missing_files")
    return cell_progress(cells, files_df).agg(
        F.count("*").alias("total_cells"),
        F.count_if(missing_count == 0).alias("processed_cells"),
        F.count_if(missing_count > 0).alias("cells_to_fetch"),
        F.count_if(missing_count == FILES_PER_CELL).alias("untouched_cells"),
        F.coalesce(F.sum(missing_count), F.lit(0)).alias("missing_files"),
        (F.count_if(missing_count > 0) * FILES_PER_CELL).alias("api_calls"),
    )


def get_latest_landing_times(files_df: DataFrame) -> DataFrame:
    """Return the undated ``file_key`` of each landed search, with the ``landed_at`` of its latest copy."""
    key = file_key(F.col("cell_id"), F.col("business_type")).alias("file_key")
    return (
        place_files(files_df, dated=True)
        .groupBy(key)
        .agg(F.max("landed_at").alias("landed_at"))
    )


def get_files_to_fetch(
    cells: DataFrame, files_df: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return missing files by undated key, and files older than ``max_age`` by dated key unless it already exists."""
    landed_at = F.col("landed_at")
    refresh_key = build_refresh_key(
        as_of.date(), F.col("cell_id"), F.col("business_type")
    )
    target_key = F.when(landed_at.isNull(), F.col("file_key")).when(
        landed_at < moment(as_of - max_age), refresh_key
    )
    searches_df = expected_files(cells).join(
        get_latest_landing_times(files_df), "file_key", "left"
    )
    pending_df = (
        searches_df.withColumn("file_key", target_key)
        .dropna(subset="file_key")
        .join(files_df, "file_key", "left_anti")
    )
    return pending_df.select("cell_id", "business_type", "file_key", "lat", "lng")


def build_refresh_plan(
    cells: DataFrame, files_df: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return the cells with a missing file or a file whose latest copy is older than ``max_age``."""
    progress_df = cell_progress(
        cells,
        get_latest_landing_times(files_df),
        F.count_if(F.col("landed_at") < moment(as_of - max_age))
        .cast("int")
        .alias("stale_files"),
        F.min("landed_at").alias("oldest_landed_at"),
    ).fillna(0, "stale_files")
    reason = F.when(F.col("missing_files") > 0, "incomplete").when(
        F.col("stale_files") > 0, "stale"
    )
    plan_df = progress_df.select(
        "cell_id",
        reason.alias("reason"),
        "missing_files",
        "stale_files",
        "oldest_landed_at",
    )
    return plan_df.dropna(subset="reason")


def refine_saturated_searches(cells: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return half-size cells for the searches that hit the result limit and so probably missed places.

    Seven fine cells cover a parent cell. The outer six straddle its border, so adjacent parents may share one.
    """
    planned_df = with_document_count(
        place_files(files_df).join(cells, "cell_id", "left_semi")
    )
    saturated_df = planned_df.filter(F.col("documents") >= MAX_RESULTS)
    fine_q, fine_r = F.col("a"), F.col("b")
    return (
        saturated_df.withColumns(hexgrid.parse_axial_coords(F.col("cell_id")))
        .select(
            "q", "r", "business_type", hexgrid.explode_offsets(hexgrid.DISK_OFFSETS)
        )
        .groupBy(
            F.expr("2 * q + dq").alias("a"),
            F.expr("2 * r + dr").alias("b"),
            "business_type",
        )
        .agg(F.count("*").cast("int").alias("parent_cells"))
        .select(
            hexgrid.cell_id(fine_q, fine_r).alias("fine_cell_id"),
            "business_type",
            *hexgrid.centre(fine_q / 2, fine_r / 2),
            "parent_cells"
        )
    )
