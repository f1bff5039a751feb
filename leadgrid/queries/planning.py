"""Jobs for search planning and progress tracking.

Progress is read from the ``landed_files`` table and also from ``archive_dir`` when it is set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadgrid.operators import planning
from leadgrid.operators.responses import summarise_api_calls
from leadgrid.plans.region_plan import plan_region
from leadgrid.queries.defaults import (
    RUN_AT,
    read_archived_files,
    resolve_output_locations,
)
from leadgrid.sources.inputs import read_for_parsing, read_input, read_inputs
from leadgrid.spatial import connectivity, spherical, tiling


def _read_cells_and_files(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "search_cells"), read_archived_files(
        spark, data_dir, archive_dir
    )


def region_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile each sales territory into cells, using the cell centres as search points."""
    return tiling.region_cells(read_input(spark, data_dir, "territories"))


def hub_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cells within the rings around any hub."""
    return tiling.hub_cells(read_input(spark, data_dir, "hubs"))


def search_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ``search_cells`` table for the daily run from the deduplicated hub and territory cells."""
    hubs, territories = read_inputs(spark, data_dir, "hubs", "territories")
    return tiling.search_points(
        tiling.hub_cells(hubs), tiling.region_cells(territories)
    )


def global_search_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ``search_cells`` table on the H3 grid, for extending an archive keyed by H3 cell ID."""
    hubs, territories = read_inputs(spark, data_dir, "hubs", "territories")
    return tiling.search_points(
        spherical.hub_cells(hubs), spherical.territory_cells(territories)
    )


def unprocessed_cells(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Return the planned cells with at least one file missing from the archive."""
    return planning.unprocessed_cells(
        *_read_cells_and_files(spark, data_dir, archive_dir)
    )


def missing_cell_types(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """List the missing archive files by cell and business type."""
    return planning.missing_files(*_read_cells_and_files(spark, data_dir, archive_dir))


def plan_progress(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Return a single row counting completed cells, pending cells and the API calls needed for the next run."""
    return planning.plan_progress(*_read_cells_and_files(spark, data_dir, archive_dir))


def refresh_plan(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    archive_dir: str | None = None,
) -> DataFrame:
    """Return the cells that are incomplete or have a file older than 30 days."""
    return planning.build_refresh_plan(
        *_read_cells_and_files(spark, data_dir, archive_dir), run_at
    )


def full_region_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Write the pending searches for the entire sales region and return the progress per map block."""
    return plan_region(
        read_archived_files(spark, data_dir, archive_dir),
        resolve_output_locations(spark, output_dir),
    )


def territory_progress(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Report the planned and completed search coverage of each territory."""
    territories = read_input(spark, data_dir, "territories")
    return tiling.territory_progress(
        territories, *_read_cells_and_files(spark, data_dir, archive_dir)
    )


def saturated_search_refinement(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Return higher-resolution cells for searches whose response was truncated at the result limit."""
    return planning.refine_saturated_searches(
        *_read_cells_and_files(spark, data_dir, archive_dir)
    )


def coverage_gap_regions(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Find coverage gaps by grouping unprocessed cells into connected components."""
    return connectivity.gap_regions(unprocessed_cells(spark, data_dir, archive_dir))


def expansion_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollout order as each planned cell's distance from the nearest hub via planned cells."""
    return connectivity.expansion_waves(
        *read_inputs(spark, data_dir, "hubs", "search_cells")
    )


def api_call_health(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Count the run's useful, redundant, throttled and failed API calls per hour and business type."""
    return summarise_api_calls(
        read_for_parsing(spark, data_dir, "api_responses"),
        read_archived_files(spark, data_dir, archive_dir),
    )
