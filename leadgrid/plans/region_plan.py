"""Search planning for an entire region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.operators.planning import unprocessed_cells
from leadgrid.plans.locations import Locations
from leadgrid.settings import TARGET_REGION
from leadgrid.sources.versions import replace_table
from leadgrid.spatial.polygons import compute_cell_spans
from leadgrid.spatial.tiling import polyfill_territories, create_single_territory


def plan_region(
    files: DataFrame,
    locations: Locations,
    vertices: Sequence[tuple[float, float]] = TARGET_REGION,
) -> DataFrame:
    """Write the region's cells that have missing files, with their centres, and return progress per map block."""
    region = create_single_territory(files.sparkSession, vertices)
    pending_cells = replace_table(
        unprocessed_cells(polyfill_territories(region), files),
        locations.table("planning", "cells_to_fetch"),
    )
    block_q, block_r = (
        hexgrid.block(F.col(axis)).alias(f"block_{axis}") for axis in "qr"
    )
    block_sizes = (
        compute_cell_spans(region)
        .groupBy("block_q", block_r)
        .agg(F.sum(F.expr("last_q - first_q + 1")).alias("total_cells"))
    )
    pending_counts = pending_cells.groupBy(block_q, block_r).agg(
        F.count("*").alias("cells_to_fetch"),
        F.sum("missing_files").alias("missing_files"),
    )
    return (
        block_sizes.join(pending_counts, ["block_q", "block_r"], "left")
        .fillna(0)
        .selectExpr(
            *block_sizes.columns,
            "total_cells - cells_to_fetch AS processed_cells",
            "cells_to_fetch",
            "missing_files",
        )
    )
