"""Graph operations on adjacent cells: connected coverage gaps and shortest-path distances from hubs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.functions.hexgrid import NEIGHBOUR_OFFSETS
from leadgrid.operators.components import connected_components
from leadgrid.session import get_parallelism
from leadgrid.sources.scratch import materialize
from leadgrid.spatial.points import filter_valid_hubs, with_cell
from leadgrid.tasks import register_pickle_by_value

TILE_CELLS = 128

_CELL_COLUMNS = ["q", "r"]
_LABEL_COLUMNS = ["wave", "hub_id"]
_UNREACHED = np.iinfo(np.int64).max


def gap_regions(unprocessed_cells: DataFrame) -> DataFrame:
    """Group unprocessed cells into connected components and return the size and centroid of each."""
    cells = materialize(
        unprocessed_cells.withColumns(hexgrid.parse_axial_coords(F.col("cell_id")))
    )
    forward_neighbours = cells.select(
        "*", hexgrid.explode_offsets(hexgrid.FORWARD_OFFSETS)
    ).selectExpr("cell_id AS a", "q + dq AS q", "r + dr AS r")
    components = connected_components(
        forward_neighbours.join(
            cells.selectExpr("cell_id AS b", *_CELL_COLUMNS), _CELL_COLUMNS
        )
    )
    return (
        cells.join(components, F.col("cell_id") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "cell_id").alias("gap_id"))
        .agg(
            F.count("*").alias("cell_count"),
            F.sum("missing_files").alias("missing_files"),
            F.avg("lat").alias("center_lat"),
            F.avg("lng").alias("center_lng"),
        )
    )


def expansion_waves(
    hubs: DataFrame, cells: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Label each planned cell with its nearest hub and hop count, traversing planned cells only.

    A plain breadth-first search would need one job per cell on the longest path. The grid is partitioned into
    tiles instead: each iteration propagates labels to convergence within a tile, and a tile is reprocessed only
    if a label from an adjacent tile improves one of its cells.
    """
    register_pickle_by_value(_propagate_tile_labels)
    tile = F.array(*(F.floor(F.col(axis) / tile_cells + 0.5) for axis in _CELL_COLUMNS))
    planned = materialize(
        cells.select("cell_id").withColumns(
            hexgrid.parse_axial_coords(F.col("cell_id"))
        )
    )
    null_labels = dict.fromkeys(_LABEL_COLUMNS, F.lit(None).cast("long"))
    grid = planned.select(*_CELL_COLUMNS).dropna().withColumns(null_labels)
    candidates = with_cell(filter_valid_hubs(hubs)).select(
        *_CELL_COLUMNS, F.lit(0).cast("long").alias("wave"), "hub_id"
    )
    while not (
        candidates := materialize(_filter_improved_labels(candidates, grid))
    ).isEmpty():
        active_tiles = candidates.select(tile.alias("active")).distinct()
        is_active = tile == F.col("active")
        updated_cells = (
            grid.join(active_tiles, is_active, "left_semi")
            .union(candidates)
            .withColumn("tile", tile)
            .repartition(get_parallelism(cells.sparkSession), "tile")
            .groupBy("tile")
            .applyInArrow(_propagate_tile_labels, grid.schema)
        )
        grid = materialize(
            grid.join(active_tiles, is_active, "left_anti").union(updated_cells)
        )
        candidates = (
            grid.filter("wave IS NOT NULL")
            .select(
                "*", tile.alias("own_tile"), hexgrid.explode_offsets(NEIGHBOUR_OFFSETS)
            )
            .selectExpr(
                "q + dq AS q", "r + dr AS r", "wave + 1 AS wave", "hub_id", "own_tile"
            )
            .filter(tile != F.col("own_tile"))
        )
    return planned.join(grid, _CELL_COLUMNS, "left").select(
        "cell_id", F.col("wave").cast("int"), "hub_id"
    )


def _filter_improved_labels(candidates: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the minimum candidate label for each grid cell, if it improves on the current label."""
    best_labels = candidates.groupBy(*_CELL_COLUMNS).agg(
        F.min(F.struct(*_LABEL_COLUMNS)).alias("offer")
    )
    return (
        best_labels.join(grid, _CELL_COLUMNS)
        .filter("wave IS NULL OR offer < struct(wave, hub_id)")
        .select(*_CELL_COLUMNS, "offer.*")
    )


def _propagate_tile_labels(tile: pa.Table) -> pa.Table:
    """Propagate seed labels within a tile until convergence and return one row per cell."""
    q, r = (tile[axis].to_numpy() for axis in _CELL_COLUMNS)
    # Flatten the tile into a padded array so that each neighbour is at a fixed index offset.
    width = np.ptp(r) + 3
    cell_indices = (q - q.min() + 1) * width + (r - r.min() + 1)
    offsets = np.array(NEIGHBOUR_OFFSETS) @ (width, 1)

    # Encode each label as one integer ordered by wave, then hub. Slots without a cell hold 0, so they are never updated.
    seeds = tile.append_column("place", pa.array(cell_indices)).drop_null()
    hub_ids, hub_ranks = np.unique(seeds["hub_id"].to_numpy(), return_inverse=True)
    labels = np.zeros((np.ptp(q) + 3) * width, np.int64)
    labels[cell_indices] = _UNREACHED
    targets = seeds["place"].to_numpy()
    candidates = seeds["wave"].to_numpy() * len(hub_ids) + hub_ranks
    while len(frontier := np.unique(targets[candidates < labels[targets]])):
        np.minimum.at(labels, targets, candidates)
        targets = (frontier[:, None] + offsets).ravel()
        candidates = np.repeat(labels[frontier] + len(hub_ids), len(offsets))

    cell_indices, first_rows = np.unique(cell_indices, return_index=True)
    waves, ranks = (
        pa.array(values, mask=labels[cell_indices] == _UNREACHED)
        for values in np.divmod(labels[cell_indices], len(hub_ids))
    )
    return pa.table(
        {
            "q": q[first_rows],
            "r": r[first_rows],
            "wave": waves,
            "hub_id": pa.array(hub_ids).take(ranks),
        }
    )
