"""Search cell generation inside territories and around hubs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.operators.planning import processed_cells
from leadgrid.session import repartition_by_hash
from leadgrid.sources.inputs import SCHEMAS
from leadgrid.sources.literals import create_dataframe
from leadgrid.spatial.points import filter_valid_hubs, with_cell
from leadgrid.spatial.polygons import compute_cell_spans

DEFAULT_RINGS = 1


def create_single_territory(
    spark: SparkSession, vertices: Sequence[tuple[float, float]]
) -> DataFrame:
    """Create a single-territory DataFrame from (longitude, latitude) vertices."""
    return create_dataframe(
        spark,
        [(0, None, [list(vertex) for vertex in vertices])],
        SCHEMAS["territories"],
    )


def polyfill_territories(territories: DataFrame) -> DataFrame:
    """Return ``territory_id``, ``q``, ``r``, ``cell_id`` and centre for every cell whose centre lies in a territory."""
    q, r = F.col("q"), F.col("r")
    cells = compute_cell_spans(territories).withColumn(
        "q", F.explode(F.sequence("first_q", "last_q"))
    )
    return cells.select(
        "territory_id",
        q,
        r,
        hexgrid.cell_id(q, r).alias("cell_id"),
        *hexgrid.centre(q, r),
    )


def region_cells(territories: DataFrame) -> DataFrame:
    """Return the search points (cell ids and centres) for each territory."""
    return polyfill_territories(territories).drop("q", "r")


def explode_disk_offsets(hubs: DataFrame) -> DataFrame:
    """Explode each hub to one row per offset ``(dq, dr)`` within its rings, distributing large disks across tasks."""
    rings = F.coalesce("rings", F.lit(DEFAULT_RINGS)).cast("long")
    dr = F.col("dr")
    disk_rows = repartition_by_hash(
        hubs.withColumn("dr", hexgrid.explode_range(-rings, rings)), "hub_id", "dr"
    )
    return disk_rows.withColumn(
        "dq",
        hexgrid.explode_range(
            F.greatest(-rings, -rings - dr), F.least(rings, rings - dr)
        ),
    )


def hub_cells(hubs: DataFrame) -> DataFrame:
    """Return the distinct cells around all hubs, with the number of covering hubs and the grid distance to the nearest."""
    q, r = F.col("q"), F.col("r")
    return (
        explode_disk_offsets(with_cell(filter_valid_hubs(hubs)))
        .groupBy(F.expr("q + dq").alias("q"), F.expr("r + dr").alias("r"))
        .agg(
            F.min("hub_id").alias("first_hub_id"),
            F.count("*").alias("hub_count"),
            F.min(hexgrid.hex_distance(F.col("dq"), F.col("dr")))
            .cast("int")
            .alias("min_steps"),
        )
        .select(
            hexgrid.cell_id(q, r).alias("cell_id"),
            *hexgrid.centre(q, r),
            "first_hub_id",
            "hub_count",
            "min_steps",
        )
    )


def search_points(hub_cells_df: DataFrame, territory_cells_df: DataFrame) -> DataFrame:
    """Union and deduplicate hub and territory cells into a ``search_cells`` table. Accepts planar or H3 cells."""
    cells = hub_cells_df.unionByName(territory_cells_df, allowMissingColumns=True)
    return cells.groupBy("cell_id").agg(
        F.min("lat").alias("lat"), F.min("lng").alias("lng")
    )


def territory_progress(
    territories: DataFrame, cells: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the planned and processed cells in each territory.

    Territories are never exploded into cells. Each 64-cell row of a block is encoded as one bitmap,
    and each territory span counts the set bits within its range.
    """
    flags = ("planned", "processed")
    flagged_cells = cells.select("cell_id", F.lit("planned").alias("flag")).union(
        processed_cells(files).withColumn("flag", F.lit("processed"))
    )
    cell_bit = F.expr(f"shiftleft(1L, int(pmod(q, {hexgrid.BLOCK_CELLS})))")
    bitmaps = (
        flagged_cells.withColumns(hexgrid.parse_axial_coords(F.col("cell_id")))
        .filter(F.col("cell_id") == hexgrid.cell_id(F.col("q"), F.col("r")))
        .groupBy("r", hexgrid.block(F.col("q")).alias("block_q"))
        .agg(
            *(
                F.bit_or(F.when(F.col("flag") == flag, cell_bit)).alias(flag)
                for flag in flags
            )
        )
    )
    span_mask = F.expr(
        f"shiftleft(shiftrightunsigned(-1L, int(63 - (last_q - first_q))), int(pmod(first_q, {hexgrid.BLOCK_CELLS})))"
    )
    counts = (
        compute_cell_spans(territories)
        .join(bitmaps, ["r", "block_q"], "left")
        .groupBy("territory_id")
        .agg(
            F.sum(F.expr("last_q - first_q + 1")).alias("total_cells"),
            *(
                F.sum(F.bit_count(F.col(flag).bitwiseAND(span_mask))).alias(
                    f"{flag}_cells"
                )
                for flag in flags
            ),
        )
    )
    progress = (
        territories.select("territory_id")
        .join(counts, "territory_id", "left")
        .fillna(0)
    )
    return progress.withColumn(
        "processed_share", F.try_divide("processed_cells", "total_cells")
    )
