"""Compact the archive's small files into one table, partitioned by map block."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.operators.archive import parse_archive_entries
from leadgrid.plans.locations import Locations
from leadgrid.sources.versions import replace_table

BLOCK_COLUMNS = ("block_q", "block_r")


class CompactedArchive(NamedTuple):
    """The archive's ``entries``, with full documents, and a ``manifest`` with one row per place file.

    Planning only needs file keys, so it can use the manifest instead of the archive.
    """

    entries: DataFrame
    manifest: DataFrame

    def summary(self) -> DataFrame:
        """Count files, documents and distinct places per block and business type."""
        keys = [*BLOCK_COLUMNS, "business_type"]
        places = self.entries.select(*keys, "place_id").distinct()
        return (
            self.manifest.unionByName(places, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.count("file_key").alias("files"),
                F.count_if(~F.col("readable")).alias("unreadable_files"),
                F.count_if(F.col("readable") & (F.col("documents") == 0)).alias(
                    "empty_files"
                ),
                F.sum("documents").alias("documents"),
                F.count("place_id").alias("places"),
            )
        )


def compact_archive(files: DataFrame, locations: Locations) -> CompactedArchive:
    """Write the entries and manifest tables. The archive is read once and never modified.

    The rebalance hint writes one file for a small partition and splits a large one across several tasks.
    """
    axial = hexgrid.parse_axial_coords(F.col("cell_id")).values()
    entries = parse_archive_entries(files).withColumns(
        {
            "is_document": F.isnotnull("document"),
            **dict(zip(BLOCK_COLUMNS, map(hexgrid.block, axial), strict=True)),
        }
    )
    stored = replace_table(
        entries.hint("rebalance", *BLOCK_COLUMNS),
        locations.table("archive", "entries"),
        partition_by=BLOCK_COLUMNS,
    )
    manifest = stored.groupBy(
        "file_key", "cell_id", "business_type", "landed_at", "readable", *BLOCK_COLUMNS
    ).agg(F.count_if("is_document").alias("documents"))
    return CompactedArchive(
        stored, replace_table(manifest, locations.table("archive", "manifest"))
    )
