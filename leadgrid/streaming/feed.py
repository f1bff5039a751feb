"""Streaming source for an archive folder.

Spark's built-in file source collects the full archive listing on the driver and skips zero-byte files.
This source lists the archive on the executors instead. New file keys are appended to a Parquet manifest, the stream
reads that manifest, and the executors load each file body by key.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.session import repartition_by_hash
from leadgrid.sources import filesystem
from leadgrid.sources.archive_folder import LISTING_SCHEMA, ArchiveFolder
from leadgrid.sources.scratch import workspace
from leadgrid.streaming.replay import watch_folder


class ArchiveFeed:
    """Emits each fully written JSON file in an archive once, tracking emitted files in a manifest in ``folder``."""

    def __init__(self, archive: ArchiveFolder, folder: str) -> None:
        self.spark = archive.spark
        self.archive = archive
        self.folder = folder
        filesystem.make_folder(self.spark, folder)

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame of the archive rows discovered by :meth:`poll`."""
        manifest = watch_folder(self.spark, self.folder, LISTING_SCHEMA).drop(
            "size_bytes"
        )
        return self.archive.with_bodies(repartition_by_hash(manifest, "file_key"))

    def poll(self) -> None:
        """Add unlisted files to the manifest, regardless of age. An interrupted poll is completed by the next call."""
        manifest = self.spark.read.schema(LISTING_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )
        completed_files = self.archive.listing().filter(
            F.col("file_key").endswith(".json")
        )
        with workspace(self.spark) as materialise:
            new_files = materialise(
                completed_files.join(manifest, "file_key", "left_anti")
            )
            if not new_files.isEmpty():
                new_files.write.parquet(f"{self.folder}/{uuid.uuid4().hex}")
