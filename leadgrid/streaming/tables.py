"""Parquet sink tables with exactly-once writes per micro-batch.

Versions are grouped into one subfolder per ``BATCHES_PER_FOLDER`` batches, so a batch lists only the most recent ones.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadgrid.operators.skew import first_per_key
from leadgrid.sources import filesystem
from leadgrid.sources.scratch import workspace
from leadgrid.sources.versions import Version, list_versions, new_version

COMPACT_AFTER_BATCHES = 16
BATCHES_PER_FOLDER = 100

_CHANGES, _SNAPSHOT = "changes", "snapshot"


def _write_batch(df: DataFrame, folder: str, label: str, batch_id: int) -> None:
    with new_version(
        df.sparkSession,
        f"{folder}/{batch_id // BATCHES_PER_FOLDER:06d}",
        label,
        batch_id,
    ) as path:
        df.write.parquet(path)


def _iter_versions_newest_first(spark: SparkSession, folder: str) -> Iterator[Version]:
    for subfolder in reversed(filesystem.glob(spark, f"{folder}/[0-9]*")):
        yield from reversed(list_versions(spark, subfolder))


class AppendTable:
    """An append-only table. Each batch is written as one version, so a retried batch is detected and skipped.

    Every ``merge_after`` batches are compacted into a single version with few files, which supersedes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge_after: int = BATCHES_PER_FOLDER,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge_after = merge_after
        self._merged_folder = f"{folder}/merged"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        merged, unmerged = self._live_versions()
        if any(version.number >= batch_id for version in merged + unmerged):
            return
        if len(unmerged) + 1 < self.merge_after:
            _write_batch(df, self.folder, _CHANGES, batch_id)
        else:
            with new_version(
                self.spark, self._merged_folder, _CHANGES, batch_id
            ) as path:
                self._rows(unmerged).unionByName(df).hint("rebalance").write.parquet(
                    path
                )

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        merged, unmerged = self._live_versions()
        return self._rows(merged + unmerged)

    def _live_versions(self) -> tuple[list[Version], list[Version]]:
        """Return the merged versions and the single-batch versions written since the last merge."""
        merged = list_versions(self.spark, self._merged_folder)
        last_merged = merged[-1].number if merged else -1
        return merged, list(
            takewhile(
                lambda version: version.number > last_merged,
                _iter_versions_newest_first(self.spark, self.folder),
            )
        )

    def _rows(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Batches write only changed rows; reads take the latest per key.

    Every ``compact_after`` batches the table is compacted into a full snapshot, which bounds the merge cost of a read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER_BATCHES,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after

    def upsert(
        self, df: DataFrame, batch_id: int, remove_where: Column | None = None
    ) -> None:
        """Upsert rows by key, and delete the keys of rows matching ``remove_where``.

        If a batch both deletes and upserts a key, the upsert takes precedence.
        """
        versions = self._live_versions()
        if versions and versions[-1].number >= batch_id:
            return
        changes = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            (F.lit(False) if remove_where is None else remove_where).alias("_removed"),
            F.lit(batch_id).cast("long").alias("_batch_id"),
        )
        should_compact = len(versions) >= self.compact_after
        if should_compact:
            changes = self._latest(self._log(versions).unionByName(changes))
        _write_batch(
            changes, self.folder, _SNAPSHOT if should_compact else _CHANGES, batch_id
        )

    def add(
        self, deltas: DataFrame, batch_id: int, remove_where: Column | None = None
    ) -> None:
        """Add ``deltas``, which may have multiple rows per key, to the stored totals."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        with workspace(self.spark) as materialise:
            if self._live_versions(before_batch=batch_id):
                # Materialise the per-key sums, as they are used both to look up the stored totals and to update them.
                key_deltas = materialise(deltas.groupBy(*self.keys).agg(*sum_exprs))
                deltas = self.read(
                    before_batch=batch_id, only=key_deltas.select(*self.keys)
                ).unionByName(key_deltas)
            self.upsert(
                deltas.groupBy(*self.keys).agg(*sum_exprs), batch_id, remove_where
            )

    def read(
        self,
        before_batch: int | None = None,
        only: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current table, or its state just before batch ``before_batch``.

        ``only`` is either a DataFrame to semi-join on all of its columns, or a filter function whose added columns
        are also returned. In both cases, it must filter on columns that are immutable for a given key.
        """
        changelog = self._log(self._live_versions(before_batch))
        if callable(only):
            changelog = only(changelog)
        elif only is not None:
            join_key = F.struct(*only.columns)
            changelog = changelog.join(
                only.select(join_key.alias("_wanted")),
                join_key == F.col("_wanted"),
                "left_semi",
            )
        return self._latest(changelog).drop("_removed", "_batch_id")

    def _live_versions(self, before_batch: int | None = None) -> list[Version]:
        """Return the latest snapshot and the change versions written after it."""
        versions = []
        for version in _iter_versions_newest_first(self.spark, self.folder):
            if before_batch is None or version.number < before_batch:
                versions.append(version)
                if version.label == _SNAPSHOT:
                    break
        return versions[::-1]

    def _log(self, versions: Sequence[Version]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_batch_id", "long")
        )
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _latest(self, changelog: DataFrame) -> DataFrame:
        return first_per_key(
            changelog, self.keys, [F.desc("_batch_id"), F.asc("_removed")]
        ).filter("NOT _removed")
