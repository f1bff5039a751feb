"""The archive as a folder of immutable JSON files.

Spark's writers cannot control file names, and its readers list the whole directory tree before opening any file. The
daily load already knows its keys, so executors create, check and read files by key, in parallel. The cost of a
daily run therefore scales with that day's searches rather than the size of the archive. Jobs that do
need all keys list them on the executors, without reading the file bodies.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.session import repartition_by_hash
from leadgrid.sources import filesystem
from leadgrid.sources.inputs import SCHEMAS
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize
from leadgrid.sources.task_files import locate
from leadgrid.tasks import register_pickle_by_value

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = "file_key string, landed_at timestamp_ntz, size_bytes bigint"

_TREE_SCHEMA = f"{LISTING_SCHEMA}, is_folder boolean"
# Cell folders are nested up to three levels deep. They are distributed across tasks before being listed.
_FOLDER_LEVELS = 3


class ArchiveFolder:
    """A folder that stores each file with its archive key as the relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._uri = filesystem.qualified_uri(spark, self.path)

    def scan(self, previous_archive: DataFrame | None = None) -> DataFrame:
        """Return every file as an archive row with its ``size_bytes``, including empty and unexpected files.

        Bodies are read only if a query uses them. ``previous_archive`` holds the rows of an archive that this folder
        extends; they are included and take precedence over files with the same key.
        """
        listing = materialize(self.listing())
        if previous_archive is None:
            return self.with_bodies(listing)
        return with_size(previous_archive).unionByName(
            self.with_bodies(listing.join(previous_archive, "file_key", "left_anti"))
        )

    def listing(self) -> DataFrame:
        """Return each file's key, modification time and size. Every evaluation lists the folder again."""
        tree = create_dataframe(self.spark, [("", None, None, True)], _TREE_SCHEMA)
        for level in range(_FOLDER_LEVELS + 1):
            tree = self._on_executors(
                partial(_list_folders, level == _FOLDER_LEVELS), tree, _TREE_SCHEMA
            )
        return tree.filter("NOT is_folder").drop("is_folder")

    def with_bodies(self, listing: DataFrame) -> DataFrame:
        """Add the ``body`` of each listed ``file_key``."""
        register_pickle_by_value(_read_body, locate)
        uri = self._uri

        @F.arrow_udf("string")
        def read_bodies(keys: pa.Array) -> pa.Array:
            store, root = locate(uri)
            return pa.array(
                [_read_body(store, f"{root}/{key}") for key in keys.to_pylist()],
                pa.string(),
            )

        return listing.withColumn("body", read_bodies("file_key"))

    def present(self, keys: DataFrame) -> DataFrame:
        """Return the ``file_key`` values that exist in the folder."""
        if not filesystem.exists(self.spark, self.path):
            return keys.select("file_key").limit(0)
        return self._on_executors(
            _filter_existing_files, keys.select("file_key"), "file_key string"
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Read an archive row for each existing ``file_key``; ``landed_at`` is the modification time in UTC."""
        return self._on_executors(
            _read_files, keys.select("file_key"), SCHEMAS["landed_files"]
        )

    def create(self, files: DataFrame) -> int:
        """Write each ``body`` under its ``file_key`` unless that file exists, and return how many were written.

        Each file is written atomically, so task retries are safe.
        """
        return self._on_executors(
            _write_files_if_absent, files.select("file_key", "body"), "file_key string"
        ).count()

    def _on_executors(
        self, func: Callable[[str, Batches], Batches], df: DataFrame, schema: str
    ) -> DataFrame:
        register_pickle_by_value(_get_file_info, locate)
        return repartition_by_hash(df, "file_key").mapInArrow(
            partial(func, self._uri), schema
        )


def with_size(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` to archive rows that come from a table."""
    return files.withColumn("size_bytes", F.octet_length("body").cast("long"))


def _list_folders(recursive: bool, uri: str, batches: Batches) -> Batches:
    """Replace each folder in a listing with its contents."""
    store, root = locate(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch["file_key"].filter(batch["is_folder"]).to_pylist():
            selector = arrow_fs.FileSelector(
                f"{root}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=recursive,
            )
            rows = [
                {
                    "file_key": info.path.removeprefix(f"{root}/"),
                    "landed_at": info.mtime_ns // 1000 if info.is_file else None,
                    "size_bytes": info.size,
                    "is_folder": not info.is_file,
                }
                for info in store.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _read_body(store: arrow_fs.FileSystem, path: str) -> str:
    with store.open_input_stream(path, compression=None) as stream:
        return stream.read().decode(errors="replace")


def _get_file_info(
    uri: str, batch: pa.RecordBatch
) -> tuple[arrow_fs.FileSystem, list[arrow_fs.FileInfo]]:
    """Return the folder's file system and the file info for each key in the batch."""
    store, root = locate(uri)
    keys = batch["file_key"].to_pylist()
    for key in keys:
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} does not name a file inside the archive")
    return store, store.get_file_info([f"{root}/{key}" for key in keys])


def _filter_existing_files(uri: str, batches: Batches) -> Batches:
    for batch in batches:
        _, file_infos = _get_file_info(uri, batch)
        yield batch.filter([info.is_file for info in file_infos])


def _read_files(uri: str, batches: Batches) -> Batches:
    schema = pa.schema(
        {"file_key": pa.string(), "landed_at": pa.timestamp("us"), "body": pa.string()}
    )
    for batch in batches:
        store, file_infos = _get_file_info(uri, batch)
        rows = []
        for key, info in zip(batch["file_key"].to_pylist(), file_infos, strict=True):
            if info.is_file:
                rows.append(
                    {
                        "file_key": key,
                        "landed_at": info.mtime_ns // 1000,
                        "body": _read_body(store, info.path),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _write_files_if_absent(uri: str, batches: Batches) -> Batches:
    for batch in batches:
        store, file_infos = _get_file_info(uri, batch)
        missing_mask = [info.type == arrow_fs.FileType.NotFound for info in file_infos]
        for info, body, is_missing in zip(
            file_infos, batch["body"], missing_mask, strict=True
        ):
            if is_missing:
                temp_path = f"{info.path}.{uuid.uuid4().hex}.tmp"
                store.create_dir(posixpath.dirname(info.path))
                with store.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                store.move(temp_path, info.path)
        yield batch.select(["file_key"]).filter(missing_mask)
