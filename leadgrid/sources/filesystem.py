"""File and folder helpers for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, using the cluster's default file system if it has no scheme."""
    fs, target = _resolve_path(spark, path)
    return fs.makeQualified(target).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, target = _resolve_path(spark, path)
    return fs.exists(target)


def is_file_smaller_than(spark: SparkSession, path: str, size_bytes: int) -> bool:
    """Return whether the path is a single file smaller than ``size_bytes``."""
    fs, target = _resolve_path(spark, path)
    status = fs.getFileStatus(target)
    return status.isFile() and status.getLen() < size_bytes


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, target = _resolve_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(target) or ())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, target = _resolve_path(spark, path)
    fs.mkdirs(target)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    fs, target = _resolve_path(spark, path)
    fs.create(target, False).close()


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a folder created by this application for deletion when the application exits."""
    fs, target = _resolve_path(spark, path)
    fs.deleteOnExit(target)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a folder and delete it after the ``with`` block; fail if the path exists."""
    fs, target = _resolve_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target)
    try:
        yield
    finally:
        fs.delete(target, True)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder."""
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")
