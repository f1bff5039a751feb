"""Versioned outputs that are replaced atomically.

An output is a folder of numbered versions. A version is committed once its marker file exists, and readers
use the latest committed version. A job that fails midway therefore leaves the previous version current,
and a job can safely read the table it is replacing. Each output supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadgrid.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    """A committed write. The label identifies what produced it, so that a restarted job can find its own output."""

    number: int
    label: str
    path: str


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions in a folder, oldest first."""
    versions = []
    for marker in filesystem.glob(spark, f"{folder}/*/{_COMMIT_MARKER}"):
        path = marker.removesuffix(f"/{_COMMIT_MARKER}")
        number, label, _attempt = path.rpartition("/")[2].split("-")
        versions.append(Version(int(number), label, path))
    return sorted(versions)


def current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been written to {folder}")
    return versions[-1].path


@contextmanager
def new_version(
    spark: SparkSession, folder: str, label: str = "full", number: int | None = None
) -> Iterator[str]:
    """Yield a new version path to write to, and commit it if the ``with`` block exits without an error."""
    if not label.isalnum():
        raise ValueError(
            f"a version label consists of letters and digits, got {label!r}"
        )
    if number is None:
        number = (
            max((version.number for version in list_versions(spark, folder)), default=0)
            + 1
        )
    path = f"{folder}/{number:08d}-{label}-{uuid.uuid4().hex[:8]}"
    yield path
    filesystem.create_marker(spark, f"{path}/{_COMMIT_MARKER}")


def replace_table(
    df: DataFrame, folder: str, label: str = "full", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table in ``folder``, and read it back."""
    spark = df.sparkSession
    with new_version(spark, folder, label) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`."""
    return spark.read.parquet(current_path(spark, folder))
