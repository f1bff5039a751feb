"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadgrid.session import temporary_settings
from leadgrid.sources import filesystem

Materialiser = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="leadgrid-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a scratch folder path that is unique across jobs and runs."""
    return f"{get_shared_folder(spark)}/leadgrid-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once and read them back from shared storage.

    This truncates the lineage, survives executor loss, allows downstream column pruning, and gives the planner
    an accurate size for choosing broadcast joins. The new folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "step")
    rows.write.partitionBy(*partition_by).parquet(path)
    filesystem.remove_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits.

    Each step's shuffle files are deleted once its table is written, so a multi-step job only needs disk space for its
    largest step. Call :func:`materialize` inside the block for results that must outlive it.
    """
    folder = new_scratch_folder(spark, "work")

    def materialize_in_workspace(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF), filesystem.temporary_folder(
        spark, folder
    ):
        yield materialize_in_workspace
