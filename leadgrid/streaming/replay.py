"""Helpers for streaming from a folder and replaying a stored table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadgrid.sources import filesystem
from leadgrid.sources.versions import current_path, list_versions, new_version
from leadgrid.streaming.job import StreamJob

REPLAY_BATCHES = 3


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def replay(
    history: DataFrame,
    job_factory: Callable[[DataFrame, str], StreamJob],
    folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Backfill a streaming job's state and output from stored history, and return the output.

    Rows are assigned to batches round-robin, so each batch spans the whole history and most rows arrive late. The
    job restarts from its checkpoint for every batch. An interrupted replay resumes on the next call, and files
    added to ``<folder>/inbox`` afterwards continue the same stream.
    """
    spark = history.sparkSession
    staging_dir = f"{folder}/waiting"
    inbox_dir = f"{folder}/inbox"
    if not list_versions(spark, staging_dir):
        with new_version(spark, staging_dir) as path:
            batched = history.withColumn(
                "delivery", F.monotonically_increasing_id() % num_batches
            )
            batched.write.partitionBy("delivery").parquet(path)
    filesystem.make_folder(spark, inbox_dir)
    job = job_factory(watch_folder(spark, inbox_dir, history.schema), folder)
    pending_partitions = filesystem.glob(
        spark, f"{current_path(spark, staging_dir)}/delivery=*"
    )
    for partition_path in pending_partitions:
        filesystem.move(
            spark,
            partition_path,
            f"{inbox_dir}/history-{partition_path.rpartition('=')[2]}",
        )
        job.catch_up()
    if not pending_partitions:
        job.catch_up()
    return job.result()
