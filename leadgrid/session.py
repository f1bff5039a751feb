"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SLICE = "spark.leadgrid.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
BROADCAST_ROWS = "spark.leadgrid.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Streaming jobs keep state for every place. Use RocksDB so that it need not fit in the executor heap.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Documents are read in full, so variant shredding would only slow down writes.
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, applying ``settings`` as overrides."""
    builder = SparkSession.builder.appName("leadgrid").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows per key, or edges per graph, to process without splitting."""
    return int(spark.conf.get(ROWS_PER_SLICE, str(DEFAULT_ROWS_PER_SLICE)))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, str(DEFAULT_BROADCAST_ROWS)))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into very few tasks.
    """
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_by_hash(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by a hash of ``keys`` into exactly ``tasks`` partitions (default: :func:`get_parallelism`).

    The keys are hashed first because Spark would eliminate the shuffle if the data were already partitioned by
    them, and could then coalesce the partitions.
    """
    return df.repartition(tasks or get_parallelism(df.sparkSession), F.xxhash64(*keys))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle executors.

    Returns the results in argument order. Waits for all steps, then raises the first failure in that order, if any.
    """

    def with_job_properties(step: Callable[[], object]) -> Callable[[], object]:
        # Without pinned threads there is nothing to inherit, and PySpark returns the session instead of a decorator.
        decorator = inheritable_thread_target(spark)
        return decorator(step) if callable(decorator) else step

    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(with_job_properties(step)) for step in steps]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
