"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_ALL_PARTITIONS = 2**31 - 1


class StreamJob(ABC):
    """Base class for a streaming query and the output tables it maintains.

    The checkpoint and output are both stored in ``folder``, so a job recreated with the same folder resumes where
    the previous one stopped. No job sets a watermark: sightings can arrive weeks late and must still be processed,
    so state is retained indefinitely.
    """

    # Required input columns.
    reads: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "update"

    def __init__(self, changes: DataFrame, folder: str) -> None:
        self.spark = changes.sparkSession
        self.changes = changes
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one non-empty micro-batch of ``changes``. Must be idempotent: the batch is retried after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored output."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``."""
        writer = self.changes.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def follow(self, interval: str, poll: Callable[[], None] | None = None) -> None:
        """Run until stopped with a trigger interval such as "1 minute", calling ``poll`` at the same interval."""
        now = F.current_timestamp()
        poll_interval = (
            self.spark.range(1)
            .select(now + F.lit(interval).cast("interval") - now)
            .first()[0]
        )
        query = self.start(processingTime=interval)
        try:
            while not query.awaitTermination(max(poll_interval.total_seconds(), 1)):
                if poll is not None:
                    poll()
        finally:
            query.stop()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 fails to cache a batch that reports an output ordering. This no-op coalesce clears the ordering.
        batch_df = batch_df.coalesce(_ALL_PARTITIONS).persist()
        try:
            # count() evaluates the whole batch, which Spark needs to commit its state even if nothing is written.
            if batch_df.count():
                self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def deduplicate_stream(
    stream: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Emit the first row per key by ``order_by``, in the batch where the key first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation reduces them
    before the shuffle. A key is new as long as all its rows have the same batch timestamp.
    """
    columns = [
        *order_by,
        *(name for name in stream.columns if name not in (key, *order_by)),
    ]
    aggregated = (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min(F.struct(*columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return aggregated.filter("is_new").select(key, "first.*").select(*stream.columns)
