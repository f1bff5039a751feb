"""Helpers for vectorized processing and file I/O in the executors' Python workers."""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadgrid.llm.arrays import chunks
from leadgrid.sources.task_files import locate

_CHUNK_BYTES = 2 * 2**20
_BYTES_PER_ROW = 512
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_chunks(texts: pa.Array) -> list[slice]:
    """Return slices covering about 2 MB of whole texts each, to bound the size of a task's working arrays."""
    return chunks(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, _CHUNK_BYTES
    )


def chunked_text_udf(
    func: Callable[..., pa.Array], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks to a text column and any additional columns.

    Spark's default batch size of 64 MB costs each task several times that in memory, so it is lowered unless the
    session sets it explicitly.
    """
    conf = SparkSession.active().conf
    conf.set(
        _BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, None) or str(4 * _CHUNK_BYTES)
    )

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in text_chunks(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_chunks, schema)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about 2 MB, estimating row size from the length of ``payload_field``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _BYTES_PER_ROW + len(row.get(payload_field) or b"")
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def release_freed_memory() -> None:
    """Return memory freed by this worker's earlier tasks to the operating system.

    Spark reuses workers across stages. Arrow and NumPy each retain freed memory, and neither can reuse the
    other's, so a memory-intensive stage would otherwise add its peak usage to that of earlier stages.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class PerWorker:
    """An object built lazily from broadcast arguments, once per worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, **arguments) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(**state["arguments"])
        return state["built"]


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = locate(uri)
    return fs.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed tasks can be retried safely."""
    fs, path = locate(uri)
    directory = posixpath.dirname(path)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.tmp"
    fs.create_dir(directory)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
