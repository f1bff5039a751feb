"""Store token ids in raw binary shards, with a minimal perfect hash index for lookup by key.

    shards/<n>.ids   raw little-endian 16- or 32-bit token ids; documents are sorted by key across shards in name order
    index/<n>.mph    the pilots of one index partition, then one slot per key: fingerprint, offset, shard, length
    documents/       Parquet: each document's key and location
    manifest.json    the token id dtype, each shard's start offset and each index partition's size; written last

Fetching a document takes three positional reads regardless of store size: its pilot, its slot and its token ids. The
index does not store keys. Missing keys are detected by comparing 64-bit fingerprints.
"""

import json
import math
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadgrid.llm.perfect_hash import (
    PILOT,
    bucket_count,
    bucket_index,
    find_pilots,
    slot_index,
)
from leadgrid.llm.tokenization import max_token_id, shared_encoder
from leadgrid.llm.workers import (
    PerWorker,
    to_record_batches,
    new_file,
    open_file,
    text_chunks,
)
from leadgrid.sources import filesystem

Batches = Iterator[pa.RecordBatch]

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_SHARD_FILE = "{}/shards/{:07}.ids"
_INDEX_FILE = "{}/index/{:07}.mph"
_MANIFEST_FILE = "{}/manifest.json"
_MAX_OPEN_FILES = 256


class DocumentLocation(NamedTuple):
    """The location of a document's token ids. Locations sort in write order."""

    shard: int
    offset: int
    n_tokens: int


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    keys_per_part: int = 100_000,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the store to the new directory ``path``.

    Each task writes one shard or indexes about ``keys_per_part`` keys. Keys are integers or strings.
    A null text is treated as empty and produces only ``end_id``. Every row is written: null keys sort first and are
    not indexed, and a duplicate key resolves to its first row, ordered by a hash of the text. Empty input produces
    an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    uri = filesystem.qualified_uri(spark, path)
    id_type = "<u2" if max(end_id, max_token_id(tokenizer_path)) < 2**16 else "<u4"

    texts = docs.select(
        F.col(key_col).alias("key"), F.col(text_col).cast("string").alias("text")
    )
    sorted_texts = (
        texts.withColumn("tie", F.xxhash64("text")).orderBy("key", "tie").drop("tie")
    )
    schema = _schema_with_key(
        texts, "shard int, offset long, n_tokens long, address long, fingerprint long"
    )
    write_shard = partial(
        _write_shard, uri, shared_encoder(spark, tokenizer_path, end_id), id_type
    )
    sorted_texts.mapInArrow(write_shard, schema).write.parquet(f"{path}/documents")

    locations = spark.read.schema(schema).parquet(f"{path}/documents")
    shard_stats = (
        locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"), F.count("key").alias("keys"))
        .collect()
    )
    num_parts = max(
        1, math.ceil(sum(shard["keys"] for shard in shard_stats) / keys_per_part)
    )
    part_sizes = dict(
        locations.where("key IS NOT NULL")
        .groupBy("address", "fingerprint")
        .agg(F.min(F.struct("shard", "offset", "n_tokens")).alias("first"))
        .select(
            "address",
            "fingerprint",
            "first.*",
            (F.shiftrightunsigned("address", 32) % num_parts).alias("part"),
        )
        .groupBy("part")
        .applyInArrow(
            lambda entries: _write_index(uri, entries), "part long, size long"
        )
        .collect()
    )
    token_counts = {shard["shard"]: shard["tokens"] for shard in shard_stats}
    manifest = {
        "id_type": id_type,
        "shard_starts": [
            0,
            *accumulate(
                token_counts.get(shard, 0)
                for shard in range(max(token_counts, default=-1) + 1)
            ),
        ],
        "part_sizes": [part_sizes.get(part, 0) for part in range(num_parts)],
    }
    with new_file(_MANIFEST_FILE.format(uri)) as file:
        file.write(json.dumps(manifest).encode())


def fetch_documents(
    keys: DataFrame, path: str, *, key_col: str = "doc_id"
) -> DataFrame:
    """Look up each row's key in a token store, without a shuffle.

    Returns the key, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (packed as
    little-endian unsigned 32-bit integers). The last three are null if the key is null or not in the store.
    """
    lookup_keys = keys.select(F.col(key_col).alias("key"))
    return _read_documents(
        lookup_keys, path, lambda reader, row: reader.find(row["key"])
    ).withColumnRenamed("key", key_col)


def read_stored_documents(
    spark: SparkSession, path: str, *, key_col: str = "doc_id"
) -> DataFrame:
    """Read every row in a store by key lookup, returning the same columns as :func:`fetch_documents`.

    The index does not cover null keys or the later rows of a duplicate key. Those rows are read from the locations
    recorded in ``documents/``, so each row is returned with its own token ids.
    """

    def resolve_location(reader: TokenReader, row: dict) -> DocumentLocation | None:
        indexed = reader.find(row["key"])
        recorded = DocumentLocation(*(row[name] for name in DocumentLocation._fields))
        return (
            recorded
            if row["key"] is None or (indexed is not None and indexed < recorded)
            else indexed
        )

    locations = spark.read.parquet(f"{path}/documents").select(
        "key", *DocumentLocation._fields
    )
    return _read_documents(locations, path, resolve_location).withColumnRenamed(
        "key", key_col
    )


class TokenReader:
    """Reads documents by key from the store at a URI or absolute path. Works without Spark, e.g. in a training loop."""

    def __init__(self, uri: str) -> None:
        self._uri = uri
        self._open = lru_cache(_MAX_OPEN_FILES)(open_file)
        with open_file(_MANIFEST_FILE.format(uri)) as file:
            manifest = json.loads(file.read())
        self._id_type = np.dtype(manifest["id_type"])
        self._shard_starts = manifest["shard_starts"]
        self._part_sizes = manifest["part_sizes"]

    def fetch(self, key: int | str | None) -> tuple[int, np.ndarray] | None:
        """Return a document's global token offset and token ids, or None if the key is not in the store."""
        location = self.find(key)
        return None if location is None else self.read(location)

    def find(self, key: int | str | None) -> DocumentLocation | None:
        """Return the indexed location of a key, or None if it is not found."""
        address, fingerprint = struct.unpack("<QQ", _hash_key(key))
        part = (address >> 32) % len(self._part_sizes)
        size = self._part_sizes[part]
        if key is None or size == 0:
            return None
        index = self._open(_INDEX_FILE.format(self._uri, part))
        pilot = _read_array(index, PILOT, bucket_index(address, size)).item()
        slot = _read_array(
            index,
            _SLOT_DTYPE,
            slot_index(address, fingerprint, pilot, size),
            skip=PILOT.itemsize * bucket_count(size),
        )
        stored_fingerprint, offset, shard, n_tokens = slot.item()
        return (
            DocumentLocation(shard, offset, n_tokens)
            if stored_fingerprint == fingerprint
            else None
        )

    def read(self, location: DocumentLocation) -> tuple[int, np.ndarray]:
        """Return the global token offset of a location and the token ids stored there."""
        shard = self._open(_SHARD_FILE.format(self._uri, location.shard))
        return self._shard_starts[location.shard] + location.offset, _read_array(
            shard, self._id_type, location.offset, location.n_tokens
        )


def _read_documents(
    df: DataFrame,
    path: str,
    resolve_location: Callable[[TokenReader, dict], DocumentLocation | None],
) -> DataFrame:
    spark = df.sparkSession
    schema = _schema_with_key(df, "start long, n_tokens long, ids binary")
    arrow_schema = to_arrow_schema(schema)
    reader = PerWorker(spark, TokenReader, uri=filesystem.qualified_uri(spark, path))

    def read_document(row: dict) -> dict:
        if (location := resolve_location(reader.get(), row)) is None:
            return {"key": row["key"]}
        start, ids = reader.get().read(location)
        return {
            "key": row["key"],
            "start": start,
            "n_tokens": len(ids),
            "ids": ids.astype("<u4").tobytes(),
        }

    def read_partition(batches: Batches) -> Batches:
        return to_record_batches(
            (read_document(row) for batch in batches for row in batch.to_pylist()),
            arrow_schema,
            "ids",
        )

    return df.mapInArrow(read_partition, schema)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, position: int, count: int = 1, skip: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(dtype.itemsize * count, skip + dtype.itemsize * position),
        dtype,
        count,
    )


def _hash_key(key: int | str | None) -> bytes:
    return xxhash.xxh3_128_digest(str(key).encode())


def _schema_with_key(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"key {df.schema['key'].dataType.simpleString()}, {fields_ddl}"
    )


def _write_shard(
    uri: str, encoder: PerWorker, id_type: str, batches: Batches
) -> Batches:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunks(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with new_file(_SHARD_FILE.format(uri, shard)) as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.get().encode(chunk["text"])
            file.write(ids.astype(id_type))
            hashes = np.frombuffer(
                b"".join(map(_hash_key, chunk["key"].to_pylist())), "<i8"
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "address": hashes[::2],
                    "fingerprint": hashes[1::2],
                }
            )
            tokens_written += len(ids)


def _write_index(uri: str, entries: pa.Table) -> pa.Table:
    part = entries["part"][0].as_py()
    pilots, slot_indices = find_pilots(
        *(
            entries[name].to_numpy().view(np.uint64)
            for name in ("address", "fingerprint")
        )
    )
    slots = np.empty(len(entries), _SLOT_DTYPE)
    for name in _SLOT_DTYPE.names:
        slots[name][slot_indices] = entries[name].to_numpy()
    with new_file(_INDEX_FILE.format(uri, part)) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [part], "size": [len(entries)]})
