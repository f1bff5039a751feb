"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from leadgrid.llm.bin_search import best_fit_decreasing, consolidate_bins
from leadgrid.llm.tokenization import shared_encoder
from leadgrid.llm.workers import PerWorker, release_freed_memory, text_chunks
from leadgrid.session import get_parallelism
from leadgrid.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece with the document id, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (token ids as little-endian uint32 bytes). A null or empty text yields one piece containing
    only ``end_id``. Every row is treated as a document, even if its id is null or duplicated. Other columns are dropped.
    """
    texts = docs.select(
        F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")
    )
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    split_partition = partial(
        _split_batches,
        shared_encoder(docs.sparkSession, tokenizer_path, end_id),
        capacity,
    )
    return texts.mapInArrow(split_partition, schema).withColumnRenamed("doc", id_col)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = SEQUENCE_LENGTH, pool_size: int = 20_000
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` to each row.

    Only the lengths are shuffled. They are hash-partitioned into pools of about ``pool_size``, so each pool reflects
    the corpus's length distribution, and a task packs each pool with :mod:`leadgrid.llm.bin_search`. Duplicate rows are
    packed separately, and ties between equal-length pieces are broken arbitrarily. Both output columns are null if the
    length is null or not between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are overwritten;
    other columns are preserved.
    """
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.col("length").cast("long").alias("length"),
            F.struct("*").dropFields("sequence_id", "offset").alias("row"),
        )
    )
    num_pools = max(1, math.ceil(indexed.count() / pool_size))
    assignments = materialize(
        indexed.filter(F.col("length").between(1, capacity))
        .select(
            "number",
            "length",
            F.pmod(F.xxhash64("number"), F.lit(num_pools)).alias("pool"),
        )
        .repartition(get_parallelism(pieces.sparkSession), "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            "number long, sequence_id long, offset long",
        )
    )
    return indexed.join(assignments, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` as bytes and its pieces' ordered ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(id_col).alias("doc"), "ids"))
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_batches(
    encoder: PerWorker, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_freed_memory()
    for rows in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        token_ids, offsets = encoder.get().encode(rows["text"])
        piece_counts = -(-np.diff(offsets) // capacity)
        row_idx = parent_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            offsets[row_idx] + piece_idx * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc": rows["doc"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(
                    token_ids.astype("<u4", copy=False), 4 * piece_offsets
                ).cast(pa.binary()),
            }
        )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = consolidate_bins(
        best_fit_decreasing(pool["length"].to_numpy().tolist(), capacity), capacity
    )
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    sequence_idx = parent_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths)
    by_length = np.argsort(lengths, kind="stable")
    return pa.table(
        {
            "number": pool["number"],
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence_idx[by_length],
            "offset": (token_offsets[:-1] - token_offsets[bin_offsets[sequence_idx]])[
                by_length
            ],
        }
    )
