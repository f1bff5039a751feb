"""Exact distributed k-nearest-neighbour scoring. Neither the examples nor the queries need to fit on one machine."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.llm.workers import release_freed_memory
from leadgrid.session import get_rows_per_slice, get_task_slots
from leadgrid.sources.scratch import Materialiser

_CANDIDATE_SCHEMA = "number long, cosine double, good long, voters long"
_QUERIES_AT_ONCE, _EXAMPLES_AT_ONCE = 512, 256
_MAX_RUN_LENGTH = 256


def compute_knn_scores(
    queries: DataFrame, examples: DataFrame, neighbours: int, checkpoint: Materialiser
) -> DataFrame:
    """Return a ``score`` per query ``number``: the cosine-weighted fraction of its neighbours labelled positive.

    Both inputs must be materialized and have a unit ``vector`` column. Each query has a unique ``number``. Each example
    row aggregates ``voters`` examples, of which ``good`` are positive. Ties with the k-th neighbour are included.
    Queries with no positive cosine similarity to any example are omitted.

    Every query is compared with every example, in tiles of up to roughly ``spark.leadgrid.rowsPerSlice`` rows per
    side. Examples are shuffled one slice at a time to limit disk usage.
    """
    spark = queries.sparkSession
    rows_per_slice = get_rows_per_slice(spark)
    task_slots = get_task_slots(spark)
    num_tiles = task_slots * max(
        math.ceil(queries.count() / (task_slots * rows_per_slice)), 1
    )
    num_slices = max(math.ceil(examples.count() / rows_per_slice), 1)
    tiled_queries = queries.withColumn(
        "tile", F.pmod(F.hash("number"), F.lit(num_tiles))
    )

    def find_slice_candidates(slice_id: int) -> DataFrame:
        example_slice = examples.filter(
            F.pmod(F.xxhash64("vector"), F.lit(num_slices)) == slice_id
        )
        replicated = example_slice.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
        )
        combined = tiled_queries.unionByName(
            replicated, allowMissingColumns=True
        ).repartitionById(num_tiles, "tile")
        return checkpoint(
            combined.groupBy("tile").applyInArrow(
                lambda tile: _tile_candidates(tile, neighbours), _CANDIDATE_SCHEMA
            )
        )

    candidates = reduce(DataFrame.union, map(find_slice_candidates, range(num_slices)))
    by_cosine = Window.partitionBy("number").orderBy(F.desc("cosine"))
    num_nearer = F.sum("voters").over(by_cosine) - F.sum("voters").over(
        by_cosine.rangeBetween(0, 0)
    )
    positive_weight, total_weight = (
        F.sum(F.col("cosine") * F.col(name)) for name in ("good", "voters")
    )
    nearest = candidates.withColumn("nearer", num_nearer).filter(
        F.col("nearer") < neighbours
    )
    return nearest.groupBy("number").agg(
        (positive_weight / total_weight).alias("score")
    )


def _tile_candidates(tile: pa.Table, neighbours: int) -> pa.Table:
    """Return a small superset of each query's nearest neighbours within the tile."""
    release_freed_memory()
    is_query = tile["number"].is_valid().to_numpy()
    query_rows = np.flatnonzero(is_query)
    example_rows = np.flatnonzero(~is_query)
    example_vectors = _take_vectors(tile, example_rows)
    candidates = [(query_rows[:0], example_rows[:0], np.zeros(0))]
    for start in range(
        0, len(query_rows) if len(example_rows) else 0, _QUERIES_AT_ONCE
    ):
        batch_rows = query_rows[start : start + _QUERIES_AT_ONCE]
        query_idx, example_idx, cosine = _close_pairs(
            _take_vectors(tile, batch_rows), example_vectors, neighbours
        )
        candidates.append((batch_rows[query_idx], example_rows[example_idx], cosine))
    query_idx, example_idx, cosine = map(np.concatenate, zip(*candidates, strict=True))
    label_counts = {name: tile[name].take(example_idx) for name in ("good", "voters")}
    return pa.table(
        {"number": tile["number"].take(query_idx), "cosine": cosine, **label_counts}
    )


def _take_vectors(tile: pa.Table, indices: np.ndarray) -> np.ndarray:
    """Gather the vectors at the ascending row ``indices``, batch by batch to avoid copying the whole tile."""
    vectors = np.empty((len(indices), len(tile["vector"][0])))
    start = 0
    for batch in tile["vector"].chunks:
        lo, hi = np.searchsorted(indices, [start, start + len(batch)])
        vectors[lo:hi] = (
            batch.flatten()
            .to_numpy()
            .reshape(-1, vectors.shape[1])[indices[lo:hi] - start]
        )
        start += len(batch)
    return vectors


def _close_pairs(
    queries: np.ndarray, examples: np.ndarray, neighbours: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, example index and cosine of pairs whose cosine is positive and meets the query's cutoff.

    The cutoff is the smallest of the top ``neighbours`` maxima over segments of examples. At least that many examples
    meet it, so it never prunes a true neighbour, and computing it does not require sorting all cosines.
    """
    segment_size = min(len(examples) // (16 * neighbours) + 1, _MAX_RUN_LENGTH)
    top_k = np.full((len(queries), neighbours), np.finfo(float).tiny)
    candidates = []
    for start in range(0, len(examples), _EXAMPLES_AT_ONCE):
        cosines = queries @ examples[start : start + _EXAMPLES_AT_ONCE].T
        maxima = np.maximum.reduceat(
            cosines, np.arange(0, cosines.shape[1], segment_size), axis=1
        )
        top_k = np.sort(np.hstack([top_k, maxima]), axis=1)[:, -neighbours:]
        active_rows = np.flatnonzero(maxima.max(axis=1) >= top_k[:, 0])
        row_idx, example_idx = np.divmod(
            np.flatnonzero(cosines[active_rows] >= top_k[active_rows, :1]),
            cosines.shape[1],
        )
        candidates.append(
            (
                active_rows[row_idx],
                start + example_idx,
                cosines[active_rows[row_idx], example_idx],
            )
        )
    query_idx, example_idx, cosine = map(np.concatenate, zip(*candidates, strict=True))
    meets_cutoff = cosine >= top_k[query_idx, 0]
    return query_idx[meets_cutoff], example_idx[meets_cutoff], cosine[meets_cutoff]
