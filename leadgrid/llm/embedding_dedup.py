"""Embedding deduplication: candidate retrieval by binary code from multi-index Hamming tables, then exact reranking.

Identical vectors collapse into one ``node``. Each key of a node's code assigns it to a bucket in one table. Buckets
are split into blocks, and a tile pairs a block with itself or another block, so no task processes more than two blocks
of a skewed bucket at once. Tiles are searched twice: first with the codes only, then with the vectors of the nodes
that have a nearby code. Pairs are never shuffled: a task emits only each node's link count and one edge into its
component. Links within a dense cluster (see :mod:`leadgrid.llm.crowds`) are derived from its size, so tiles compare
its members only with nodes outside the cluster.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.llm.arrays import (
    chunks,
    matrix_to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
)
from leadgrid.llm.crowds import NO_CLUSTER, DenseClusters, find_dense_clusters
from leadgrid.llm.linking import with_first_doc
from leadgrid.llm.quantisation import BinaryCoder, fit_coder, to_unit_vectors
from leadgrid.llm.workers import PerWorker
from leadgrid.operators.components import connected_components, compute_component_labels
from leadgrid.operators.skew import join_lookup
from leadgrid.sources.scratch import Materialiser, materialize, workspace

Batches = Iterator[pa.RecordBatch]

_TILE_KEYS = ["bucket", "table", "low", "high"]
_BLOCK_SIZE = 128
_PAIR_BATCH_SIZE = 2**14
_VECTOR_BATCH_SIZE = 1024


def find_embedding_duplicates(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = 0.93,
    recall: float = 0.995,
    sample_size: int = 8192,
) -> DataFrame:
    """Link vectors of the same label and dimension whose double-precision cosine similarity is at least ``threshold``.

    Return each row's id, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the lowest id
    in its connected component) and ``kept`` (whether the row has that id). Pairs below the threshold are never linked.
    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. The binary coder is fitted on at most ``sample_size`` distinct vectors, but every row is indexed.

    A row has no links, and is kept, if its id or label is null or its vector is null, empty, zero or has a null or
    non-finite component. Duplicate rows count as separate vectors and link to each other. Without ``label_col``
    all rows are compared. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    label = F.col(label_col) if label_col else F.lit(0)
    vector = F.col(vector_col)
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    group = F.xxhash64(label, F.size(vector))
    node = F.when(
        F.col(id_col).isNotNull() & label.isNotNull() & is_valid,
        F.xxhash64(group, vector),
    )
    with workspace(df.sparkSession) as checkpoint:
        vectors = checkpoint(
            df.select(id_col, node, group, vector).toDF(
                "doc", "node", "group", "vector"
            )
        )
        nodes = checkpoint(
            vectors.filter("node IS NOT NULL")
            .groupBy("node", "group")
            .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
        )
        links = nodes.filter("copies > 1").selectExpr(
            "node", "node AS partner", "copies - 1 AS links"
        )
        if not nodes.isEmpty():
            coder, clusters = _fit_coder_and_clusters(
                nodes, threshold, recall, sample_size
            )
            encoded = checkpoint(_with_codes(nodes, coder, clusters))
            links = links.union(_link_within_clusters(encoded, checkpoint)).union(
                _find_remaining_links(encoded, coder, threshold, checkpoint)
            )
        components = connected_components(links.selectExpr("node AS a", "partner AS b"))
        degrees = checkpoint(links.groupBy("node").agg(F.sum("links").alias("links")))
        doc_components = with_first_doc(
            vectors.select("doc", "node"), components, checkpoint
        )
        with_degrees = join_lookup(
            doc_components, degrees, ["node"], "left", spread_by=["doc"]
        )
        return materialize(
            with_degrees.select(
                F.col("doc").alias(id_col),
                F.coalesce("links", F.lit(0)).alias("n_links"),
                F.col("first_doc").alias("component_id"),
                F.col("doc").eqNullSafe(F.col("first_doc")).alias("kept"),
            )
        )


def _fit_coder_and_clusters(
    nodes: DataFrame, threshold: float, recall: float, sample_size: int
) -> tuple[BinaryCoder, DenseClusters]:
    group_stats = nodes.groupBy("group").agg(
        F.count("*").alias("size"), F.max(F.size("vector")).alias("width")
    )
    max_group_size, width = group_stats.agg(F.max("size"), F.max("width")).first()
    sampled_nodes = F.broadcast(nodes.select("node").orderBy("node").limit(sample_size))
    sample = (
        nodes.join(sampled_nodes, "node")
        .select("node", "vector")
        .toArrow()
        .sort_by("node")["vector"]
    )
    unit_vectors = to_unit_vectors(sample.combine_chunks(), width)
    return fit_coder(
        unit_vectors, threshold, recall, max_group_size
    ), find_dense_clusters(unit_vectors, threshold)


def _with_codes(
    nodes: DataFrame, coder: BinaryCoder, clusters: DenseClusters
) -> DataFrame:
    """Add each node's hash table keys (``keys``) and cluster index (``crowd``)."""
    shared_coder, shared_clusters = (
        PerWorker(nodes.sparkSession, type(model), **vars(model))
        for model in (coder, clusters)
    )

    def encode_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(vectors, len(shared_coder.get().mean))
        return to_struct_array(
            keys=matrix_to_list_array(shared_coder.get().keys(unit_vectors)),
            crowd=shared_clusters.get().of(unit_vectors),
        )

    @F.arrow_udf("keys array<int>, crowd int")
    def encode_udf(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        return pa.concat_arrays(
            [encode_batch(vectors.slice(start, _VECTOR_BATCH_SIZE)) for start in starts]
        )

    return nodes.withColumn("code", encode_udf("vector")).select(
        *nodes.columns, "code.*"
    )


def _link_within_clusters(encoded: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Link each clustered ``node`` to its cluster's lowest node (``partner``) and count ``links`` to other members."""
    members = encoded.filter(F.col("crowd") != NO_CLUSTER)
    cluster_keys = ["group", "crowd"]
    cluster_stats = checkpoint(
        members.groupBy(*cluster_keys).agg(
            F.min("node").alias("partner"), F.sum("copies").alias("count")
        )
    )
    joined = join_lookup(
        members, cluster_stats, cluster_keys, spread_by=["node"], sizes=cluster_stats
    )
    return joined.selectExpr("node", "partner", "count - copies AS links")


def _find_remaining_links(
    encoded: DataFrame, coder: BinaryCoder, threshold: float, checkpoint: Materialiser
) -> DataFrame:
    """Find links between nodes that do not share a cluster.

    Each row holds a ``node``, a ``partner`` in the same component and a partial ``links`` count.
    """
    members = _assign_tiles(encoded, checkpoint)
    schema = members.select(*_TILE_KEYS, "node", "block").schema
    candidates = _group_by_tile(members).mapInArrow(
        partial(_retrieve_candidates, coder.radius), schema
    )
    tiles = _group_by_tile(candidates.join(encoded, "node"), "copies", "vector")
    rerank = partial(_rerank, coder.radius, len(coder.mean), threshold)
    return checkpoint(tiles.mapInArrow(rerank, "node long, partner long, links long"))


def _assign_tiles(encoded: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Return one row for each tile that a node belongs to.

    A bucket's largest cluster occupies the last blocks, which are never paired with each other.
    """
    entries = encoded.select(
        "node", "group", "crowd", F.posexplode("keys").alias("table", "key")
    ).select(
        "node", "crowd", "table", F.xxhash64("group", "table", "key").alias("bucket")
    )
    cluster_sizes = (
        entries.filter(F.col("crowd") != NO_CLUSTER).groupBy("bucket", "crowd").count()
    )
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "crowd")).alias("largest")
    )
    bucket_sizes = (
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .join(largest_clusters, "bucket", "left")
    )
    num_other_nodes = (F.col("count") - F.coalesce("largest.count", F.lit(0))).alias(
        "outsiders"
    )
    mixed_buckets = checkpoint(
        bucket_sizes.select(
            "bucket", "count", F.expr("largest.crowd AS largest"), num_other_nodes
        ).filter("outsiders > 0")
    )

    num_other_blocks, num_cluster_blocks = (
        F.ceil(F.expr(size) / _BLOCK_SIZE)
        for size in ("outsiders", "count - outsiders")
    )
    in_largest_cluster = F.col("crowd") == F.col("largest")
    block = F.when(
        in_largest_cluster, num_other_blocks + F.pmod("node", num_cluster_blocks)
    ).otherwise(F.pmod("node", num_other_blocks))
    num_paired_blocks = F.when(in_largest_cluster, num_other_blocks).otherwise(
        num_other_blocks + num_cluster_blocks
    )
    return (
        join_lookup(
            entries, mixed_buckets, ["bucket"], spread_by=["node"], sizes=mixed_buckets
        )
        .join(encoded.select("node", "keys"), "node")
        .withColumns(
            {
                "block": block,
                "other": F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)),
            }
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _group_by_tile(members: DataFrame, *extra_cols: str) -> DataFrame:
    member = F.struct("node", "block", "crowd", "keys", *extra_cols)
    return members.groupBy(*_TILE_KEYS).agg(F.collect_list(member).alias("members"))


def _find_hamming_pairs(
    radius: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For each chunk of tiles, yield its members and the index pairs whose codes are within the Hamming radius.

    A pair that collides in several tables is emitted only for the first of them.
    """
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in chunks(tile_sizes**2, _PAIR_BATCH_SIZE):
            offsets = lengths_to_offsets(tile_sizes[chunk])
            members = pa.RecordBatch.from_struct_array(
                batch["members"][chunk].flatten()
            )
            for name in _TILE_KEYS:
                members = members.append_column(
                    name, batch[name][chunk].take(parent_indices(offsets))
                )
            table, low, high = (
                members[name].to_numpy() for name in ("table", "low", "high")
            )
            block = members["block"].to_numpy()
            cluster = members["crowd"].to_numpy()
            indices = np.arange(len(members))
            pair_counts = offsets[1:][parent_indices(offsets)] - indices - 1
            left = np.repeat(indices, pair_counts)
            right = concat_ranges(indices + 1, pair_counts)
            spans_tile = block[left] + block[right] == (low + high)[left]
            needs_comparison = spans_tile & (
                (cluster[left] != cluster[right]) | (cluster[left] == NO_CLUSTER)
            )
            left = left[needs_comparison]
            right = right[needs_comparison]

            keys = members["keys"].flatten().to_numpy().reshape(len(members), -1)
            differing_bits = keys[left] ^ keys[right]
            first_collisions = np.flatnonzero(
                (differing_bits == 0).argmax(axis=1) == table[left]
            )
            within_radius = first_collisions[
                np.bitwise_count(differing_bits[first_collisions]).sum(axis=1) <= radius
            ]
            yield members, left[within_radius], right[within_radius]


def _retrieve_candidates(radius: int, batches: Batches) -> Batches:
    for members, left, right in _find_hamming_pairs(radius, batches):
        yield members.select([*_TILE_KEYS, "node", "block"]).take(
            np.union1d(left, right)
        )


def _rerank(radius: int, width: int, threshold: float, batches: Batches) -> Batches:
    for members, left, right in _find_hamming_pairs(radius, batches):
        unit_vectors = to_unit_vectors(members["vector"], width)
        is_link = np.empty(len(left), bool)
        for start in range(0, len(left), _VECTOR_BATCH_SIZE):
            chunk = slice(start, start + _VECTOR_BATCH_SIZE)
            is_link[chunk] = (
                np.vecdot(unit_vectors[left[chunk]], unit_vectors[right[chunk]])
                >= threshold
            )
        src = np.r_[left[is_link], right[is_link]]
        dst = np.r_[right[is_link], left[is_link]]
        link_counts = np.bincount(
            src, members["copies"].to_numpy()[dst], len(members)
        ).astype(np.int64)
        partners = members["node"].take(
            compute_component_labels(len(members), src, dst)
        )
        yield pa.record_batch(
            {"node": members["node"], "partner": partners, "links": link_counts}
        ).filter(link_counts > 0)
