"""Compute connected components by recursive graph contraction.

Each task finds the components of its own partition. Local components that share a node are linked in a
smaller graph, which is contracted recursively. Edges are range-partitioned, so nodes with adjacent ids
are co-located and the edges of a high-degree node are split across partitions like any others.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.operators.skew import salted_join
from leadgrid.session import get_rows_per_slice
from leadgrid.sources.scratch import materialize
from leadgrid.tasks import register_pickle_by_value


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with the minimum node id in its ``component``.

    Ids may be numbers or strings, which compare in byte order. Nodes with no edge to another node are omitted.
    """
    register_pickle_by_value(_find_local_components)
    distinct_edges_df = materialize(
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    num_partitions = math.ceil(
        distinct_edges_df.count() / get_rows_per_slice(edges_df.sparkSession)
    )
    labels_df = distinct_edges_df.toDF("node", "component")
    if num_partitions == 0:
        return labels_df
    if num_partitions == 1:
        return materialize(
            distinct_edges_df.coalesce(1).mapInArrow(
                _find_local_components, labels_df.schema
            )
        )
    local_labels_df = materialize(
        distinct_edges_df.repartitionByRange(num_partitions, "a", "b").mapInArrow(
            _find_local_components, labels_df.schema
        )
    )
    roots_df = local_labels_df.groupBy("node").agg(F.min("component").alias("root"))
    merged_df = connected_components(
        local_labels_df.join(roots_df, "node")
        .select("component", "root")
        .toDF("a", "b")
    )
    relabelled_df = salted_join(
        roots_df,
        merged_df.toDF("root", "component"),
        ["root"],
        "left",
        spread_by=["node"],
    )
    return materialize(
        relabelled_df.select("node", F.coalesce("component", "root").alias("component"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the connected components of the edges in one partition."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks]).unique().sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b"))
    yield pa.RecordBatch.from_arrays(
        [nodes, nodes.take(compute_component_labels(len(nodes), a, b))],
        ["node", "component"],
    )


def compute_component_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with the minimum node in its component, given edges ``(a[i], b[i])``."""
    parent = np.arange(size)
    while not np.array_equal(root_a := parent[a], root_b := parent[b]):
        np.minimum.at(parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
