"""Cluster similar texts from MinHash LSH bucket collisions, without generating all pairs in each bucket.

A ``node`` is the 64-bit fingerprint of a text, so exact duplicates map to one node. Every node in a bucket is first
compared with the bucket's hub (its highest-centrality node), which connects a near-duplicate cluster in linear time.
Only the outliers, nodes left outside their hub's component, are then compared with the rest of the bucket, in blocks.
The resulting components are identical to those of an all-pairs comparison within every bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.operators.components import connected_components
from leadgrid.operators.skew import join_lookup, salted_join
from leadgrid.session import get_parallelism
from leadgrid.sources.scratch import Materialiser

SimilarityPredicate = Callable[[Column, Column], Column]

_BLOCK_SIZE = 256
_TILE_KEYS = ["bucket", "block_of_strays", "block_of_count"]


def find_similarity_components(
    nodes: DataFrame,
    extract_features: Callable[[DataFrame], DataFrame],
    is_similar: SimilarityPredicate,
    checkpoint: Materialiser,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge to another node.

    ``nodes`` is a materialized DataFrame with each ``node``, its ``buckets`` and a source ``doc``.
    ``extract_features`` receives the candidates' ``node`` and ``doc`` and returns each node's ``features``, which
    ``is_similar`` compares.
    """
    candidates = _find_candidates(nodes, checkpoint)
    candidate_features = checkpoint(
        candidates.join(extract_features(candidates).dropDuplicates(["node"]), "node")
    )

    members = candidates.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    hub = F.max(F.struct("centrality", "node"))["node"]
    hubs = checkpoint(
        members.groupBy("bucket").agg(hub.alias("hub"), F.count("*").alias("count"))
    )
    hub_pairs = join_lookup(
        members, hubs, ["bucket"], spread_by=["node"], sizes=hubs
    ).filter("node != hub")

    hub_edges = checkpoint(_find_hub_links(hub_pairs, candidate_features, is_similar))
    components = connected_components(hub_edges)
    cross_edges = checkpoint(
        _find_cross_component_links(
            hub_pairs, components, candidate_features, is_similar, checkpoint
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(hub_edges.union(cross_edges))
    )


def with_first_doc(
    df: DataFrame, components: DataFrame, checkpoint: Materialiser
) -> DataFrame:
    """Add ``first_doc``, the minimum ``doc`` among rows with the same ``node`` or connected component.

    ``df`` must be materialized. A row with a null node gets its own ``doc``.
    """
    clustered = _with_component(df, components, "node", "group", spread_by="doc")
    first_docs = checkpoint(
        clustered.groupBy("group")
        .agg(F.min("doc").alias("first_doc"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    joined = join_lookup(
        clustered,
        first_docs.drop("count"),
        ["group"],
        "left",
        spread_by=["doc"],
        sizes=first_docs,
    )
    return joined.withColumn("first_doc", F.coalesce("first_doc", "doc")).drop("group")


def _with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str,
    output_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    joined = join_lookup(
        df,
        components.toDF(node_col, output_col),
        [node_col],
        "left",
        spread_by=[spread_by],
    )
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def _find_candidates(nodes: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Return nodes that share ``buckets`` with another node. ``centrality`` grows with bucket count and size."""
    entries = nodes.select("node", "doc", F.explode("buckets").alias("bucket"))
    shared_buckets = checkpoint(
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            (F.min("node") != F.max("node")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    return checkpoint(
        join_lookup(
            entries, shared_buckets, ["bucket"], spread_by=["doc"], sizes=shared_buckets
        )
        .groupBy("node")
        .agg(
            F.min("doc").alias("doc"),
            F.collect_set("bucket").alias("buckets"),
            F.sum(F.col("count").cast("double")).alias("centrality"),
        )
    )


def _find_hub_links(
    hub_pairs: DataFrame, candidate_features: DataFrame, is_similar: SimilarityPredicate
) -> DataFrame:
    features = candidate_features.select("node", "features")
    pairs = salted_join(
        hub_pairs.select("node", "hub").distinct().join(features, "node"),
        features.toDF("hub", "hub_features"),
        ["hub"],
        spread_by=["node"],
        sizes=hub_pairs.groupBy("hub").count(),
    )
    return (
        pairs.filter(is_similar(F.col("features"), F.col("hub_features")))
        .select("node", "hub")
        .toDF("a", "b")
    )


def _find_cross_component_links(
    hub_pairs: DataFrame,
    components: DataFrame,
    candidate_features: DataFrame,
    is_similar: SimilarityPredicate,
    checkpoint: Materialiser,
) -> DataFrame:
    """Find cross-component edges missed by the hub pass. Each pair is compared only in its lowest shared bucket."""
    clustered = _with_component(
        hub_pairs.filter(F.col("count") > 2),
        components,
        "node",
        "group",
        spread_by="bucket",
    )
    clustered = _with_component(
        clustered, components, "hub", "hub_group", spread_by="node"
    )
    clustered = clustered.withColumn("is_stray", F.col("group") != F.col("hub_group"))
    outlier_counts = checkpoint(
        clustered.filter("is_stray")
        .groupBy("bucket", "count")
        .agg(F.count("*").alias("strays"))
    )
    members = (
        join_lookup(
            clustered,
            outlier_counts.drop("count"),
            ["bucket"],
            spread_by=["node"],
            sizes=outlier_counts,
        )
        .join(candidate_features.select("node", "buckets", "features"), "node")
        .withColumn(
            "lower_buckets",
            F.filter("buckets", lambda other_bucket: other_bucket < F.col("bucket")),
        )
    )

    def replicate_to_tiles(
        df: DataFrame, alias: str, size_col: str, other_size_col: str
    ) -> DataFrame:
        """Assign each row to one block and replicate it for every block on the other side of the join."""
        num_blocks, num_other_blocks = (
            F.ceil(F.col(col_name) / _BLOCK_SIZE)
            for col_name in (size_col, other_size_col)
        )
        return df.select(
            "bucket",
            F.pmod("node", num_blocks).alias(f"block_of_{size_col}"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"block_of_{other_size_col}"
            ),
            F.struct("node", "group", "is_stray", "lower_buckets", "features").alias(
                alias
            ),
        ).repartition(get_parallelism(df.sparkSession), *_TILE_KEYS)

    a, b = F.col("a"), F.col("b")
    needs_comparison = (a["group"] != b["group"]) & (
        ~b["is_stray"] | (a["node"] < b["node"])
    )
    is_lowest_shared_bucket = ~F.arrays_overlap(a["lower_buckets"], b["lower_buckets"])
    return (
        replicate_to_tiles(members.filter("is_stray"), "a", "strays", "count")
        .join(replicate_to_tiles(members, "b", "count", "strays"), _TILE_KEYS)
        .filter(
            needs_comparison
            & is_lowest_shared_bucket
            & is_similar(a["features"], b["features"])
        )
        .select(a["group"].alias("a"), b["group"].alias("b"))
        .distinct()
    )
