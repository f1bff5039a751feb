"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified by exact Jaccard similarity.

Shingles are compared by their 64-bit hashes, and raw text is never shuffled for comparison. The input is read twice:
once to compute LSH buckets for all texts, and again to compute sketches and shingle sets for the candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.evaluation import pushdown_barrier
from leadgrid.llm.arrays import to_list_array, matrix_to_list_array, to_struct_array
from leadgrid.llm.linking import find_similarity_components, with_first_doc
from leadgrid.llm.minhash import Banding, OddSketch, jaccard_at_least
from leadgrid.llm.tables import select_versioned_texts, filter_texts_by_doc
from leadgrid.llm.words import Words, fingerprints, shingle_sets
from leadgrid.llm.workers import chunked_text_udf
from leadgrid.operators.skew import join_lookup
from leadgrid.sources.scratch import materialize, workspace


@dataclass(frozen=True)
class NearDuplicateRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. LSH banding uses at most ``band_samples`` samples and finds a pair at the threshold with
    probability ``recall``; recall is higher for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    band_samples: int = 256
    sketch: OddSketch = OddSketch()


DEFAULT_RULE = NearDuplicateRule()


def find_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = DEFAULT_RULE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    A row is kept if its id equals its ``component_id``. Rows with a null id, null text or no words never match and
    are always kept. Rows that share an id are each evaluated on their own text. Other columns are ignored.
    """
    return _find_components(
        select_versioned_texts(docs, id_col, text_col), rule
    ).select(
        F.col("doc").alias(id_col),
        "n_shingles",
        F.col("first_doc").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = DEFAULT_RULE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns, deduplicated by id and text."""
    texts = select_versioned_texts(docs, id_col, text_col)
    keys = ["doc", "version"]
    duplicate_keys = materialize(
        _find_components(texts, rule)
        .groupBy(*keys, "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_rows = join_lookup(
        texts,
        duplicate_keys.select(*keys),
        keys,
        "left_anti",
        spread_by=keys,
        sizes=duplicate_keys,
    )
    deduplicated_rows = texts.join(
        duplicate_keys.filter("kept"), keys, "left_semi"
    ).dropDuplicates(keys)
    result = (
        unique_rows
        if duplicate_keys.filter("kept").isEmpty()
        else unique_rows.unionByName(deduplicated_rows)
    )
    return result.select("row.*")


def _find_components(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    banding = Banding.tuned(rule.threshold, rule.recall, rule.band_samples)

    def compute_signatures(batch: pa.Array) -> pa.Array:
        values, offsets = _build_shingle_sets(batch, rule.shingle_words)
        buckets = matrix_to_list_array(banding.buckets(values, offsets))
        return to_struct_array(
            node=fingerprints(values, offsets),
            n_shingles=np.diff(offsets),
            buckets=buckets,
        )

    def compute_batch_features(batch: pa.Array) -> pa.Array:
        values, offsets = _build_shingle_sets(batch, rule.shingle_words)
        sketches = matrix_to_list_array(rule.sketch.of(values, offsets))
        features = to_struct_array(
            sketch=sketches, shingles=to_list_array(values.view(np.int64), offsets)
        )
        return to_struct_array(node=fingerprints(values, offsets), features=features)

    def extract_features(candidates: DataFrame) -> DataFrame:
        features_udf = chunked_text_udf(
            compute_batch_features,
            "node long, features struct<sketch: array<long>, shingles: array<long>>",
        )
        return (
            filter_texts_by_doc(texts, candidates)
            .select(pushdown_barrier(features_udf("text")).alias("found"))
            .select("found.*")
        )

    def is_similar(a: Column, b: Column) -> Column:
        passes_prefilter = rule.sketch.similarity(
            a["sketch"], b["sketch"]
        ) >= rule.sketch.lowest_estimate(rule.threshold)
        return passes_prefilter & jaccard_at_least(
            a["shingles"], b["shingles"], rule.threshold
        )

    with workspace(texts.sparkSession) as checkpoint:
        signature_col = chunked_text_udf(
            compute_signatures, "node long, n_shingles long, buckets array<long>"
        )("text")
        signatures = checkpoint(
            texts.select("doc", "version", signature_col.alias("found"))
            .select("doc", "version", "found.*")
            .withColumn(
                "node",
                F.when(
                    F.col("doc").isNotNull() & (F.col("n_shingles") > 0), F.col("node")
                ),
            )
        )
        components = find_similarity_components(
            signatures.filter("node IS NOT NULL"),
            extract_features,
            is_similar,
            checkpoint,
        )
        flagged = with_first_doc(signatures, components, checkpoint).withColumn(
            "kept", F.col("doc").eqNullSafe(F.col("first_doc"))
        )
        return materialize(
            flagged.select("doc", "version", "n_shingles", "first_doc", "kept")
        )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return shingle_sets(words.hashes, words.offsets, shingle_words)
