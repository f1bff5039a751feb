"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadgrid.llm.minhash import Banding, OddSketch
from leadgrid.llm.near_dedup import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from leadgrid.llm.queries import near_duplicate_groups
from leadgrid.sources.literals import create_dataframe
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    is_similar,
    label_connected_components,
    generate_text,
    shingle_set,
    split_words,
)


def reference_duplicate_groups(texts, shingle_size):
    lowercased = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "") for text in texts
    )
    shingles = [
        set(map(hash, shingle_set(split_words(text), shingle_size)))
        for text in lowercased
    ]
    ids_by_size = sorted(range(len(shingles)), key=lambda i: len(shingles[i]))
    candidate_pairs = (
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if 5 * len(shingles[a]) >= 4 * len(shingles[b])
    )
    component_ids = label_connected_components(
        len(shingles),
        ((a, b) for a, b in candidate_pairs if is_similar(shingles[a], shingles[b])),
    )
    return [
        (i, len(shingles[i]), component_ids[i], i == component_ids[i])
        for i in range(len(shingles))
    ]


def make_overlapping_sets(n_pairs, n_shared, n_unique):
    """Return flat hashes and offsets for consecutive set pairs with ``n_shared`` common and ``n_unique`` unique hashes each."""
    hashes = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    return np.hstack(
        [hashes[:, : n_shared + n_unique], hashes[:, n_unique:]]
    ).ravel(), np.arange(2 * n_pairs + 1) * (n_shared + n_unique)


def test_band_collision_rate_matches_theoretical_recall():
    banding = Banding.tuned(0.8, 0.9, 64)
    buckets = banding.buckets(*make_overlapping_sets(4_000, 80, 10))
    assert banding.recall(0.8) >= 0.9
    assert (buckets[::2] == buckets[1::2]).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.015
    )


@pytest.mark.parametrize(
    ("shared", "own", "spread"), [(160, 20, 0.025), (190, 5, 0.012), (200, 0, 0)]
)
def test_odd_sketches_estimate_high_similarities_precisely(spark, shared, own, spread):
    sketch = OddSketch()
    pairs = (
        sketch.of(*make_overlapping_sets(500, shared, own)).reshape(500, 2, -1).tolist()
    )
    sketches = create_dataframe(spark, pairs, "a array<long>, b array<long>")
    estimates = (
        sketches.select(sketch.similarity(F.col("a"), F.col("b")))
        .toArrow()[0]
        .to_numpy()
    )
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.004)
    assert estimates.std() <= spread
    assert estimates.min() >= sketch.lowest_estimate(shared / 200)


def test_dense_clusters_chains_and_borderline_pairs_match_reference_on_large_plans(
    spark, large_plans
):
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "É",
        "é",
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(f"p{i}" for i in range(count)) for count in (81, 101)),
        *(" ".join(f"q{i}" for i in range(count)) for count in (80, 101)),
        *(
            replace_random_words(generate_text("crowd", 120), seed, 1 + seed % 9)
            for seed in range(600)
        ),
        *[generate_text("copy", 50)] * 250,
    ]
    groups_df = find_near_duplicates(
        make_documents_df(spark, texts), NearDuplicateRule(shingle_words=2)
    )
    assert sorted(map(tuple, groups_df.collect())) == reference_duplicate_groups(
        texts, 2
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (None, text),
        (5, text),
        (7, other_text),
        (8, replace_random_words(text, 2, 9)),
        (9, None),
    ]
    ids, texts = zip(
        *expected, (5, text), (7, replace_random_words(text, 1, 2)), strict=True
    )
    docs = make_documents_df(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_document_groups_match_reference(spark, sample_dir):
    texts = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .toArrow()["text"]
        .to_pylist()
    )
    assert sorted(
        map(tuple, near_duplicate_groups(spark, sample_dir).collect())
    ) == reference_duplicate_groups(texts, 2)
