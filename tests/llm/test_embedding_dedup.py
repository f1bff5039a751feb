"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from leadgrid.llm.crowds import NO_CLUSTER, find_dense_clusters
from leadgrid.llm.embedding_dedup import find_embedding_duplicates
from leadgrid.llm.quantisation import fit_coder, learn_rotation
from leadgrid.sources.literals import create_dataframe
from tests.llm.corpus import label_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int, node string, kept string"


def table(spark, rows):
    return create_dataframe(spark, [(*row, "node", "kept") for row in rows], SCHEMA)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_reduces_quantisation_error():
    points = np.random.default_rng(1).standard_normal((2_000, 16)) * np.geomspace(
        3, 0.1, 16
    )
    initial, learned = (
        learn_rotation(points, np.random.default_rng(2), iterations)
        for iterations in (0, 20)
    )
    assert learned @ learned.T == pytest.approx(np.eye(16))
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()


@pytest.mark.parametrize(("dimensions", "shift"), [(3, 0), (64, 0), (64, 1)])
def test_codes_are_balanced_and_meet_target_recall_at_threshold(dimensions, shift):
    rng = np.random.default_rng(3)
    train_vectors, test_vectors = (
        normalize_rows(rng.standard_normal((2_000, dimensions)) + shift)
        for _ in range(2)
    )
    coder = fit_coder(train_vectors, 0.93, 0.99, 2_000)
    assert coder.bits(test_vectors).mean(axis=0) == pytest.approx(0.5, abs=0.1)
    assert (
        coder.keys(test_vectors) == coder.keys(rotate_vectors(test_vectors, 0.93, rng))
    ).any(axis=1).mean() >= 0.97


def test_recall_against_brute_force_with_dense_cluster_on_large_plans(
    spark, large_plans
):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.standard_normal((300, 64)))
    cluster = rotate_vectors(np.repeat(base_vectors[:1], 400, axis=0), 0.995, rng)
    border_points = rotate_vectors(
        np.repeat(base_vectors[:1], 200, axis=0), rng.uniform(0.92, 0.99, (200, 1)), rng
    )
    above_threshold = rotate_vectors(base_vectors[1:200], 0.9301, rng)
    below_threshold = rotate_vectors(base_vectors[200:], 0.9299, rng)
    vectors = np.vstack(
        [
            base_vectors,
            above_threshold,
            below_threshold,
            3 * cluster,
            border_points,
            np.repeat(base_vectors[:2], 20, axis=0),
        ]
    )
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    input_rows = zip(
        range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True
    )
    actual = (
        find_embedding_duplicates(table(spark, input_rows), label_col="label")
        .toArrow()
        .sort_by("vec_id")
    )

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    n_links = adjacency.sum(axis=1) - 1
    component_ids = np.array(
        label_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    )
    assert (actual["n_links"].to_numpy() <= n_links).all()
    assert actual["n_links"].to_numpy().sum() >= 0.99 * n_links.sum()
    assert (actual["n_links"].to_numpy() == n_links)[1:599].mean() >= 0.99
    assert (component_ids[actual["component_id"].to_numpy()] == component_ids).all()
    assert (actual["component_id"].to_numpy() == component_ids).mean() >= 0.99


def test_all_pairs_in_dense_cluster_meet_similarity_threshold():
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.standard_normal((300, 64)))
    cluster_vectors = rotate_vectors(
        np.repeat(base_vectors[:1], 300, axis=0), rng.uniform(0.95, 1, (300, 1)), rng
    )
    clusters = find_dense_clusters(np.vstack([base_vectors[1:], cluster_vectors]), 0.93)
    members = cluster_vectors[clusters.of(cluster_vectors) == 0]
    assert len(members) > 80 and (members @ members.T).min() >= 0.93
    assert set(clusters.of(base_vectors[1:])) == {NO_CLUSTER}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    cases = [
        ((1, [1.0, 0.0], 0), (3, 1, True)),
        ((1, [1.0, 0.0], 0), (3, 1, True)),
        ((2, [1e-200, 0.0], 0), (3, 1, False)),
        ((3, [1e200, 3e199], 0), (4, 1, False)),
        ((4, [1.0, 0.6], 0), (1, 1, False)),
        ((5, [-1.0, 0.0], 0), (0, 5, True)),
        ((6, [1.0, 0.0], 1), (0, 6, True)),
        ((7, [1.0, 0.0, 0.0], 0), (0, 7, True)),
        ((None, [1.0, 0.0], 0), (0, None, True)),
        *(((vec_id, [1.0, 0.0], None), (0, vec_id, True)) for vec_id in (8, 9)),
        *(
            ((vec_id, vector, 0), (0, vec_id, True))
            for vec_id, vector in enumerate(invalid_vectors * 2, start=10)
        ),
    ]
    rows = find_embedding_duplicates(
        table(spark, [row for row, _ in cases]), label_col="label"
    ).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        ((row[0], *expected) for row, expected in cases), key=repr
    )


@pytest.mark.parametrize("given", [[], [(1, None, 0)], [(1, [0.5], 0)]])
def test_empty_and_single_row_inputs_have_no_duplicates(spark, given):
    assert list(
        map(tuple, find_embedding_duplicates(table(spark, given)).collect())
    ) == [(1, 0, 1, True)] * len(given)
