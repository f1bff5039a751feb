"""Tests for the toxicity and quality classifiers: numerical correctness, held-out accuracy and edge cases."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from leadgrid.llm import kneser_ney
from leadgrid.llm.arrays import matrix_to_list_array
from leadgrid.llm.neighbours import compute_knn_scores
from leadgrid.llm.quality_classifier import (
    QualityModel,
    _project_to_latent,
    _term_matrix,
    fit_quality_classifier,
    score_quality,
)
from leadgrid.llm.queries import quality_scores, toxicity_scores
from leadgrid.llm.tables import sample_examples
from leadgrid.llm.toxicity import fit_toxicity, score_toxicity
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality_classifier, score_quality)]

# Synthetic insults: two single words and a phrase whose words are individually non-toxic.
INSULTS = ("grobnak", "Zifflewit!", "go away")


def insulting(seed, count=120):
    tokens = words(seed, count)
    for i in random.Random(seed).sample(range(count), 3):
        tokens[i] = INSULTS[seed % 3]
    return " ".join(tokens)


def harmless(seed):
    return f"{generate_text(seed, 40)} go {generate_text(-seed, 40)} away {generate_text(seed + 0.5, 40)}"


def junk(seed):
    """Generate synthetic low-quality text by corrupting each word."""
    corrupt = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 9,
        lambda word: f"{word}###",
    )[seed % 3]
    return " ".join(map(corrupt, words(seed, 60)))


def examples(spark, positives, negatives, extra_rows=()):
    rows = [
        *((text, 1) for text in positives),
        *((text, 0) for text in negatives),
        *extra_rows,
    ]
    return create_dataframe(spark, rows, "text string, label int")


def reference_log_ratio(texts_by_label, text, discount=0.75):
    """Compute the mean log-likelihood ratio of two Kneser-Ney models from the definition, without feature selection."""

    def trigrams(text):
        tokens = ["", "", *text.split(), ""]
        return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]

    bigram_counts = [
        Counter(
            gram[1:] for gram in {gram for text in texts for gram in trigrams(text)}
        )
        for texts in texts_by_label
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    shared_counts = Counter(word for counts in continuation_counts for word in counts)

    def probability(label, context, word):
        backoff = (
            discount
            * len(continuation_counts[label])
            * shared_counts[word]
            / shared_counts.total()
        )
        unigram_prob = (
            max(continuation_counts[label][word] - discount, 0) + backoff
        ) / continuation_counts[label].total()
        successor_counts = [
            count
            for (first, _), count in bigram_counts[label].items()
            if first == context
        ]
        discounted_count = max(bigram_counts[label][context, word] - discount, 0)
        return (
            (discounted_count + discount * len(successor_counts) * unigram_prob)
            / sum(successor_counts)
            if successor_counts
            else unigram_prob
        )

    assert sum(probability(1, "a", word) for word in shared_counts) == pytest.approx(1)
    return np.mean(
        [
            math.log(probability(1, *gram[1:]) / probability(0, *gram[1:]))
            for gram in trigrams(text)
        ]
    )


def test_log_ratio_matches_kneser_ney_reference_with_shared_backoff(spark):
    clean = ["a b c a b", "c a b d", "d c c e"]
    toxic = ["a x b", "b a x x"]
    model = fit_toxicity(examples(spark, toxic, clean * 2), min_ratio=1, min_evidence=0)
    texts = ["a x b", "c a b", "x d a e", ""]
    expected = [reference_log_ratio([clean, toxic], text) for text in texts]
    scored = score_toxicity(make_documents_df(spark, texts), model).collect()
    assert [row.log_ratio for row in scored] == pytest.approx(expected)


def test_language_models_and_calibration_count_each_labelled_text_once(spark):
    vocabulary = ["a", *(f"w{i}" for i in range(30))]
    clean = list(map(" ".join, product(vocabulary, repeat=3)))
    toxic = ["a x w1", "w1 a x x", "a w2 w3"]
    model = fit_toxicity(
        examples(spark, toxic, clean + clean[:500]), min_ratio=1, min_evidence=0
    )
    scored = (
        score_toxicity(examples(spark, toxic, clean), model)
        .toPandas()
        .set_index("text")
    )

    texts = [toxic[0], toxic[1], clean[0], clean[-1]]
    expected = [reference_log_ratio([clean, toxic], text) for text in texts]
    assert scored.log_ratio[texts].tolist() == pytest.approx(expected)

    # At the optimum, residuals against the smoothed targets sum to zero, with or without weighting by log ratio.
    class_sizes = np.where(scored.label, len(toxic), len(clean))
    residuals = (
        scored.score - (scored.label * class_sizes + 1) / (class_sizes + 2)
    ) / class_sizes
    assert [residuals.sum(), (residuals * scored.log_ratio).sum()] == pytest.approx(
        [0, 0], abs=1e-8
    )


def test_multi_pass_counting_with_large_label_table_matches_single_pass(
    spark, request, monkeypatch
):
    toxic = list(map(insulting, range(30)))
    clean = [*map(harmless, range(100, 160)), None]
    texts = [*toxic, *clean, "no id", "mislabelled", *[toxic[0]] * 250]
    docs = make_documents_df(spark, texts, [*range(91), None, 91, *[0] * 250])
    single_pass_result = score_toxicity(
        docs, fit_toxicity(examples(spark, toxic, clean))
    ).toArrow()

    request.getfixturevalue("large_plans")
    monkeypatch.setattr(kneser_ney, "_BYTES_PER_PASS", 1)
    label_rows = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(91)),
        (1, 1),
        (None, 1),
        (91, 7),
        (91, None),
        (99, 0),
    ]
    model = fit_toxicity(
        docs, create_dataframe(spark, label_rows, "doc_id long, label int")
    )
    assert_same_rows(score_toxicity(docs, model).toArrow(), single_pass_result)


def test_distributed_language_models_match_broadcast_models(spark, request):
    train_df = examples(
        spark, map(insulting, range(30)), map(harmless, range(100, 160))
    )
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *[insulting(77)] * 250],
        [None] * len(EDGE_CASE_TEXTS) + [1] * 250,
    )
    broadcast_result = score_toxicity(docs, fit_toxicity(train_df)).toArrow()
    request.getfixturevalue("large_plans")
    model = fit_toxicity(train_df)
    assert not model.languages.pairs.isEmpty()
    assert_same_rows(score_toxicity(docs, model).toArrow(), broadcast_result)


def test_detects_toxic_words_and_phrases_in_unseen_texts_despite_training_duplicates(
    spark,
):
    near_duplicates = [f"{insulting(0)} copy{i}" for i in range(300)]
    model = fit_toxicity(
        examples(
            spark,
            [*map(insulting, range(90)), *near_duplicates],
            map(harmless, range(100, 500)),
        )
    )
    texts = [
        *map(insulting, range(600, 660)),
        *map(harmless, range(700, 900)),
        *EDGE_CASE_TEXTS,
    ]
    predicted = [
        row.predicted
        for row in score_toxicity(make_documents_df(spark, texts), model).collect()
    ]
    assert sum(predicted[:60]) >= 58
    assert sum(predicted[60:]) == 0


def test_vote_matches_exact_knn_and_includes_ties():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(90, 5))
    queries = rng.normal(size=(200, 5))
    labels = rng.integers(2, size=90)
    expected = []
    for cosines in queries @ vectors.T:
        nearest = np.argsort(-cosines)[:4]
        expected.append(np.average(labels[nearest], weights=cosines[nearest]))
    assert QualityModel(None, vectors, labels).vote(
        queries, 4
    ).tolist() == pytest.approx(expected)
    tied_model = QualityModel(None, np.ones((4, 1)), np.array([0, 1, 1, 1]))
    assert tied_model.vote(np.array([[1.0], [-1.0]]), 1).tolist() == [0.75, 0.5]


def test_detects_unseen_low_quality_texts_with_capped_training_sample(spark):
    train_df = examples(
        spark,
        (generate_text(seed, 20 + seed) for seed in range(200)),
        map(junk, range(100)),
    )
    model = fit_quality_classifier(train_df, max_examples=150)
    texts = [
        *map(junk, range(300, 330)),
        *(generate_text(seed, seed - 380) for seed in range(400, 500)),
    ]
    assert len(model.labels) == 150
    assert [
        row.predicted
        for row in score_quality(make_documents_df(spark, texts), model).collect()
    ] == [0] * 30 + [1] * 100


def test_distributed_quality_model_matches_broadcast_model(spark, large_plans):
    positives = [
        *(generate_text(seed, 20 + seed % 90) for seed in range(400)),
        *EDGE_CASE_TEXTS,
    ]
    negatives = [
        *map(junk, range(60)),
        *(generate_text(seed, 40) for seed in range(500, 600)),
        *positives[:20],
        None,
    ]
    train_df = examples(
        spark, positives * 2, negatives, [("unlabelled", None), ("mislabelled", 7)]
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *positives[:30],
        *map(junk, range(300, 330)),
        *(generate_text(seed, 40) for seed in range(700, 900)),
    ]
    docs = make_documents_df(spark, texts, [None, 1] * (len(texts) // 2))

    distinct_examples = sorted(
        {
            (text or "", label)
            for label, class_texts in enumerate([negatives, positives])
            for text in class_texts
        }
    )
    train_texts, labels = zip(*distinct_examples, strict=True)
    matrix = _term_matrix(pa.array(train_texts)).astype(float)
    # Empty texts are orthogonal to this subspace; round off floating-point noise so they project to zero.
    basis = np.linalg.svd(matrix, full_matrices=False).Vh[:48].T.round(13)
    broadcast_result = score_quality(
        docs, QualityModel(basis, _project_to_latent(matrix, basis), np.array(labels))
    ).toArrow()

    distributed_model = fit_quality_classifier(train_df, max_examples=None)
    assert distributed_model.examples.groupBy().sum("voters").first()[0] == len(
        distinct_examples
    )
    assert_same_rows(score_quality(docs, distributed_model).toArrow(), broadcast_result)


def test_tiled_knn_matches_brute_force_with_aggregated_votes(spark):
    rng = np.random.default_rng(2)
    # Integer-valued vectors have exact dot products, so both implementations see the same ties.
    vectors = rng.integers(20, size=(3_000, 6)) * 1.0
    queries = rng.integers(-9, 9, (2_000, 6)) * 1.0
    vote_counts = rng.integers(1, 4, len(vectors))
    positive_counts = rng.integers(vote_counts + 1)
    labels = np.concatenate(
        [
            np.arange(count) < n_positive
            for count, n_positive in zip(vote_counts, positive_counts, strict=True)
        ]
    )
    expected = QualityModel(None, np.repeat(vectors, vote_counts, axis=0), labels).vote(
        queries, 7
    )

    examples_df = spark.createDataFrame(
        pa.table(
            {
                "vector": matrix_to_list_array(vectors),
                "good": positive_counts,
                "voters": vote_counts,
            }
        )
    )
    queries_df = spark.createDataFrame(
        pa.table(
            {"number": np.arange(len(queries)), "vector": matrix_to_list_array(queries)}
        )
    )
    scores = dict(compute_knn_scores(queries_df, examples_df, 7, materialize).collect())
    assert len(scores) < len(queries)
    assert [
        scores.get(query_id, 0.5) for query_id in range(len(queries))
    ] == pytest.approx(expected.tolist())


def test_empty_examples_table_gives_neutral_scores(spark):
    model = fit_quality_classifier(examples(spark, [], []), max_examples=None)
    assert [
        row.score
        for row in score_quality(
            make_documents_df(spark, ["some text", None]), model
        ).collect()
    ] == [0.5, 0.5]


@pytest.mark.parametrize(("per_label", "size"), [(False, 10), (True, 20)])
def test_label_table_sampling_matches_inline_labels_and_shuffles_only_labelled_texts(
    spark, large_plans, capsys, per_label, size
):
    docs = make_documents_df(
        spark,
        [generate_text(seed % 50, 5) for seed in range(900)],
        [*range(600), *[7] * 300],
    )
    labels = spark.range(0, 700, 7).selectExpr("id AS doc_id", "id % 3 AS toxic")
    options = {
        "id_col": "doc_id",
        "text_col": "text",
        "label_col": "toxic",
        "per_label": per_label,
    }
    sample = sample_examples(docs, labels, 10, **options)

    sample.explain("formatted")
    text_exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*text#.*\nArguments: (.*)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert [
        partitioning.startswith("hashpartitioning(text#")
        for partitioning in text_exchanges
    ] == [True]
    sampled_rows = sorted(sample.collect())
    assert len(sampled_rows) == size
    assert sampled_rows == sorted(
        sample_examples(docs.join(labels, "doc_id"), None, 10, **options).collect()
    )


def test_sampling_joins_valid_labels_by_id_and_deduplicates_text_label_pairs(spark):
    docs = make_documents_df(
        spark,
        [None, "a", "a", "b", "no id", "unlabelled", "mislabelled"],
        [0, 1, 1, 2, None, 3, 4],
    )
    label_rows = [
        (0, 1),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (None, 1),
        (3, None),
        (4, 7),
        (9, 1),
    ]
    labels = create_dataframe(spark, label_rows, "doc_id long, label int")
    sample = sample_examples(
        docs, labels, 100, id_col="doc_id", text_col="text", label_col="label"
    )
    assert sorted(sample.collect()) == [("", 1), ("a", 0), ("b", 0), ("b", 1)]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
@pytest.mark.parametrize(
    "negatives", [[], EDGE_CASE_TEXTS[:5]], ids=["one class", "both"]
)
def test_scores_every_edge_case_row(spark, fit, score, negatives):
    model = fit(
        examples(
            spark,
            EDGE_CASE_TEXTS * 2,
            negatives,
            [("unlabelled", None), ("mislabelled", 7)],
        )
    )
    rows = score(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        model,
    ).collect()
    scores = [row.score for row in rows]
    assert scores == pytest.approx(scores[: len(EDGE_CASE_TEXTS)] * 2)
    assert scores[0] == scores[1] == scores[2]
    assert all(
        0 <= row.score <= 1 and row.predicted in (0, 1) and row.label == "label"
        for row in rows
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_empty_training_set_gives_neutral_scores(spark, fit, score):
    model = fit(examples(spark, [], []))
    assert [
        row.score
        for row in score(make_documents_df(spark, ["some text", None]), model).collect()
    ] == [0.5, 0.5]
    assert score(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "folds"),
    [(quality_scores, "quality", 5), (toxicity_scores, "toxic", 3)],
)
def test_held_out_accuracy_on_sample_documents(spark, sample_dir, query, label, folds):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", label)
        .collect()
    )
    rows = query(spark, sample_dir).collect()
    assert np.mean([row.held_out for row in rows]) == pytest.approx(1 / folds, abs=0.05)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
