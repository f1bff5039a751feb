"""Tests that quality metrics match a reference implementation and the likelihood ratio detects low-quality text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadgrid.llm.quality_rules import fit_ngram_weights, evaluate_quality
from leadgrid.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_for_edge_cases_and_threshold_boundaries(spark):
    rng = random.Random(1)
    repeated_passage = generate_text("twice", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(1, 20),
        f"{repeated_passage} x {generate_text(2, 68)} y {repeated_passage}",
        f"{repeated_passage} x {generate_text(2, 67)} y {repeated_passage}",
        "a <b>\n\n \n \na <b>\na <b>\r\na <b>\n#*$%&|",
        *(" ".join(rng.choices("ab", k=length)) for length in range(7, 60)),
    ]
    docs = make_documents_df(spark, texts, [None, *[7] * (len(texts) - 1)])
    result_df = evaluate_quality(
        docs, fit_ngram_weights(docs, F.lit(None).cast("boolean"))
    )
    rows = result_df.collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        reference_counts(text) for text in texts
    ]
    assert [row.base_failed for row in rows[len(EDGE_CASE_TEXTS) :][:5]] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert all(
        row.log_ratio == 0 and row.kept != row.base_failed and row.score == "score"
        for row in rows
    )
    assert len(set(result_df.columns)) == len(result_df.columns)


def test_log_ratio_matches_smoothed_multinomials_per_ngram(spark):
    docs = make_documents_df(spark, ["good"] * 30 + ["bad"] * 10)
    weights = fit_ngram_weights(docs, F.col("doc_id") < 20, smoothing=1.0)
    rows = evaluate_quality(
        make_documents_df(spark, ["good", "bad", "new"]), weights, min_words=1
    ).collect()
    assert [row.log_ratio for row in rows] == pytest.approx(
        [math.log(21 / 16), math.log(1 / 6), 0], abs=1e-4
    )
    assert [row.kept for row in rows] == [True, False, True]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert evaluate_quality(docs, fit_ngram_weights(docs, F.lit(True))).collect() == []


def test_sample_results_match_labels_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    result_df = quality_verdicts(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))

    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    rows = result_df.collect()
    assert {row.doc_id: tuple(row[1:7]) for row in rows} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
