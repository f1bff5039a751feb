"""Tests that each pipeline stage removes exactly the bad data injected for that stage."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text
from tests.llm.test_classifiers import harmless, insulting, junk
from tests.llm.test_token_store import reference_token_ids

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, corpus_dir, doc_rows, labels):
    docs = make_documents_df(
        spark, [text for _, text in doc_rows], [doc_id for doc_id, _ in doc_rows]
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer_path):
    clean = {doc_id: harmless(doc_id) for doc_id in range(1, 200)} | {
        0: None,
        200: "",
        201: generate_text("long", 30_000),
    }
    toxic = {doc_id: insulting(doc_id) for doc_id in range(300, 380)}
    low_quality = {doc_id: junk(doc_id) for doc_id in range(400, 480)}
    duplicates = {500: clean[1], 501: replace_random_words(clean[2], 1, 1)}
    prefix = f"{generate_text('before', 60)} until"
    suffix = f"then {generate_text('after', 60)}"
    partial_duplicates = {600: f"{prefix} {' '.join(clean[3].split()[30:85])} {suffix}"}
    doc_rows = [
        *(clean | toxic | low_quality | duplicates | partial_duplicates).items(),
        (7, clean[7]),
        (None, harmless(999)),
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in range(0, 480, 2)
    ]
    corpus_dir = write_corpus(spark, tmp_path, doc_rows, [*labels, (9, None, None)])

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes, expected = docs.dtypes, dict(doc_rows)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped in zip(
        cleaning_stages, (toxic, low_quality, duplicates, {}), strict=True
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        rows = docs.collect()
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        }
        assert docs.dtypes == input_dtypes
        assert {row.doc_id for row in rows} == expected.keys()

    expected[600] = f"{prefix} {suffix}"
    assert {row.doc_id: row.text for row in rows} == expected and len(rows) == len(
        expected
    )
    assert all(
        row.n_chars == len(row.text) and row.score == "score"
        for row in rows
        if row.text
    )
    tokens = {doc_id: [] for doc_id in expected}
    for piece in pack(spark, docs, corpus_dir).orderBy("piece").collect():
        tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(tokens.values()) == reference_token_ids(
        tokenizer_path, expected.values(), 0
    )


def test_toxicity_stage_trains_on_all_labelled_documents(spark, tmp_path):
    # Synthetic data: many insults, each barely frequent enough to be learned, among far more non-toxic words.
    # The models identify words by hash, and no non-toxic word here has a hash collision with an insult.
    toxic = [f"you{i % 4} grobnak{i // 4}" for i in range(40_000)]
    clean = [" ".join(f"mild{i}x{j}" for j in range(10)) for i in range(24_000)]
    labels = [
        (doc_id, 1, int(doc_id < len(toxic)))
        for doc_id in range(len(toxic) + len(clean))
    ]
    insults = [f"grobnak{i} " * 20 for i in range(len(toxic) // 4)]
    corpus_dir = write_corpus(
        spark, tmp_path, list(enumerate([*toxic, *clean, *insults])), labels
    )

    filtered_df = corpus_pipeline.drop_toxic(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert filtered_df.filter(F.col("text").contains("grobnak")).count() == 0
    assert filtered_df.count() == len(clean)


def test_quality_stage_trains_on_all_labelled_documents(spark, tmp_path):
    # Whitespace variants of a text tie as nearest neighbours, so all their labels count towards its score. Retained
    # texts just meet the 30% threshold, so one fewer positive vote drops them.
    positive_votes = {generate_text(seed, 8): 600 - seed % 2 for seed in range(12)}
    whitespace_suffixes = [
        f"{i:b}".replace("0", " ").replace("1", "\t") for i in range(1_999)
    ]
    labelled_texts = [
        (text + suffix, int(i < n_positive))
        for text, n_positive in positive_votes.items()
        for i, suffix in enumerate(whitespace_suffixes)
    ]
    labels = [(doc_id, label, 0) for doc_id, (_, label) in enumerate(labelled_texts)]
    corpus_dir = write_corpus(
        spark, tmp_path, list(enumerate(text for text, _ in labelled_texts)), labels
    )

    filtered_df = corpus_pipeline.drop_low_quality(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    expected = [
        text for text, _ in labelled_texts if positive_votes[text.strip()] == 600
    ]
    assert [row.text for row in filtered_df.orderBy("doc_id").collect()] == expected


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
