"""Classify document quality using k-nearest neighbours in a latent semantic space.

Each text is represented by the relative frequencies of hashed terms covering its words, word shapes, repetition and
length. The leading singular vectors of the labelled texts' term matrix span the latent space. Every document is
compared with all labelled vectors, in blocks. The vectors are broadcast when the model is fitted on a sample, and
stored in a table when it is fitted on all labelled texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    matrix_to_list_array,
    mix64,
    parent_indices,
)
from leadgrid.llm.neighbours import compute_knn_scores
from leadgrid.llm.tables import get_labelled_texts, sample_examples
from leadgrid.llm.words import Words, shingle_sets
from leadgrid.llm.workers import PerWorker, chunked_text_udf, text_chunks
from leadgrid.operators.skew import join_lookup
from leadgrid.session import get_task_slots
from leadgrid.sources.scratch import materialize, workspace

_WORD_TERMS = 512
_SHAPE_TERMS = 499
_LENGTH_TERMS = 10
_RECURRENCE_TERMS = 3
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS + _LENGTH_TERMS
_LENGTH_WEIGHT = 0.1
_BLOCK_ROWS = 64
_ROUNDING_TOLERANCE = 1e-9

# Lookup table from byte value to bitmask, with one bit per character class. Non-ASCII bytes have no bits set.
_CHAR_CLASSES = (
    string.punctuation,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
)
_CHAR_CLASS_BITS = np.array(
    [
        sum(
            (chr(byte) in char_class) << bit
            for bit, char_class in enumerate(_CHAR_CLASSES)
        )
        for byte in range(256)
    ],
    "u1",
)


@dataclass(frozen=True)
class QualityModel:
    """An in-memory k-NN model: the latent-space ``basis`` and the examples' unit ``vectors`` and ``labels``."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector in the latent space."""
        return _project_to_latent(_term_matrix(texts), self.basis)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted fraction of each vector's nearest neighbours that have label 1.

        Ties with the k-th neighbour are included. The score is 0.5 if no example has positive cosine similarity.
        """
        scores = np.full(len(vectors), 0.5)
        neighbours = min(neighbours, len(self.labels))
        for start in range(0, len(vectors) if neighbours else 0, _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoff = np.partition(cosines, -neighbours, axis=1)[:, -neighbours, None]
            row_idx, example_idx = np.divmod(
                np.flatnonzero(cosines >= np.maximum(cutoff, 0)), len(self.labels)
            )
            weights = cosines[row_idx, example_idx]
            positive_weight, total_weight = (
                np.bincount(row_idx, w, len(cosines))
                for w in (weights * self.labels[example_idx], weights)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


@dataclass(frozen=True)
class StoredQualityModel:
    """A distributed k-NN model: the latent-space ``basis`` and a materialized ``examples`` table of any size.

    Examples with identical terms are aggregated into one row with their unit ``vector``, total count (``voters``) and
    positive count (``good``).
    """

    basis: np.ndarray
    examples: DataFrame

    def scored_rows(self, docs: DataFrame, text_col: str, neighbours: int) -> DataFrame:
        """Return each input row as a ``row`` struct with its ``score``, as defined by :meth:`QualityModel.vote`.

        Reads ``docs`` twice. Duplicate texts are scored once, and the scores are joined back on the text hash.
        """
        spark = docs.sparkSession
        text = F.col(text_col).cast("string")
        row = F.struct("*")
        broadcast_basis = spark.sparkContext.broadcast(self.basis)
        text_hash = F.xxhash64(text).alias("number")
        embed_udf = chunked_text_udf(
            lambda texts: matrix_to_list_array(
                _project_to_latent(_term_matrix(texts), broadcast_basis.value)
            ),
            "array<double>",
        )
        with workspace(spark) as checkpoint:
            queries = checkpoint(
                docs.select(text_hash, embed_udf(text).alias("vector")).dropDuplicates(
                    ["number"]
                )
            )
            scores = materialize(
                compute_knn_scores(queries, self.examples, neighbours, checkpoint)
            )
        rows = docs.select(
            text_hash, row.alias("row"), F.hash(row.cast("string")).alias("version")
        )
        scored = join_lookup(rows, scores, ["number"], "left", spread_by=["version"])
        return scored.select("row", F.coalesce("score", F.lit(0.5)).alias("score"))


def fit_quality_classifier(
    examples: DataFrame,
    labels: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "label",
    max_examples: int | None = 12_000,
    dimensions: int = 48,
) -> QualityModel | StoredQualityModel:
    """Fit the latent space on at most ``max_examples`` distinct, untruncated texts labelled 1 (good) or 0 (bad).

    Labels are joined by id from ``labels`` if given, and otherwise read from ``examples``. Rows with a missing or
    invalid label are dropped. The executors reduce each text to 2 kB of term frequencies, and the model stores
    ``dimensions`` values per example, so both sizes are bounded regardless of corpus size.

    With ``max_examples=None``, every labelled text is used for fitting and scoring. The examples are then stored in a
    table for the lifetime of the application, and scoring cost is proportional to documents times examples.
    """
    if max_examples is None:
        texts = get_labelled_texts(
            examples, labels, id_col=id_col, text_col=text_col, label_col=label_col
        )
        return _fit_stored_model(texts, dimensions)
    sample = sample_examples(
        examples,
        labels,
        max_examples,
        id_col=id_col,
        text_col=text_col,
        label_col=label_col,
    )
    training_data = sample.select(
        chunked_text_udf(_pack_terms, "binary")("text").alias("terms"), "label"
    ).toArrow()
    training_data = training_data.sort_by(
        [("terms", "ascending"), ("label", "ascending")]
    )
    matrix = _unpack_terms(training_data["terms"].combine_chunks()).astype(np.float32)
    basis = (
        np.linalg.eigh((matrix.T @ matrix).astype(float))
        .eigenvectors[:, -dimensions:]
        .copy()
    )
    return QualityModel(
        basis, _project_to_latent(matrix, basis), training_data["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel | StoredQualityModel,
    *,
    text_col: str = "text",
    neighbours: int = 7,
    threshold: float = 0.3,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 (see :meth:`QualityModel.vote`) and a ``predicted`` label based on the full text.

    ``predicted`` is 1 when the score is at least ``threshold``. A null text is treated as empty, so only its length
    feature is set. Rows are scored independently, so duplicate rows and null keys pass through; only a stored model
    requires shuffles. Existing ``score`` and ``predicted`` columns are overwritten; other columns are preserved.
    """

    def build_prediction_columns(score: Column) -> dict[str, Column]:
        return {"score": score, "predicted": (score >= threshold).cast("int")}

    if isinstance(model, StoredQualityModel):
        row = F.col("row")
        for name, value in build_prediction_columns(F.col("score")).items():
            row = row.withField(name, value)
        return (
            model.scored_rows(docs, text_col, neighbours)
            .select(row.alias("row"))
            .select("row.*")
        )
    worker_model = PerWorker(docs.sparkSession, QualityModel, **vars(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            worker_model.get().vote(worker_model.get().embed(texts), neighbours)
        )

    return docs.withColumns(
        build_prediction_columns(
            chunked_text_udf(score_batch, "double")(F.col(text_col).cast("string"))
        )
    )


def _fit_stored_model(texts: DataFrame, dimensions: int) -> StoredQualityModel:
    spark = texts.sparkSession
    with workspace(spark) as checkpoint:
        features = texts.select(
            chunked_text_udf(_pack_terms, "binary")("text").alias("terms"), "label"
        )
        weighted_examples = checkpoint(
            features.groupBy("terms").agg(
                F.sum("label").alias("good"), F.count("*").alias("voters")
            )
        )
        basis = (
            np.linalg.eigh(_compute_gram_matrix(weighted_examples))
            .eigenvectors[:, -dimensions:]
            .copy()
        )
        # Zero the rounding noise in terms outside the latent space, so it cannot determine an empty text's neighbours.
        basis[np.linalg.norm(basis, axis=1) < _ROUNDING_TOLERANCE] = 0
        broadcast_basis = spark.sparkContext.broadcast(basis)
        embed_udf = chunked_text_udf(
            lambda terms: matrix_to_list_array(
                _project_to_latent(_unpack_terms(terms), broadcast_basis.value)
            ),
            "array<double>",
        )
        return StoredQualityModel(
            basis,
            materialize(
                weighted_examples.select(
                    embed_udf("terms").alias("vector"), "good", "voters"
                )
            ),
        )


def _compute_gram_matrix(weighted_examples: DataFrame) -> np.ndarray:
    """Compute the fixed-size Gram matrix of ``terms`` weighted by ``voters``, aggregating on the executors."""
    schema = "term long, products array<double>"

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
        for batch in batches:
            for chunk in text_chunks(batch["terms"]):
                matrix = (
                    _unpack_terms(batch["terms"][chunk])
                    * np.sqrt(batch["voters"][chunk].to_numpy())[:, None]
                )
                gram += matrix.T @ matrix
        yield pa.record_batch(
            {"term": np.arange(_NUM_TERMS), "products": matrix_to_list_array(gram)}
        )

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["products"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_TERMS)
        )

    def sum_partials(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "term": table["term"][:1],
                "products": matrix_to_list_array(to_matrix(table).sum(axis=0)[None]),
            }
        )

    partials = (
        weighted_examples.select("terms", "voters")
        .coalesce(get_task_slots(weighted_examples.sparkSession))
        .mapInArrow(compute_partial_gram, schema)
    )
    totals = partials.groupBy("term").applyInArrow(sum_partials, schema).toArrow()
    gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
    gram[totals["term"].to_numpy()] = to_matrix(totals)
    return gram


def _pack_terms(texts: pa.Array) -> pa.Array:
    matrix = _term_matrix(texts)
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.strides[0]).cast(
        pa.binary()
    )


def _unpack_terms(terms: pa.Array) -> np.ndarray:
    return get_byte_buffers(terms)[0].view(np.float16).reshape(-1, _NUM_TERMS)


def _project_to_latent(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    vectors = matrix.astype(float) @ basis
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _term_matrix(texts: pa.Array) -> np.ndarray:
    """Build the document-term matrix. Square-root scaling stops frequent terms from dominating cosine similarity."""
    words = Words(texts)
    num_texts = len(texts)
    text_idx = parent_indices(words.offsets)
    num_words = np.diff(words.offsets)

    def count_terms(hashes: np.ndarray, num_terms: int) -> np.ndarray:
        return np.bincount(
            text_idx * num_terms + (hashes % num_terms).view(np.int64),
            minlength=num_texts * num_terms,
        ).reshape(num_texts, -1)

    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    duplicate_bigrams = np.maximum(
        num_words - 1 - np.diff(shingle_sets(words.hashes, words.offsets, 2)[1]), 0
    )
    repetition_counts = np.column_stack(
        [
            num_words - duplicate_bigrams,
            duplicate_bigrams,
            np.bincount(text_idx[1:][is_adjacent_repeat], minlength=num_texts),
        ]
    )
    counts = np.hstack(
        [
            count_terms(words.hashes, _WORD_TERMS),
            count_terms(_hash_word_shapes(words), _SHAPE_TERMS),
            repetition_counts,
        ]
    )
    length_bucket = np.minimum(
        np.ceil(np.log2(num_words + 1) / 2).astype(int), _LENGTH_TERMS - 1
    )
    frequencies = np.hstack(
        [
            counts / np.maximum(num_words, 1)[:, None],
            _LENGTH_WEIGHT * np.eye(_LENGTH_TERMS)[length_bucket],
        ]
    )
    return np.sqrt(frequencies, dtype=np.float32).astype(np.float16)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: its character classes, bucketed length and trailing punctuation mark."""
    data, offsets = get_byte_buffers(words.encoded.dictionary)
    class_masks = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[data], offsets[:-1]).astype(
        np.int64
    )
    last_bytes = data[offsets[1:] - 1]
    shapes = (
        np.minimum(np.diff(offsets) // 3, 6) << 12
        | class_masks << 8
        | last_bytes * (_CHAR_CLASS_BITS[last_bytes] & 1)
    )
    return mix64(shapes.view(np.uint64))[words.encoded.indices.to_numpy()]
