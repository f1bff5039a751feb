"""Substring deduplication: remove passages that already appear in an earlier document.

Paragraphs (non-blank lines) are bucketed by MinHash LSH bands, verified by exact Jaccard similarity and clustered
into connected components. The first document in a component keeps its paragraphs; those in later documents are
marked as duplicates.

Paragraph matching misses a passage copied into the middle of an otherwise different paragraph. The same steps are
therefore applied to every sliding window of ``min_words`` words, with a single-sample band: windows are bucketed by
their minimum shingle hash and verified by a hash of all their words. Adjacent windows usually share that sample, so
it is shuffled only once per run of windows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.evaluation import pushdown_barrier
from leadgrid.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
    run_starts,
)
from leadgrid.llm.linking import find_similarity_components, with_first_doc
from leadgrid.llm.minhash import Banding, jaccard_at_least
from leadgrid.llm.tables import select_versioned_texts, filter_texts_by_doc
from leadgrid.llm.words import (
    Words,
    fingerprints,
    rolling_hashes,
    shingle_sets,
    shingles,
)
from leadgrid.llm.workers import chunked_text_udf
from leadgrid.operators.skew import join_lookup
from leadgrid.sources.scratch import Materialiser, materialize, workspace

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SIGNATURE_SCHEMA = "paragraphs array<struct<start: int, end: int, node: long, buckets: array<long>>>, samples array<long>"


@dataclass(frozen=True)
class PassageRule:
    """Settings for removing passages of at least ``min_words`` consecutive duplicated words.

    Paragraphs are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    The LSH bands use at most ``band_samples`` samples and detect a pair at the threshold with probability ``recall``.
    Identical paragraphs and windows are always detected. Words are split on ASCII whitespace and are case-sensitive.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    band_samples: int = 64


DEFAULT_RULE = PassageRule()


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = DEFAULT_RULE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row, removing from its text the passages that appear in a document with a lower id.

    Adds ``n_removed_words`` and ``removed_spans``, whose ``start`` and ``end`` are zero-based, end-exclusive word
    offsets into the original text. An interior span is replaced by a newline if it contained one, otherwise by a
    space; a fully removed text becomes empty. All other texts, including null and empty ones, are unchanged. A
    document is never deduplicated against itself or other rows with the same id, and rows with a null id are excluded
    from matching. Existing columns with the two added names are replaced; all others are preserved.
    """
    versioned_df = select_versioned_texts(docs, id_col, text_col)
    texts = versioned_df.filter("doc IS NOT NULL")
    banding = Banding.tuned(rule.threshold, rule.recall, rule.band_samples)
    with workspace(docs.sparkSession) as checkpoint:
        signature = chunked_text_udf(
            partial(_compute_signatures, rule, banding), _SIGNATURE_SCHEMA
        )("text")
        signatures_df = checkpoint(
            texts.select("doc", "version", signature.alias("found")).select(
                "doc", "version", "found.*"
            )
        )
        paragraphs_df = _find_repeated_paragraphs(
            texts, signatures_df, rule, checkpoint
        )
        windows_df = _find_repeated_windows(texts, signatures_df, rule, checkpoint)
        duplicates_df = materialize(
            paragraphs_df.join(windows_df, ["doc", "version"], "full")
        )

    text = F.col("row")[text_col].cast("string")
    dedup_result = chunked_text_udf(
        partial(_remove_passages, rule.min_words),
        f"text string, n_words long, spans {_SPANS_SCHEMA}",
    )(
        F.when(F.col("paragraphs").isNotNull() | F.col("windows").isNotNull(), text),
        "paragraphs",
        "windows",
    )
    cleaned_row = (
        F.col("row")
        .withField(text_col, F.coalesce(dedup_result["text"], text))
        .withField("n_removed_words", dedup_result["n_words"])
        .withField("removed_spans", dedup_result["spans"])
    )
    return (
        versioned_df.join(duplicates_df, ["doc", "version"], "left")
        .select(pushdown_barrier(cleaned_row).alias("row"))
        .select("row.*")
    )


def _find_repeated_paragraphs(
    texts: DataFrame,
    signatures_df: DataFrame,
    rule: PassageRule,
    checkpoint: Materialiser,
) -> DataFrame:
    """Return, per text, the spans of the ``paragraphs`` whose connected component includes an earlier document."""

    def compute_features(candidates_df: DataFrame) -> DataFrame:
        shingle_sets_udf = chunked_text_udf(
            partial(_paragraph_shingle_sets, rule),
            "array<struct<node: long, features: array<long>>>",
        )
        features_df = filter_texts_by_doc(texts, candidates_df).select(
            "doc", F.inline_outer(shingle_sets_udf("text"))
        )
        node_counts_df = paragraphs_df.groupBy("node").count()
        candidate_features_df = join_lookup(
            features_df,
            candidates_df.select("node"),
            ["node"],
            spread_by=["doc"],
            sizes=node_counts_df,
        )
        return candidate_features_df.drop("doc")

    paragraphs_df = signatures_df.select("doc", "version", F.inline("paragraphs"))
    components_df = find_similarity_components(
        paragraphs_df,
        compute_features,
        partial(jaccard_at_least, threshold=rule.threshold),
        checkpoint,
    )
    return checkpoint(
        with_first_doc(paragraphs_df, components_df, checkpoint)
        .filter("doc > first_doc")
        .groupBy("doc", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias("paragraphs"))
    )


def _find_repeated_windows(
    texts: DataFrame,
    signatures_df: DataFrame,
    rule: PassageRule,
    checkpoint: Materialiser,
) -> DataFrame:
    """Return, per text, the starting word offsets of the ``windows`` that appear verbatim in an earlier document."""
    samples_df = signatures_df.select("doc", F.explode("samples").alias("sample"))
    shared_samples_df = _find_cross_doc_keys(samples_df, "sample", checkpoint)

    def filter_to_shared_samples(df: DataFrame) -> DataFrame:
        return join_lookup(
            df,
            shared_samples_df.select("sample"),
            ["sample"],
            spread_by=["doc"],
            sizes=shared_samples_df,
        )

    candidates_df = filter_texts_by_doc(
        texts, checkpoint(filter_to_shared_samples(samples_df).select("doc").distinct())
    )
    window_runs_udf = chunked_text_udf(
        partial(_window_runs, rule),
        "array<struct<sample: long, start: int, windows: array<long>>>",
    )
    candidate_runs_df = checkpoint(
        filter_to_shared_samples(
            candidates_df.select(
                "doc", "version", F.inline_outer(window_runs_udf("text"))
            )
        )
    )
    windows_df = candidate_runs_df.select(
        "doc", "version", "start", F.posexplode("windows").alias("step", "window")
    )
    shared_windows_df = _find_cross_doc_keys(windows_df, "window", checkpoint)
    return checkpoint(
        join_lookup(
            windows_df,
            shared_windows_df.drop("count"),
            ["window"],
            spread_by=["doc"],
            sizes=shared_windows_df,
        )
        .filter("doc > first_doc")
        .groupBy("doc", "version")
        .agg(F.collect_set(F.col("start") + F.col("step")).alias("windows"))
    )


def _find_cross_doc_keys(
    df: DataFrame, key_col: str, checkpoint: Materialiser
) -> DataFrame:
    key_stats_df = df.groupBy(key_col).agg(
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        F.count("*").alias("count"),
    )
    return checkpoint(key_stats_df.filter("first_doc != last_doc").drop("last_doc"))


def _compute_signatures(
    rule: PassageRule, banding: Banding, texts: pa.Array
) -> pa.Array:
    words = Words(texts)
    line_offsets = words.line_offsets
    shingle_hashes, shingle_offsets = shingles(
        words.hashes, line_offsets, rule.shingle_words
    )
    text_line_offsets = np.searchsorted(line_offsets, words.offsets)
    text_starts = words.offsets[parent_indices(text_line_offsets)]
    paragraphs = to_struct_array(
        start=(line_offsets[:-1] - text_starts).astype(np.int32),
        end=(line_offsets[1:] - text_starts).astype(np.int32),
        node=fingerprints(shingle_hashes, shingle_offsets),
        buckets=matrix_to_list_array(banding.buckets(shingle_hashes, shingle_offsets)),
    )
    windows = _Windows(words, rule.min_words)
    return to_struct_array(
        paragraphs=to_list_array(paragraphs, text_line_offsets),
        samples=to_list_array(windows.samples, windows.runs_by_text),
    )


def _paragraph_shingle_sets(rule: PassageRule, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    node_ids = fingerprints(
        *shingles(words.hashes, words.line_offsets, rule.shingle_words)
    )
    shingle_hashes, shingle_offsets = shingle_sets(
        words.hashes, words.line_offsets, rule.shingle_words
    )
    paragraphs = to_struct_array(
        node=node_ids,
        features=to_list_array(shingle_hashes.view(np.int64), shingle_offsets),
    )
    return to_list_array(paragraphs, np.searchsorted(words.line_offsets, words.offsets))


def _window_runs(rule: PassageRule, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    windows = _Windows(words, rule.min_words)
    hashes = rolling_hashes(words.hashes, rule.min_words)[windows.first_words].view(
        np.int64
    )
    starts = (
        windows.first_words[windows.run_offsets[:-1]]
        - words.offsets[parent_indices(windows.runs_by_text)]
    )
    runs = to_struct_array(
        sample=windows.samples,
        start=starts.astype(np.int32),
        windows=to_list_array(hashes, windows.run_offsets),
    )
    return to_list_array(runs, windows.runs_by_text)


class _Windows:
    """All sliding windows of ``size`` words, starting at ``first_words``, in runs with the same MinHash sample."""

    def __init__(self, words: Words, size: int) -> None:
        covered_words = shingle_words = max(1, size // 3)
        min_hashes = rolling_hashes(words.hashes, shingle_words)
        while covered_words < size:
            step = min(covered_words - shingle_words + 1, size - covered_words)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered_words = covered_words + step
        window_counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
        text_window_offsets = lengths_to_offsets(window_counts)
        self.first_words = concat_ranges(words.offsets[:-1], window_counts)
        run_start_indices = run_starts(
            min_hashes[self.first_words], parent_indices(text_window_offsets)
        )
        self.samples = min_hashes[self.first_words[run_start_indices]].view(np.int64)
        self.run_offsets = np.append(run_start_indices, text_window_offsets[-1])
        self.runs_by_text = np.searchsorted(run_start_indices, text_window_offsets)


def _remove_passages(
    min_words: int, texts: pa.Array, paragraphs: pa.ListArray, windows: pa.ListArray
) -> pa.Array:
    """Return each cleaned text (null if nothing was removed) with its removed word count and spans."""
    words = Words(texts)
    # Pad each text by one position so that duplicate spans cannot merge across text boundaries.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    text_indices = np.concatenate(
        [column.value_parent_indices().to_numpy() for column in (paragraphs, windows)]
    )
    paragraph_spans = paragraphs.flatten()
    window_starts = windows.flatten().to_numpy()
    starts = padded_offsets[text_indices] + np.concatenate(
        [paragraph_spans.field("start"), window_starts]
    )
    ends = padded_offsets[text_indices] + np.concatenate(
        [paragraph_spans.field("end"), window_starts + min_words]
    )
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=padded_offsets[-1])
        for boundaries in (starts, ends)
    )
    merged_spans = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    ).reshape(-1, 2)
    merged_spans = merged_spans[merged_spans[:, 1] - merged_spans[:, 0] >= min_words]
    text_span_offsets = np.searchsorted(merged_spans[:, 0], padded_offsets)
    span_text_indices = parent_indices(text_span_offsets)
    merged_spans = (merged_spans - padded_offsets[span_text_indices, None]).astype(
        np.int32
    )

    cleaned_texts = [None] * len(texts)
    for text_index in np.unique(span_text_indices):
        cleaned_texts[text_index] = _remove_spans(
            words,
            text_index,
            merged_spans[
                text_span_offsets[text_index] : text_span_offsets[text_index + 1]
            ],
        )
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words=np.bincount(
            span_text_indices, merged_spans[:, 1] - merged_spans[:, 0], len(texts)
        ).astype(np.int64),
        spans=to_list_array(
            to_struct_array(start=merged_spans[:, 0], end=merged_spans[:, 1]),
            text_span_offsets,
        ),
    )


def _remove_spans(words: Words, text_index: int, spans: np.ndarray) -> bytes:
    """Remove word spans and their surrounding whitespace from one text, leaving one separator per interior span."""
    first_word, end_word = words.offsets[text_index : text_index + 2]
    position = words.text_offsets[text_index]
    text_end = words.text_offsets[text_index + 1] - 1
    parts = []
    for start, end in spans + first_word:
        start_byte = words.ends[start - 1] if start > first_word else position
        end_byte = words.starts[end] if end < end_word else text_end
        parts.append(words.data[position:start_byte].tobytes())
        if start > first_word and end < end_word:
            parts.append(
                b"\n" if ord("\n") in words.data[start_byte:end_byte] else b" "
            )
        position = end_byte
    return b"".join([*parts, words.data[position:text_end].tobytes()])
