"""Quality rules based on text statistics and the likelihood ratio of trusted documents to the raw corpus.

Both distributions are modelled as multinomials over hashed unigrams and bigrams, using only built-in Spark
functions. Fitting shuffles one count per bucket per task, and scoring requires no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each digit or common punctuation mark starts a new token, so "word!!" shares tokens with any other "!!".
_TOKEN_PATTERN = r"\S[^\x00-@]*"
_REPEAT_WINDOW = 8
# Weights are fixed-point integers, so a text's score does not depend on summation order.
_UNITS_PER_NAT = 10_000


def fit_ngram_weights(
    corpus: DataFrame,
    is_trusted: Column,
    *,
    text_col: str = "text",
    buckets: int = 2**15,
    smoothing: float = 10.0,
) -> list[int]:
    """Return each hash bucket's log ratio of its probability in the trusted rows to that in the whole corpus.

    All rows are counted, including duplicates; a null ``is_trusted`` is treated as false. Both multinomials are
    smoothed with the same uniform mixture weight, equivalent to ``smoothing`` trusted n-grams per bucket. Sparse
    buckets therefore get weights near 0, and all weights are 0 if there is no trusted text.
    """
    ngrams_df = corpus.select(
        is_trusted.alias("trusted"),
        F.explode(_ngram_hashes(_text_or_empty(text_col))).alias("hash"),
    )
    counts_df = ngrams_df.groupBy(F.pmod("hash", F.lit(buckets)).alias("bucket")).agg(
        F.count("*").alias("raw"), F.count_if("trusted").alias("target")
    )
    global_window = Window.partitionBy()
    expected_count = F.col("raw") * (
        F.sum("target").over(global_window) / F.sum("raw").over(global_window)
    )
    weight = F.log((F.col("target") + smoothing) / (expected_count + smoothing))
    weights_by_bucket = dict(
        counts_df.select(
            "bucket", F.round(weight * _UNITS_PER_NAT).cast("int")
        ).collect()
    )
    return [weights_by_bucket.get(bucket, 0) for bucket in range(buckets)]


def evaluate_quality(
    docs: DataFrame,
    weights: Sequence[int],
    *,
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_log_ratio: float = -0.1,
) -> DataFrame:
    """Add text statistics, pass/fail flags and a score based on the ``weights`` from :func:`fit_ngram_weights`.

    - ``n_words``, ``word_chars``: the number of words, delimited by ASCII whitespace, and their total length.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs at least twice in the text.
    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them repeat.
    - ``kept``: ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``.
    - ``log_ratio``: the log-likelihood ratio, in nats per n-gram.

    Null text is treated as empty: all its metrics are 0 and it fails. Rows are evaluated independently, so duplicate
    rows and null keys pass through. Existing columns with the names above are replaced; all others are preserved.
    """
    text = _text_or_empty(text_col)

    def build_result(counts: Column, log_ratio: Column) -> Column:
        n_words = counts["n_words"]
        base_failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        )
        count_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return F.struct(
            *(counts[name].alias(name) for name in count_names),
            base_failed.alias("base_failed"),
            (~base_failed & (log_ratio >= min_log_ratio)).alias("kept"),
            log_ratio.alias("log_ratio"),
        )

    # A generator is evaluated once per row, however many of its fields are selected or filtered on downstream.
    scored_df = docs.select(
        "*",
        F.inline(
            F.zip_with(
                F.array(_counts(text)), F.array(_log_ratio(text, weights)), build_result
            )
        ),
    )
    added_cols = scored_df.columns[len(docs.columns) :]
    return scored_df.drop(
        *(docs[name] for name in docs.columns if name.lower() in added_cols)
    )


def _text_or_empty(text_col: str) -> Column:
    return F.coalesce(text_col, F.lit(""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_WINDOW,
                _let(_hash_windows(words), _count_repeated_words),
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), build_counts)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _hash_pairs(items: Column, offset: int) -> Column:
    """Compute a 64-bit hash of each item paired with the item ``offset`` positions later, if there is one."""
    return F.zip_with(
        items,
        F.slice(items, offset + 1, F.size(items)),
        lambda left, right: F.xxhash64(left, right),
    )


def _hash_windows(words: Column) -> Column:
    """Hash each sliding window of eight words by combining bigram hashes, then 4-gram hashes."""
    fourgram_hashes = _let(
        _hash_pairs(words, 1), lambda bigram_hashes: _hash_pairs(bigram_hashes, 2)
    )
    return F.slice(
        _let(fourgram_hashes, lambda hashes: _hash_pairs(hashes, 4)),
        1,
        F.size(words) - _REPEAT_WINDOW + 1,
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return F.when(
        _count_duplicates(windows) > 0,
        _let(
            _let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _ngram_hashes(text: Column) -> Column:
    def append_bigrams(token_hashes: Column) -> Column:
        next_hashes = F.slice(token_hashes, 2, F.size(token_hashes))
        return F.concat(
            token_hashes,
            F.zip_with(
                token_hashes, next_hashes, lambda left, right: F.hash(left, right)
            ),
        )

    return _let(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
            lambda token: F.hash(token),
        ),
        append_bigrams,
    )


def _log_ratio(text: Column, weights: Sequence[int]) -> Column:
    # Spark constant-folds this into one array; a literal per weight would take seconds to plan.
    weight_lookup = F.from_json(F.lit(json.dumps(list(weights))), "array<long>")

    def mean_weight(hashes: Column) -> Column:
        total = F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda acc, ngram_hash: acc
            + F.get(weight_lookup, F.pmod(ngram_hash, len(weights))),
        )
        return total / F.greatest(F.size(hashes), F.lit(1)) / _UNITS_PER_NAT

    return _let(_ngram_hashes(text), mean_weight)
