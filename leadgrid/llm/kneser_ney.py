"""Two Kneser-Ney language models, one for ordinary and one for toxic text, with a shared backoff distribution.

Each is an interpolated bigram model with absolute discounting:

    P(word | before) = own(before, word) / count(before)  +  rest(before) * Q(word)
    Q(word)          = own(word) / count()                +  rest()       * S(word)

Both orders use continuation counts: the number of distinct words that precede an n-gram. Duplicate documents
therefore add no weight. ``own`` is the discounted count of a discriminative n-gram, and 0 for one that is too rare or
too evenly distributed to separate the classes. ``rest`` is the backoff weight, i.e. the remaining probability mass.
``S`` pools the remaining counts of both classes, so a rare n-gram is smoothed to the same backoff in both models and
adds no noise to their likelihood ratio.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.llm.arrays import to_list_array, to_struct_array
from leadgrid.llm.words import WHITE_SPACE, Words
from leadgrid.llm.workers import PerWorker, chunked_text_udf
from leadgrid.operators.skew import salted_join
from leadgrid.session import get_broadcast_row_limit
from leadgrid.sources.scratch import Materialiser, materialize, workspace

_CLASSES = ("ordinary", "toxic")
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_TEXT_BOUNDARY = 0
_WORD_BITS = 31
_BYTES_PER_PASS = 32 * 2**20
_MAX_PASSES = 4


@dataclass(frozen=True)
class LanguageModels:
    """The parameters that differ between the two models, in two materialized tables with one column each per class.

    ``pairs`` holds ``own``, keyed by ``pair``. ``words`` is keyed by ``word`` and holds its count as the first word of
    a bigram (``after``), its backoff weight (``rest``) and its ``Q`` (``alone``). ``defaults`` holds each column's
    value for all other bigrams and words, whose ``S`` cancels in the ratio and is set to 1.
    """

    pairs: DataFrame
    words: DataFrame
    defaults: dict[str, float]

    def with_ratio(
        self,
        docs: DataFrame,
        text_col: str,
        derive_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Set the columns that ``derive_columns`` builds from each text's per-word log-likelihood ratio.

        The ratio is toxic over ordinary. The end of a text counts as a word, and null text is treated as empty.
        Models of up to ``spark.leadgrid.broadcastRows`` rows are broadcast to avoid a shuffle. Larger ones are
        joined, with the same result.
        """
        text = F.col(text_col).cast("string")
        if (shared_lookup := self._shared) is not None:
            return docs.withColumns(
                derive_columns(
                    chunked_text_udf(
                        lambda texts: shared_lookup.get().log_ratios(texts), "double"
                    )(text)
                )
            )
        indexed_docs = materialize(
            docs.select(
                F.monotonically_increasing_id().alias("number"),
                F.struct("*").alias("row"),
            )
        )
        row = F.col("row")
        ratios = self._joined_ratios(
            indexed_docs.select("number", row[text_col].cast("string").alias("text"))
        )
        for name, value in derive_columns(F.col("ratio")).items():
            row = row.withField(name, value)
        return (
            indexed_docs.join(ratios, "number").select(row.alias("row")).select("row.*")
        )

    @cached_property
    def _shared(self) -> PerWorker | None:
        spark = self.words.sparkSession
        if self.pairs.count() + self.words.count() > get_broadcast_row_limit(spark):
            return None
        return PerWorker(
            spark,
            _ModelLookup,
            pairs=self.pairs.toArrow(),
            words=self.words.toArrow(),
            defaults=self.defaults,
        )

    def _joined_ratios(self, texts: DataFrame) -> DataFrame:
        """Compute ``ratio`` per text ``number`` using joins. Bigrams are pre-aggregated and hot keys are salted."""
        lookup_tables = {
            "pair": self.pairs,
            "before": self.words.select(
                F.col("word").alias("before"),
                *_class_columns("after"),
                *_class_columns("rest"),
            ),
            "word": self.words.select("word", *_class_columns("alone")),
        }
        previous_word, word = _unpack_pair()
        pair = F.explode_outer(
            chunked_text_udf(_pairs_by_text, "array<long>")("text")
        ).alias("pair")
        with workspace(texts.sparkSession) as checkpoint:
            pair_counts = checkpoint(
                texts.select("number", pair)
                .groupBy("number", "pair")
                .agg(F.count("*").alias("times"))
            )
            joined = text_pairs = pair_counts.withColumns(
                {"before": previous_word, "word": word}
            )
            for join_key, table in lookup_tables.items():
                key_counts = text_pairs.groupBy(join_key).count()
                joined = salted_join(
                    joined,
                    table,
                    [join_key],
                    "left",
                    spread_by=["number", "pair"],
                    sizes=key_counts,
                )
            word_ratio = _likelihood_ratio(
                {
                    name: F.coalesce(name, F.lit(default))
                    for name, default in self.defaults.items()
                }
            )
            mean_log_ratio = F.sum(F.col("times") * F.log(word_ratio)) / F.sum("times")
            return materialize(
                joined.groupBy("number").agg(mean_log_ratio.alias("ratio"))
            )


def fit_language_models(
    examples: DataFrame, *, discount: float, min_ratio: float, min_evidence: float
) -> LanguageModels:
    """Fit both models on all rows of ``text`` and ``label`` (1 for toxic, 0 for ordinary).

    An n-gram is discriminative if there are at least ``min_evidence`` nats of evidence that it is more than
    ``min_ratio`` times as frequent in one class as in the other.
    """

    def apply_discount(name: str) -> Column:
        return F.greatest(F.col(name) - float(discount), F.lit(0.0))

    with workspace(examples.sparkSession) as checkpoint:
        pairs, words = _continuation_counts(examples, checkpoint)
        totals = words.agg(
            *(
                F.greatest(F.sum(name), F.lit(1)).alias(name)
                for name in words.columns[1:]
            )
        ).first()
        pairs = materialize(
            pairs.filter(
                _is_discriminative(*totals[2:], min_ratio, min_evidence)
            ).select(
                "pair",
                *(apply_discount(name).alias(f"{name}_own") for name in _CLASSES),
            )
        )
        is_discriminative_word = _is_discriminative(
            *totals[:2], min_ratio, min_evidence
        )
        discounted = {
            name: F.when(is_discriminative_word, apply_discount(name)).otherwise(0.0)
            for name in _CLASSES
        }
        discounted_totals = words.agg(
            *(
                F.coalesce(F.sum(discounted[name]), F.lit(0.0)).alias(name)
                for name in _CLASSES
            )
        ).first()
        backoff_mass = {
            name: totals[name] - discounted_totals[name] for name in _CLASSES
        }
        shared_backoff = sum(F.col(name) - discounted[name] for name in _CLASSES) / sum(
            backoff_mass.values()
        )

        columns, defaults = {}, {}
        for name in _CLASSES:
            context_count, bigram_mass = F.greatest(
                f"{name}_after", F.lit(1.0)
            ), F.coalesce(f"{name}_own", F.lit(0.0))
            unigram_prob, default_prob = (
                discounted[name] + backoff_mass[name] * shared_backoff
            ) / totals[name], backoff_mass[name] / totals[name]
            columns |= {
                f"{name}_after": context_count,
                f"{name}_rest": 1 - bigram_mass / context_count,
                f"{name}_alone": unigram_prob,
            }
            defaults |= {
                f"{name}_own": 0.0,
                f"{name}_after": 1.0,
                f"{name}_rest": 1.0,
                f"{name}_alone": default_prob,
            }
        bigram_totals = _aggregate_by_word(
            pairs,
            *(_sum_for_first_word(name).alias(name) for name in _class_columns("own")),
        )
        vocabulary = words.join(bigram_totals, "word", "left").filter(
            is_discriminative_word | F.col("toxic_own").isNotNull()
        )
        words = materialize(
            vocabulary.select(
                "word", *(value.alias(name) for name, value in columns.items())
            )
        )
    return LanguageModels(pairs, words, defaults)


class _ModelLookup:
    """A worker's in-memory copy of the :class:`LanguageModels` tables. Each column's last element is its default."""

    def __init__(
        self, pairs: pa.Table, words: pa.Table, defaults: dict[str, float]
    ) -> None:
        self._pairs = pairs["pair"].combine_chunks()
        self._words = words["word"].combine_chunks()
        self._columns = {
            name: np.append(
                (pairs if name in pairs.column_names else words)[name].to_numpy(),
                default,
            )
            for name, default in defaults.items()
        }

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        words, offsets = _word_codes(texts)
        word_indices = _lookup_indices(words, self._words)
        previous_indices = np.roll(word_indices, 1)
        row_indices = {
            "own": _lookup_indices(_pairs(words), self._pairs),
            "after": previous_indices,
            "rest": previous_indices,
            "alone": word_indices,
        }
        word_ratios = _likelihood_ratio(
            {
                name: self._columns[name][indices]
                for part, indices in row_indices.items()
                for name in _class_columns(part)
            }
        )
        return pa.array(
            np.add.reduceat(np.log(word_ratios), offsets[:-1]) / np.diff(offsets)
        )


def _likelihood_ratio[Values: (Column, np.ndarray)](
    columns: dict[str, Values],
) -> Values:
    """Return the ratio of a word's toxic to ordinary probability, given the model columns for its bigram."""
    ordinary, toxic = (
        columns[f"{name}_own"] / columns[f"{name}_after"]
        + columns[f"{name}_rest"] * columns[f"{name}_alone"]
        for name in _CLASSES
    )
    return toxic / ordinary


def _class_columns(part: str) -> list[str]:
    return [f"{name}_{part}" for name in _CLASSES]


def _unpack_pair() -> tuple[Column, Column]:
    return F.shiftright("pair", _WORD_BITS), F.col("pair") % 2**_WORD_BITS


def _aggregate_by_word(pairs: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate the bigrams that contain each ``word``; ``place`` is its position in the bigram (0 or 1)."""
    return (
        pairs.select("*", F.posexplode(F.array(*_unpack_pair())).alias("place", "word"))
        .groupBy("word")
        .agg(*agg_exprs)
    )


def _sum_for_first_word(name: str) -> Column:
    return F.sum((1 - F.col("place")) * F.col(name))


def _continuation_counts(
    examples: DataFrame, checkpoint: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return per-class continuation counts for bigrams and for words, with the totals of the bigrams each word starts.

    Shuffled bigrams are several times the size of the source text. A large corpus is therefore counted in several
    passes, each bigram in exactly one, so that only one pass's shuffle data is on disk at a time.
    """
    extract_pairs = chunked_text_udf(
        _pairs_in_context, "array<struct<pair: long, context: int>>"
    )
    occurrences = examples.select("label", F.inline_outer(extract_pairs("text")))
    corpus_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_passes = min(corpus_bytes // _BYTES_PER_PASS + 1, _MAX_PASSES)

    def count_pairs(pass_index: int) -> DataFrame:
        return checkpoint(
            occurrences.filter(
                F.pmod(F.xxhash64("pair"), F.lit(num_passes)) == pass_index
            )
            .distinct()
            .groupBy("pair")
            .agg(
                *(
                    F.count_if(F.col("label") == label).alias(name)
                    for label, name in enumerate(_CLASSES)
                )
            )
        )

    pairs = reduce(DataFrame.union, map(count_pairs, range(num_passes)))
    unigram_counts = (
        F.count_if(F.col("place") * F.col(name) > 0).alias(name) for name in _CLASSES
    )
    return pairs, checkpoint(
        _aggregate_by_word(
            pairs,
            *unigram_counts,
            *(_sum_for_first_word(name).alias(f"{name}_after") for name in _CLASSES),
        )
    )


def _is_discriminative(
    ordinary_total: int, toxic_total: int, min_ratio: float, min_evidence: float
) -> Column:
    """Apply a one-sided binomial likelihood-ratio test in each direction, against a rate ratio of ``min_ratio``."""

    def is_overrepresented(
        class_count: Column, other_count: Column, null_odds: float
    ) -> Column:
        expected_share = null_odds / (1 + null_odds)
        total_count = class_count + other_count
        class_term = class_count * F.log(
            F.try_divide(class_count, total_count * expected_share)
        )
        other_term = other_count * F.coalesce(
            F.log(F.try_divide(other_count, total_count * (1 - expected_share))),
            F.lit(0),
        )
        return (class_count > total_count * expected_share) & (
            class_term + other_term >= min_evidence
        )

    ordinary, toxic = map(F.col, _CLASSES)
    prior_odds = toxic_total / ordinary_total
    return is_overrepresented(
        toxic, ordinary, min_ratio * prior_odds
    ) | is_overrepresented(ordinary, toxic, min_ratio / prior_odds)


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words, lowercased and without ASCII punctuation, and append a boundary token to each text."""
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    codes = (words.hashes >> (64 - _WORD_BITS)).view(np.int64)
    return np.insert(
        codes, words.offsets[1:], _TEXT_BOUNDARY
    ), words.offsets + np.arange(len(words.offsets))


def _pairs(words: np.ndarray) -> np.ndarray:
    return np.roll(words, 1) << _WORD_BITS | words


def _pairs_by_text(texts: pa.Array) -> pa.Array:
    words, offsets = _word_codes(texts)
    return to_list_array(_pairs(words), offsets)


def _pairs_in_context(texts: pa.Array) -> pa.Array:
    words, offsets = _word_codes(texts)
    context = np.roll(words, 2).astype(np.int32)
    context[offsets[:-1]] = _TEXT_BOUNDARY
    return to_list_array(to_struct_array(pair=_pairs(words), context=context), offsets)


def _lookup_indices(keys: np.ndarray, table: pa.Array) -> np.ndarray:
    return pc.index_in(keys, table).fill_null(len(table)).to_numpy()
