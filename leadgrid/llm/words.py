"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadgrid.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

WHITE_SPACE = b" \t\n\v\f\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts split into words on ``separators`` bytes. Null texts have no words.

    ``data`` holds the newline-terminated texts at ``text_offsets``. ``starts`` and ``ends`` are each word's byte
    offsets in ``data``, and ``offsets`` gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_offsets = get_byte_buffers(terminated_texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The words, dictionary-encoded so that string operations run once per distinct word."""
        words_and_separators = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        distinct_words = self.encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes[self.encoded.indices.to_numpy()]

    @cached_property
    def line_offsets(self) -> np.ndarray:
        """The word offsets of each line, skipping lines with no words."""
        return np.union1d(
            [0], np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        )


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` words starting at each word, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    window_hashes = hashes.copy()
    for step in range(1, size):
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += padded[step : step + len(hashes)]
    return mix64(window_hashes)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash all shingles of ``size`` words in each list. Shorter lists produce one shingle, and empty lists none."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    window_hashes = rolling_hashes(hashes, size)
    for length in range(1, size):
        short_starts = starts[lengths == length]
        window_hashes[short_starts] = rolling_hashes(
            hashes[(short_starts[:, None] + np.arange(length)).ravel()], length
        )[::length]
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    return window_hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated :func:`shingles` of each list."""
    values, offsets = shingles(hashes, offsets, size)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_indices = run_starts(values, parent_indices(offsets))
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a signed, order-independent hash of each list of hashes."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return np.diff(prefix_sums[offsets]).view(np.int64)
