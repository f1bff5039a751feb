"""Tokenize full texts by splitting them into byte runs at token boundaries and encoding each distinct run once."""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadgrid.llm.arrays import to_binary_array, get_byte_buffers
from leadgrid.llm.words import WHITE_SPACE
from leadgrid.llm.workers import PerWorker

_CACHE_BYTES = 40 * 2**20
_BLOCK_BYTES = 2**18
_CACHE_ENTRY_SCHEMA = pa.schema({"run": pa.binary(), "ids": pa.binary()})
_CLOSING_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = " One two,  it's\t3.\n\nfour\vfive\fsix!\r\n(seven) e.g. www.example.com:80, a;b? the end... "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class RunCache:
    """Splits texts between byte pairs where ``split_mask`` is true, and caches the result of ``encode`` for each run.

    Runs and token ids are stored in Arrow columns, which use about a quarter of the memory of Python objects.
    The cache is cleared when it exceeds its size limit.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        split_mask: np.ndarray,
    ) -> None:
        self._encode = encode
        self._cuts = split_mask.ravel()
        self._known = [_CACHE_ENTRY_SCHEMA.empty_table()]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = get_byte_buffers(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = to_binary_array(data, boundaries).dictionary_encode()
        ids, run_offsets = get_byte_buffers(
            self._packed_ids(runs.dictionary.cast(pa.binary())).take(runs.indices)
        )
        return (
            ids.view(np.uint32),
            run_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _packed_ids(self, runs: pa.Array) -> pa.Array:
        """Return the token ids of each of the given distinct runs, packed as bytes."""
        if sum(block.nbytes for block in self._known) > _CACHE_BYTES:
            self._known = [_CACHE_ENTRY_SCHEMA.empty_table()]
        cached = pa.concat_tables(self._known)
        # Build the hash table from the small set of requested runs and probe it with the cached runs.
        hits = cached.filter(pc.is_in(cached["run"], runs))
        misses = runs.filter(pc.invert(pc.is_in(runs, hits["run"])))
        encoded = self._encode(
            [
                run.decode(errors="replace")
                for run in misses.to_numpy(zero_copy_only=False)
            ]
        )
        new_entries = pa.table(
            [misses, [array("I", ids).tobytes() for ids in encoded]],
            schema=_CACHE_ENTRY_SCHEMA,
        )
        self._remember(new_entries)
        requested = pa.concat_tables([hits, new_entries])
        return (
            requested["ids"]
            .combine_chunks()
            .cast(pa.large_binary())
            .take(pc.index_in(runs, requested["run"]))
        )

    def _remember(self, entries: pa.Table) -> None:
        """Append to the last block or start a new one, keeping the block count low without copying the whole cache."""
        if self._known and self._known[-1].nbytes < _BLOCK_BYTES:
            entries = pa.concat_tables([self._known.pop(), entries]).combine_chunks()
        self._known.append(entries)


class DocumentEncoder:
    """Wraps a ``tokenizers`` tokenizer, appending ``end_id`` to each text and adding no other special tokens.

    Texts are split before whitespace and between a letter and closing punctuation. Splitting is disabled if it
    changes the token ids of a probe text.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A bound method would create a reference cycle, keeping the encoder and cache on the worker long after the job.
        encode = partial(_encode_each, tokenizer)
        self._end_id = end_id
        is_space, is_letter, is_punctuation = (
            np.isin(np.arange(256), list(charset))
            for charset in (
                WHITE_SPACE,
                string.ascii_letters.encode(),
                _CLOSING_PUNCTUATION,
            )
        )
        split_mask = np.outer(~is_space, is_space) | np.outer(is_letter, is_punctuation)
        probe_ids, _ = RunCache(encode, split_mask).ids(pa.array([_PROBE_TEXT]))
        self._cache = RunCache(
            encode, split_mask & ([probe_ids.tolist()] == list(encode([_PROBE_TEXT])))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        ids, offsets = self._cache.ids(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def shared_encoder(spark: SparkSession, tokenizer_path: str, end_id: int) -> PerWorker:
    """Create a per-worker :class:`DocumentEncoder`. Only the driver needs access to the tokenizer file."""
    return PerWorker(
        spark,
        DocumentEncoder,
        definition=Path(tokenizer_path).read_text("utf-8"),
        end_id=end_id,
    )


def max_token_id(tokenizer_path: str) -> int:
    """Return the highest token id in a tokenizer's vocabulary."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Iterable[list[int]]:
    for batch in batched(texts, 256):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield encoding.ids
