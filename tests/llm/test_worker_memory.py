"""Memory usage and leak tests for steps that share a worker. Words and vectors are synthetic."""

import gc
import tracemalloc
import weakref
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from leadgrid.llm import neighbours, tokenization
from leadgrid.llm.arrays import matrix_to_list_array
from leadgrid.llm.tokenization import DocumentEncoder, RunCache
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_token_store import reference_token_ids


def test_cache_has_low_memory_overhead_per_word():
    encoded_count = 0

    def encode(runs):
        nonlocal encoded_count
        encoded_count += len(runs)
        return ([int(run), 7] for run in runs)

    numbers, split_before_space = range(100_000, 150_000), np.tile(
        np.arange(256) == ord(" "), (256, 1)
    )
    texts = {
        batch: pa.array(["".join(f" {number}" for number in batch)])
        for batch in batched(numbers, 5_000)
    }
    cache, baseline_bytes = (
        RunCache(encode, split_before_space),
        pa.total_allocated_bytes(),
    )
    tracemalloc.start()
    try:
        for batch, text in [*texts.items()] * 2:
            assert cache.ids(text)[0].tolist() == [
                token for number in batch for token in (number, 7)
            ]
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert encoded_count == len(numbers)
    assert retained_bytes < 40 * len(numbers)


def test_encoder_is_freed_without_cyclic_gc(tokenizer_path):
    gc.disable()
    try:
        encoder = DocumentEncoder(Path(tokenizer_path).read_text("utf-8"), end_id=1)
        encoder.encode(pa.array([generate_text(1, 100)]))
        encoder_ref = weakref.ref(encoder)
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_token_ids_are_correct_across_cache_resets(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 20_000)
    encoder = DocumentEncoder(Path(tokenizer_path).read_text("utf-8"), end_id=1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed // 2, 400) for seed in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    expected = reference_token_ids(tokenizer_path, texts)
    assert [
        encoder.encode(pa.array([text], pa.string()))[0].tolist() for text in texts
    ] == expected
    assert encoder.encode(pa.array(texts))[0].tolist() == list(chain(*expected))


def test_neighbour_search_does_not_copy_multi_batch_tile(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(3_000, 48))
    row_ids = np.arange(3_000)
    is_example = row_ids % 3 == 0
    tile = pa.table(
        {
            "number": pa.array(row_ids, mask=is_example),
            "vector": matrix_to_list_array(vectors),
            "good": row_ids,
            "voters": row_ids,
        }
    )
    original_close_pairs = neighbours._close_pairs
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def close_pairs_spy(*args):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return original_close_pairs(*args)

    monkeypatch.setattr(neighbours, "_close_pairs", close_pairs_spy)
    candidates = neighbours._tile_candidates(
        pa.Table.from_batches(tile.to_batches(700)), 7
    )
    nearest = row_ids[is_example][np.argsort(vectors @ vectors[is_example].T)[:, -7:]]
    pairs = set(
        zip(
            candidates["number"].to_pylist(),
            candidates["good"].to_pylist(),
            strict=True,
        )
    )
    assert pairs >= {
        (query, example) for query in row_ids[~is_example] for example in nearest[query]
    }
    assert max(allocated_bytes) < vectors.nbytes / 10
