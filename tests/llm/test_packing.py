"""Tests that sequence packing preserves all tokens, respects capacity and improves on best-fit decreasing."""

import math
import random
from collections import defaultdict
from itertools import chain

import numpy as np
import pytest

from leadgrid.llm.bin_search import best_fit_decreasing, consolidate_bins
from leadgrid.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from leadgrid.llm.queries import packed_pieces
from leadgrid.sources.literals import create_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_token_store import reference_token_ids


def collect_validated_sequences(rows, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(piece.length for piece in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize(
    ("bins", "loads"),
    [
        pytest.param([[6], [4]], [10], id="move"),
        pytest.param([[5, 4], [5, 3]], [7, 10], id="one for one"),
        pytest.param([[4, 5], [3, 3, 3]], [8, 10], id="two for one"),
        pytest.param([[4, 4], [3, 3, 3], [3]], [10, 10], id="until a bin is empty"),
        pytest.param([[6], [6], [10]], [6, 6, 10], id="nothing to gain"),
    ],
)
def test_consolidate_bins_moves_and_swaps_items(bins, loads):
    assert sorted(map(sum, consolidate_bins(bins, 10))) == loads


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 3), (1, 2048), (400, 900), (1025, 1500)]
)
def test_consolidate_bins_preserves_items_and_never_adds_bins(shortest, longest):
    lengths = random.Random(1).choices(range(shortest, longest + 1), k=3_000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    bins = consolidate_bins(initial_bins, 2048)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= len(initial_bins) * (0.98 if shortest == 400 else 1)


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, tokenizer_path, large_plans
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(seed, seed % 40) for seed in range(150)),
        "twice",
        "twice",
    ]
    ids = [None, *range(1, len(texts) - 2), 999, 999]
    pieces = tokenize_and_split(
        make_documents_df(spark, texts, ids), tokenizer_path, end_id=0, capacity=64
    )
    packed = pack_pieces(pieces, capacity=64, pool_size=300)
    rows = packed.collect()

    expected = [
        (doc_id or 0, start // 64, start, tokens[start : start + 64])
        for doc_id, tokens in zip(
            ids, reference_token_ids(tokenizer_path, texts, 0), strict=True
        )
        for start in range(0, len(tokens), 64)
    ]
    assembled = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    actual = [
        (
            row.doc_id or 0,
            row.piece,
            row.start,
            assembled[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in rows
    ]
    assert sorted(actual) == sorted(expected)
    assert collect_validated_sequences(rows, 64).keys() == assembled.keys()


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    input_rows = [(length, "number", "pool", "old") for length in (None, 0, 11, 10)]
    pieces = create_dataframe(
        spark, input_rows, "length int, number string, pool string, offset string"
    )
    rows = pack_pieces(pieces, capacity=10).collect()
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
    assert all((row.number, row.pool) == ("number", "pool") for row in rows)


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    pieces = tokenize_and_split(make_documents_df(spark, []), tokenizer_path, end_id=0)
    assert assemble_sequences(pack_pieces(pieces)).collect() == []


def test_sample_documents_pack_within_one_sequence_of_lower_bound(spark, sample_dir):
    rows = packed_pieces(spark, sample_dir).collect()
    assert (
        len(collect_validated_sequences(rows, 2048))
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
