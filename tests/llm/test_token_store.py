"""Tests that the token store writes token IDs in key order and that its index resolves only stored keys."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadgrid.llm.perfect_hash import bucket_index, find_pilots, slot_index
from leadgrid.llm.queries import stored_token_digests
from leadgrid.llm.token_store import (
    TokenReader,
    fetch_documents,
    read_stored_documents,
    write_token_store,
)
from leadgrid.llm.tokenization import DocumentEncoder, resolve_tokenizer_path
from leadgrid.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def reference_token_ids(tokenizer_path, texts, end_id=1):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 20_000])
def test_hash_is_minimal_and_perfect(size):
    addresses, fingerprints = np.random.default_rng(size).integers(
        2**64, size=(2, size), dtype=np.uint64
    )
    pilots, slots = find_pilots(addresses, fingerprints)
    keys = zip(addresses.tolist(), fingerprints.tolist(), strict=True)
    assert [
        slot_index(*key, int(pilots[bucket_index(key[0], size)]), size) for key in keys
    ] == slots.tolist()
    assert sorted(slots) == list(range(size))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = DocumentEncoder(
        Tokenizer.from_file(resolve_tokenizer_path(name)).to_str(), end_id=1
    )
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1], [None]):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(resolve_tokenizer_path(name), texts)


def test_edge_case_rows_round_trip_across_shards_and_index_parts(
    spark, tmp_path, tokenizer_path
):
    texts = [
        "no key",
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(200)),
        "twice",
        "twice",
    ]
    keys = [None, *range(-5, len(texts) - 8), 10**15, 10**15]
    path = str(tmp_path / "a store")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            make_documents_df(spark, texts[::-1], keys[::-1]),
            path,
            tokenizer_path,
            end_id=1,
            keys_per_part=50,
        )

    expected = reference_token_ids(tokenizer_path, texts)
    shards = sorted((tmp_path / "a store" / "shards").iterdir())
    assert len(shards) > 1
    assert (
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == np.concatenate(expected).tolist()
    )

    start_offsets = np.cumsum([0, *map(len, expected)])
    lookup_df = make_documents_df(spark, [""] * (len(keys) + 1), [*keys, 777])
    null_key_row, *matched_rows, duplicate_row, unmatched_row = fetch_documents(
        lookup_df, path
    ).collect()
    assert [
        (row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in matched_rows
    ] == [(start_offsets[i], expected[i]) for i in range(1, len(texts) - 1)]
    assert duplicate_row == matched_rows[-1]
    assert tuple(null_key_row) == (None,) * 4 and tuple(unmatched_row) == (
        777,
        None,
        None,
        None,
    )
    assert not any(map(TokenReader(path).fetch, range(1_000, 3_000)))
    stored_rows = read_stored_documents(spark, path).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in stored_rows
    ] == list(zip(keys, start_offsets[:-1], expected, strict=True))
    with pytest.raises(FileExistsError):
        write_token_store(lookup_df, path, tokenizer_path, end_id=1)


def test_duplicate_keys_are_all_stored_and_lookup_returns_first(
    spark, tmp_path, tokenizer_path
):
    path = str(tmp_path / "store")
    texts = ["one text", "quite another text", None]
    write_token_store(
        make_documents_df(spark, texts, [7, 7, 7]), path, tokenizer_path, end_id=1
    )
    stored_ids = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in sorted(read_stored_documents(spark, path).collect())
    ]
    assert sorted(stored_ids) == sorted(reference_token_ids(tokenizer_path, texts))
    assert TokenReader(path).fetch(7)[1].tolist() == stored_ids[0]


def test_supports_string_keys_and_token_ids_wider_than_16_bits(
    spark, tmp_path, tokenizer_path
):
    path = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, ["b", "a é"]),
        path,
        tokenizer_path,
        end_id=70_000,
        key_col="text",
    )
    start, ids = TokenReader(path).fetch("a é")
    assert (start, [ids.tolist()]) == (
        0,
        reference_token_ids(tokenizer_path, ["a é"], 70_000),
    )


def test_empty_input_writes_empty_store(spark, tmp_path, tokenizer_path):
    path = str(tmp_path / "store")
    write_token_store(make_documents_df(spark, []), path, tokenizer_path, end_id=1)
    assert read_stored_documents(spark, path).collect() == []
    assert TokenReader(path).fetch(0) is None


def test_sample_documents_round_trip(spark, sample_dir, tokenizer_path):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    expected, start = [], 0
    for doc, ids in zip(
        docs,
        reference_token_ids(tokenizer_path, [doc.text for doc in docs]),
        strict=True,
    ):
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, stored_token_digests(spark, sample_dir).collect()))
        == expected
    )
