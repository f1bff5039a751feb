"""Tests that streaming encoding matches the SentencePiece library's token IDs while buffering only a window of text."""

import random
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from leadgrid.llm.queries import PIECE_MODEL, sentence_piece_ids
from leadgrid.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from leadgrid.llm.tokenization import resolve_tokenizer_path
from leadgrid.llm.viterbi import MergeViterbi, UnigramViterbi
from leadgrid.sources.literals import create_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

SCORES = {
    "a": -2.0,
    "b": -2.5,
    "c": -3.0,
    "ab": -3.1,
    "bc": -2.9,
    "abc": -5.3,
    "ca": -4.2,
    "bca": -4.4,
    "aa": -3.7,
}


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


def best_score(text):
    candidate_scores = (
        SCORES[piece] + best_score(text[len(piece) :])
        for piece in SCORES
        if text.startswith(piece)
    )
    return max(candidate_scores, default=0.0)


def test_viterbi_finds_optimal_segmentation():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randrange(15)))
        pieces = list(UnigramViterbi(SCORES).segment(text))
        assert "".join(pieces) == text
        assert sum(SCORES[piece] for piece in pieces) == pytest.approx(best_score(text))


@pytest.mark.parametrize("search", [UnigramViterbi, MergeViterbi])
def test_segments_infinite_stream_with_bounded_lookahead(search):
    rng, read_counter = random.Random(2), count()
    stream = (rng.choice("abc") for _ in read_counter)
    emitted_chars = sum(map(len, islice(search(SCORES).segment(stream), 5_000)))
    assert next(read_counter) - emitted_chars < 30


def test_bpe_matches_library_on_repeated_characters_and_ties(model_path):
    rng = random.Random(3)
    alphabets = ("a ", "  \n", "=-*", "ab", "the ▁", "0,日🙂é")
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(90)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    ids = PieceModel(Path(model_path).read_bytes()).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=model_path).encode(
        texts
    )


@pytest.mark.parametrize("more_pieces", [{}, {"c▁a": -3.3}])
def test_unigram_model_matches_library(more_pieces):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for piece, score in {**SCORES, "▁": -2.2, "▁a": -3.05, **more_pieces}.items():
        proto.pieces.add(piece=piece, score=round(score * 64) / 64)
    rng = random.Random(4)
    texts = ["".join(rng.choices("aabbcc  x", k=rng.randrange(60))) for _ in range(300)]
    model = PieceModel(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_edge_case_rows_match_library_and_round_trip(spark, model_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 40), generate_text(1, 40)]
    docs = make_documents_df(
        spark, texts, [*range(len(EDGE_CASE_TEXTS) - 1), None, 99, 99]
    )
    rows = decode_pieces(
        encode_pieces(docs, model_path), model_path, text_col="decoded"
    ).collect()
    reference = SentencePieceProcessor(model_file=model_path)
    assert [row.ids for row in rows] == reference.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) and row.node == "node"
        for row in rows
    )


def test_decodes_edge_case_token_ids(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    truncated_utf8_ids = [
        reference.piece_to_id("<0xE6>"),
        reference.piece_to_id("<0x97>"),
    ]
    id_sequences = [
        None,
        [],
        [1, *reference.encode("hi there"), 2],
        truncated_utf8_ids,
        [None, -1, 10**12],
    ]
    rows = decode_pieces(
        create_dataframe(spark, [(ids,) for ids in id_sequences], "ids array<long>"),
        model_path,
    ).collect()
    assert [row.text for row in rows] == [
        None,
        "",
        "hi there",
        "��",
        reference.decode([0, 0, 0])[1:],
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_sample_document_token_ids_match_library(spark, sample_dir, model_path):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = sentence_piece_ids(spark, sample_dir).toArrow().to_pylist()
    expected = SentencePieceProcessor(model_file=model_path).encode(
        list(texts.values())
    )
    assert {row["doc_id"]: row["ids"] for row in rows} == dict(
        zip(texts, expected, strict=True)
    )
    assert all(row["round_trip"] for row in rows)
