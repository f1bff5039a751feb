"""SentencePiece encoding (using streaming Viterbi) and decoding.

The ``sentencepiece`` library is used only to read the model and apply its normalisation rules. Token ids match the
library's output for both unigram and BPE models.
"""

import re
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from leadgrid.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from leadgrid.llm.tokenization import RunCache
from leadgrid.llm.viterbi import MergeViterbi, UnigramViterbi
from leadgrid.llm.workers import PerWorker, chunked_text_udf

_SPACE_MARK = "▁"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Encode each text in full, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null or empty text yields no ids. Rows are encoded independently, without a shuffle, so duplicate rows and null
    keys pass through. Existing columns with these three names are replaced; all others are preserved.
    """
    model = _shared_model(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        ids = model.get().encode(texts)
        return to_struct_array(
            ids=ids, round_trip=pc.equal(model.get().decode(ids), texts)
        )

    encoded = chunked_text_udf(encode, "ids array<int>, round_trip boolean")(
        F.col(text_col).cast("string")
    )
    return docs.withColumns(
        {
            "ids": encoded["ids"],
            "n_tokens": F.size(encoded["ids"]).cast("long"),
            "round_trip": encoded["round_trip"],
        }
    )


def decode_pieces(
    df: DataFrame, model_path: str, *, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each list of token ids into ``text_col``, replacing that column if it exists.

    A null list decodes to null, and control ids are skipped. Null and out-of-vocabulary ids map to the unknown
    piece. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _shared_model(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.get().decode(ids)

    return df.withColumn(text_col, decode(F.col(ids_col).try_cast("array<int>")))


def _shared_model(spark: SparkSession, model_path: str) -> PerWorker:
    return PerWorker(spark, PieceModel, serialized=Path(model_path).read_bytes())


class PieceModel:
    """A SentencePiece model without user-defined or unused pieces. Whitespace markers are treated as plain spaces."""

    def __init__(self, serialized: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        piece_types = model.SentencePiece
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        viterbi_cls = {
            trainer_spec.UNIGRAM: UnigramViterbi,
            trainer_spec.BPE: MergeViterbi,
        }.get(trainer_spec.model_type)
        if viterbi_cls is None or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                "only unigram and byte-pair models without user-defined or unused pieces are supported"
            )

        scores = {}
        surfaces = []
        self._ids = {}
        self._byte_ids = {}
        for piece_id, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == piece_types.NORMAL:
                text = piece.piece.replace(_SPACE_MARK, " ")
                surface, scores[text], self._ids[text] = (
                    text.encode(),
                    piece.score,
                    piece_id,
                )
            elif piece.type == piece_types.BYTE:
                surface = bytes([int(piece.piece[1:-1], 16)])
                self._byte_ids[surface[0]] = piece_id
            elif piece.type == piece_types.UNKNOWN:
                surface = trainer_spec.unk_surface.encode()
                self._unknown_id = piece_id
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._strips_first_space = (
            normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
        )
        self._normalizer = SentencePieceProcessor(model_proto=serialized)
        self._viterbi = viterbi_cls(scores)
        self._cache = RunCache(
            lambda runs: map(self._encode_run, runs), _find_safe_splits(scores)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids.

        Unknown characters use byte fallback if the model supports it; otherwise consecutive unknowns collapse to one id.

        Every segmentation splits between two characters that are never adjacent within a piece. The Viterbi search
        restarts at these split points, and the result for each run between them is cached and reused.
        """
        normalized = [
            self._normalizer.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._cache.ids(pa.array(normalized, pa.large_string()))
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        redundant_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, redundant_indices).view(np.int32),
            offsets - np.searchsorted(redundant_indices, offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, piece_offsets = get_byte_buffers(self._surfaces.take(valid_ids))
        text_bytes = to_binary_array(
            data,
            piece_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [
            _decode_utf8(text.removeprefix(b" ") if self._strips_first_space else text)
            for text in text_bytes.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_run(self, text: str) -> list[int]:
        ids = []
        for piece in self._viterbi.segment(text):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte]
                    for byte in piece.replace(" ", _SPACE_MARK).encode()
                )
            else:
                ids.append(self._unknown_id)
        return ids


def _find_safe_splits(pieces: Iterable[str]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that are never adjacent within a piece or a UTF-8 character."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for byte_pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[byte_pair] = False
    return can_split


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
