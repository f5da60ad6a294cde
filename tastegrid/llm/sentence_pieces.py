"""Encode and decode SentencePiece token ids in a single scan with no shuffle.

The ``sentencepiece`` package is used only to apply the model's normalization rules. Segmentation is
handled by ``piece_search`` and runs once per distinct word on each worker.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tastegrid.llm.batches import (
    Texts,
    sizes_to_offsets,
    broadcast_per_worker,
    to_python_list,
    sliced_udf,
    build_struct_array,
)
from tastegrid.llm.piece_model import BYTE, CONTROL, UNKNOWN, Piece, PieceModel
from tastegrid.llm.piece_search import PieceSearch
from tastegrid.llm.token_ids import CachingEncoder

# SentencePiece's markers for a space within a piece and for an unknown piece in decoded text.
SPACE, UNKNOWN_TEXT = "▁", " ⁇ "


class SentencePieceTokenizer:
    """Tokenizer that loads a unigram or BPE model file and broadcasts it to the executors."""

    def __init__(self, spark: SparkSession, model_path: str):
        serialized = Path(model_path).read_bytes()
        self.n_pieces = len(PieceModel.parse(serialized).pieces)
        self._encoder = broadcast_per_worker(spark, PieceEncoder, serialized)
        self._decoder = broadcast_per_worker(spark, PieceDecoder, serialized)

    def encoder(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch inside a task, for example for ``TokenRecords.write``."""
        return self._encoder().encode(texts)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS. Null and empty texts have no tokens."""
        return sliced_udf(self.encoder, "ARRAY<INT>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, treating a null array as empty.

        Control ids are skipped. Null and out-of-vocabulary ids are treated as unknown, and invalid
        UTF-8 bytes become U+FFFD. As in SentencePiece, "▁" decodes to a space.
        """
        return sliced_udf(lambda id_lists: self._decoder().decode(id_lists), "STRING")(
            ids
        )

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, token_ids, round_trip`` for each row, including duplicates.

        ``round_trip`` is true if decoding the ids restores the text, treating null as empty.
        Texts are never truncated, and empty input returns no rows.
        """
        encode_udf = sliced_udf(
            self._there_and_back, "token_ids ARRAY<INT>, round_trip BOOLEAN"
        )
        n_tokens = F.size("encoded.token_ids").cast("long").alias("n_tokens")
        encoded = docs.select("doc_id", encode_udf("text").alias("encoded"))
        return encoded.select("doc_id", n_tokens, "encoded.*")

    def _there_and_back(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encoder(texts)
        is_lossless = pc.equal(self._decoder().decode(ids), texts.fill_null(""))
        return build_struct_array(token_ids=ids, round_trip=is_lossless)


class PieceEncoder:
    """Per-worker encoder built from a serialized model."""

    def __init__(self, serialized: bytes):
        search = PieceSearch(PieceModel.parse(serialized))
        self.normalizer = SentencePieceProcessor(model_proto=serialized)
        self.stretches = CachingEncoder(_build_split_table(search), search.encode)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and return its token ids."""
        raw = to_python_list(Texts.of(texts).to_arrow())
        return self.stretches(
            pa.array(map(self.normalizer.normalize, raw), pa.large_binary())
        )


class PieceDecoder:
    """Per-worker decoder built from a serialized model."""

    def __init__(self, serialized: bytes):
        model = PieceModel.parse(serialized)
        self.surfaces = pa.array(map(_piece_to_bytes, model.pieces), pa.large_binary())
        (self.unknown_id,) = model.ids_of(UNKNOWN).values()
        self.prefix = SPACE.encode() * model.adds_prefix

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        pieces = Texts.of(self.surfaces.take(ids))
        list_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = to_python_list(
            Texts(pieces.data, pieces.offsets[list_offsets]).to_arrow()
        )
        texts = (
            data.removeprefix(self.prefix).replace(SPACE.encode(), b" ")
            for data in joined
        )
        return pa.array([data.decode(errors="replace") for data in texts], pa.string())


def _build_split_table(search: PieceSearch) -> np.ndarray:
    """Build a table of safe split points: character boundaries whose byte pair is in no piece."""
    can_split = np.ones((256, 256), bool)
    if not search.byte_ids:
        # Consecutive unknown characters share one id, so only split next to a known character.
        is_known = np.array(
            [byte < 128 and chr(byte) in search.ids for byte in range(256)]
        )
        can_split = is_known[:, None] | is_known
    can_split[:, 0x80:0xC0] = False
    for piece in search.ids:
        data = np.frombuffer(piece.encode(), np.uint8)
        can_split[data[:-1], data[1:]] = False
    return can_split


def _piece_to_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:5])
    return {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(piece.kind, piece.text).encode()
