"""Parse the vocabulary and settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Field numbers and enum values of the model's protocol buffer message.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
ADDS_PREFIX = 3
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the model."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A model's vocabulary, whether it uses BPE, and whether it prepends a space to the input."""

    pieces: list[Piece]
    by_merges: bool
    adds_prefix: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` if it uses unsupported features."""
        fields = list(_parse_protobuf_fields(serialized))
        trainer = dict(_parse_protobuf_fields(dict(fields).get(TRAINER, b"")))
        normalizer = dict(_parse_protobuf_fields(dict(fields).get(NORMALIZER, b"")))
        pieces = [
            _parse_piece(dict(_parse_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == PIECES
        ]
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or trainer.get(SPACE_AS_SUFFIX):
            raise ValueError(
                "Only unigram and BPE models with leading spaces are supported"
            )
        if any(piece.kind == UNUSED for piece in pieces):
            raise ValueError("Models with unused pieces are not supported")
        return cls(pieces, model_type == BPE, bool(normalizer.get(ADDS_PREFIX, True)))

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from text to id for pieces of the given kind."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def disable_dummy_prefix(serialized: bytes) -> bytes:
    """Disable the leading space by appending a protobuf field, which overrides earlier values."""
    override = bytes([ADDS_PREFIX << 3, False])
    return serialized + bytes([NORMALIZER << 3 | 2, len(override)]) + override


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] > 127:
        value = value | (message[pos] & 127) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
