"""Tokenizers that expose the bytes of each token, so their token boundaries can be compared."""

import json
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastegrid.llm.batches import broadcast_per_worker
from tastegrid.llm.piece_model import disable_dummy_prefix
from tastegrid.llm.sentence_pieces import SPACE
from tastegrid.llm.token_ids import Encoder, CachingEncoder

# Bytes that byte-level vocabularies map to themselves. The rest map to code points from U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Used to detect normalization: every common normalizer changes this text.
NORMALIZATION_PROBE = "  A é\tﬁ "


class ByteTokenizer(NamedTuple):
    """An encoder for space-prefixed texts, with the bytes of each token id in ``spellings``."""

    encode: Encoder
    spellings: pa.Array


def load_tokenizer(spark: SparkSession, path: str) -> Callable[[], ByteTokenizer]:
    """Broadcast a byte-level ``tokenizers`` file (``.json``) or a SentencePiece model.

    No special tokens are added, and special token strings in the input are treated as plain text.
    """
    factory = byte_level_tokenizer if Path(path).suffix == ".json" else piece_tokenizer
    return broadcast_per_worker(spark, factory, Path(path).read_bytes())


def byte_level_tokenizer(definition: bytes) -> ByteTokenizer:
    """Build a tokenizer from the contents of a ``tokenizers`` file."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    remapped_bytes = sorted(set(range(256)).difference(VISIBLE_BYTES))
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]

    can_split = np.zeros((256, 256), bool)
    if _uses_standard_pretokenizer(json.loads(definition)):
        can_split[0x21:0x7F, list(b" \r\n")] = True
        can_split[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = (
            True
        )

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return ByteTokenizer(
        CachingEncoder(can_split, encode), pa.array(token_bytes, pa.large_binary())
    )


def piece_tokenizer(serialized: bytes) -> ByteTokenizer:
    """Build a tokenizer from the contents of a SentencePiece model file."""
    model = SentencePieceProcessor(model_proto=serialized)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE, " ").encode()
        )
        for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]
    can_split, prefix_length = np.zeros((256, 256), bool), len(model.normalize("a")) - 1
    if model.normalize(NORMALIZATION_PROBE)[
        prefix_length:
    ] == NORMALIZATION_PROBE.replace(" ", SPACE):
        # Without normalization, text can be split at any character boundary that no piece spans.
        model = SentencePieceProcessor(model_proto=disable_dummy_prefix(serialized))
        can_split[:, :0x80] = can_split[:, 0xC0:] = True
        for piece_bytes in token_bytes:
            can_split[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        prefix_length = 0

    encoder = CachingEncoder(can_split, lambda text: model.encode(text[prefix_length:]))
    return ByteTokenizer(encoder, pa.array(token_bytes, pa.large_binary()))


def _uses_standard_pretokenizer(definition: dict) -> bool:
    """Return whether the only preprocessing is word splitting with the standard byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
    )
