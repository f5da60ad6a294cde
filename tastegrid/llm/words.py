"""Tokenize batches of text into words.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. A to Z are lower-cased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.llm.batches import Texts, sizes_to_offsets

# Maps word bytes to lower case and all other bytes to zero.
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class Words(NamedTuple):
    """The words of a batch, in order. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Words":
        """Tokenize a string array. Null strings produce no words."""
        texts = Texts.of(strings)
        case_folded = texts.data.tobytes().translate(CASE_FOLD_TABLE)
        in_word = np.frombuffer(b"\0" + case_folded + b"\0", np.uint8) != 0
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        word_bytes = np.frombuffer(case_folded.translate(None, b"\0"), np.uint8)
        words = (
            Texts(word_bytes, sizes_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            offsets,
            starts,
            ends,
            texts.offsets,
        )

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def byte_spans(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert word index ranges to ``start`` and ``end`` byte offsets within their text."""
        base_offsets = self.text_starts[self.rows_of(start_indices)]
        return {
            "start": (self.starts[start_indices] - base_offsets).astype(np.int32),
            "end": (self.ends[stop_indices - 1] - base_offsets).astype(np.int32),
        }
