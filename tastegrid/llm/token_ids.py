"""Encode texts as token ids, caching results to avoid re-encoding repeated text segments."""

import re
from array import array
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tastegrid.llm.batches import (
    Texts,
    hash_binary_array,
    broadcast_per_worker,
    to_python_list,
)

# Maps an array of texts to one list of token ids per text. Runs on executors.
Encoder = Callable[[pa.Array], pa.ListArray]

PROBE_TEXTS = (
    "It's 12 o'clock,  naïve\tcafé.\n\nYes; no: maybe! Why? a.b,c ... \r\n\n\n    end\n\n",
    " ".join(f"Über{mark}all" for mark in punctuation),
)
# Latin, Greek and Cyrillic, in which normalization never merges two letters.
ALPHABETIC_CODE_POINTS = range(0x530)


class BytesCache:
    """Memoizes a function of byte strings in fixed-size arrays, using a third of a dict's memory.

    Keys and values are interleaved in an append-only log, and a key's hash selects the slot that
    points to it. Entries are never evicted on a collision, which favours frequent words.
    """

    MAX_ARGUMENT_BYTES = 40

    def __init__(self, function: Callable[[bytes], bytes], n_bytes: int = 32 << 20):
        self.function, self.n_logged = function, 0
        self.log = Texts(np.empty(n_bytes, np.uint8), np.zeros(n_bytes // 16, np.int64))
        self.slots = np.full(n_bytes // 8, -1, np.int32)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the result for each of the distinct ``keys``, computing it on a cache miss."""
        slots = hash_binary_array(keys) % len(self.slots)
        log_indices = pa.array(self.slots[slots], mask=self.slots[slots] < 0)
        log = Texts(self.log.data, self.log.offsets[: self.n_logged + 1]).to_arrow()
        is_miss = pc.not_equal(log.take(log_indices), keys).fill_null(True)
        missing_keys = keys.filter(is_miss)
        values = pa.array(
            map(self.function, to_python_list(missing_keys)), pa.large_binary()
        )
        self._remember(
            slots[is_miss.to_numpy(zero_copy_only=False)], missing_keys, values
        )
        return pc.replace_with_mask(log.take(pc.add(log_indices, 1)), is_miss, values)

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        is_cacheable = pc.binary_length(keys).to_numpy() <= self.MAX_ARGUMENT_BYTES
        insert_indices = np.flatnonzero(is_cacheable & (self.slots[slots] < 0))
        interleaved = np.column_stack(
            (insert_indices, insert_indices + len(keys))
        ).ravel()
        entries = Texts.of(pa.concat_arrays([keys, values]).take(interleaved))
        offsets = self.log.offsets[self.n_logged :][: len(entries.offsets)]
        data = self.log.data[offsets[0] :][: len(entries.data)]
        if (len(offsets), len(data)) == (len(entries.offsets), len(entries.data)):
            offsets[:], data[:] = offsets[0] + entries.offsets, entries.data
            self.slots[slots[insert_indices]] = self.n_logged + 2 * np.arange(
                len(insert_indices)
            )
            self.n_logged += len(interleaved)


class CachingEncoder:
    """Splits texts at boundaries that no token can span, and encodes only uncached segments.

    ``can_split[a, b]`` is true if a split is allowed between bytes a and b.
    """

    def __init__(self, can_split: np.ndarray, encode: Callable[[str], list[int]]):
        self.may_cut = can_split.ravel()
        self.packed = BytesCache(
            lambda text: array("i", encode(text.decode(errors="replace"))).tobytes()
        )

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        texts = Texts.of(strings)
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = Texts.of(self.packed(segments.dictionary).take(segments.indices))
        offsets = ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.data.view(np.int32)
        )


def load_encoder(spark: SparkSession, path: str, word_by_word: bool = False) -> Encoder:
    """Load an encoder from a ``tokenizers`` file. It adds no special tokens and treats null as empty.

    ``word_by_word`` is several times faster, but requires a tokenizer that drops whitespace and
    never merges a letter with the punctuation after it. Raises ``ValueError`` if that mode changes
    the output for ``PROBE_TEXTS``.
    """
    definition = Path(path).read_text(encoding="utf-8")
    if word_by_word:
        full_text_ids, per_word_ids = (
            _build_encoder(definition, mode)(pa.array(PROBE_TEXTS))
            for mode in (False, True)
        )
        if not full_text_ids.equals(per_word_ids):
            raise ValueError(f"{path} cannot be applied word by word")
    get_encoder = broadcast_per_worker(spark, _build_encoder, definition, word_by_word)
    return lambda texts: get_encoder()(texts)


def _build_encoder(definition: str, word_by_word: bool) -> CachingEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not word_by_word:
        return CachingEncoder(np.zeros((256, 256), bool), encode)
    translation_table = _build_letter_translation(tokenizer)
    tokenize = tokenizer.model.tokenize
    if not translation_table:
        return CachingEncoder(_build_word_split_table(tokenizer), encode)
    match_word = re.compile(
        f"[ \n]?([{''.join(map(chr, translation_table))}]+)"
    ).fullmatch

    def encode_segment(segment: str) -> list[int]:
        # Fast path: preprocessing dominates the library's runtime, but for a word it is a table lookup.
        if word_match := match_word(segment):
            return [
                token.id
                for token in tokenize(word_match[1].translate(translation_table))
            ]
        return encode(segment)

    return CachingEncoder(_build_word_split_table(tokenizer), encode_segment)


def _build_word_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Allow splits before whitespace and between a letter and punctuation, except in added tokens."""
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \t\r\n")] = True
    can_split[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    for token in _get_added_tokens(tokenizer):
        for variant in (token.encode().lower(), token.encode().upper()):
            can_split[list(variant[:-1]), list(variant[1:])] = False
    return can_split


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a ``str.translate`` table that maps each letter to its preprocessed form.

    Letters that split a word are excluded. The table is empty if a word could contain an added token.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(map(str.isalpha, _get_added_tokens(tokenizer)))
    ):
        return {}

    def preprocess(text: str) -> list[str]:
        return [
            part
            for part, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    letters = filter(str.isalpha, map(chr, ALPHABETIC_CODE_POINTS))
    normalized_letters = {letter: "".join(preprocess(letter)) for letter in letters}
    return {
        ord(letter): normalized
        for letter, normalized in normalized_letters.items()
        if preprocess(f"a{letter}a") == [f"a{normalized}a"]
    }


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]
