"""A lookup table of cues (scored words and stems), applied to texts by broadcast or by join.

Tables up to ``MAX_BROADCAST_BYTES`` are broadcast. Larger tables are joined: a fixed-size Bloom
filter selects the candidate word forms in each text, and only those are looked up. Both strategies
find every cue in a text, so their results are identical.
"""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    distinct_pairs,
    hash_binary_array,
    build_list_array,
    offsets_to_parent_indices,
    broadcast_per_worker,
    sliced_udf,
)
from tastegrid.llm.corpus import text_digest
from tastegrid.llm.words import Words
from tastegrid.operators.lookup import lookup
from tastegrid.sources.folders import Folder
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

# Words also match on prefixes of these lengths, which lets rare inflections share evidence.
STEM_LENGTHS = (4, 5, 6, 7)
MAX_BROADCAST_BYTES = 16 << 20
SIEVE_BITS = 1 << 27


class Lexicon:
    """An in-memory lookup from cues to their log-odds."""

    def __init__(self, cues: pa.Array, log_odds: pa.Array):
        self.cues = cues.cast(pa.string())
        self.log_odds = np.append(log_odds.to_numpy(), 0.0)

    def scores(self, words: Words) -> np.ndarray:
        """Return the maximum log-odds over each word's forms; forms that are not cues score 0."""
        indices = [
            pc.index_in(forms, self.cues).fill_null(-1).to_numpy()
            for forms in iter_word_forms(words)
        ]
        return self.log_odds[np.array(indices)].max(axis=0)[words.ids]


def iter_word_forms(words: Words) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems of each length, with null where a word is too short."""
    vocabulary = words.vocabulary.cast(pa.binary()).view(pa.string())
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


class Cues(NamedTuple):
    """A materialized table of ``cue, log_odds`` and its size in bytes. Stems end in ``*``."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def write(cls, table: DataFrame, folder: Folder) -> "Cues":
        """Write the table as ``cues``, computing its size in bytes during the write."""
        metrics = {"n_bytes": F.zeroifnull(F.sum(F.octet_length("cue") + 12))}
        materialized, totals = folder.write_with_totals("cues", table, metrics)
        return cls(materialized, totals["n_bytes"])

    def apply(
        self,
        docs: DataFrame,
        function: Callable[[pa.Array, Lexicon], pa.Array],
        result_type: str,
    ) -> tuple[DataFrame, Column]:
        """Return ``docs`` plus any helper columns, and a column of ``function(texts, lexicon)``."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            columns = (
                column.combine_chunks() for column in self.table.toArrow().columns
            )
            get_lexicon = broadcast_per_worker(docs.sparkSession, Lexicon, *columns)
            return docs, sliced_udf(
                lambda texts: function(texts, get_lexicon()), result_type
            )("text")

        def apply_with_joined_cues(batch: pa.StructArray) -> pa.Array:
            return function(
                batch.field(0), Lexicon(*batch.field(1).flatten().flatten())
            )

        digest_col, cues_col = (
            f"{prefix}_{uuid.uuid4().hex}" for prefix in ("digest", "cues")
        )
        cues_by_text = self._per_text(docs).toDF(digest_col, cues_col)
        joined = lookup(
            docs.withColumn(digest_col, text_digest()), cues_by_text, digest_col
        )
        udf_input = F.struct(
            "text",
            F.coalesce(
                cues_col, F.array().cast(cues_by_text.schema[cues_col].dataType)
            ),
        )
        return joined, sliced_udf(apply_with_joined_cues, result_type)(udf_input)

    def _per_text(self, docs: DataFrame) -> DataFrame:
        """Return the ``digest`` and matching ``cues`` of each distinct text that contains a cue."""
        output = Scratch(docs.sparkSession)
        get_bloom_filter = self._sieve()
        forms = sliced_udf(
            lambda texts: _find_candidate_cues(texts, get_bloom_filter()),
            "ARRAY<STRING>",
        )("text")
        with scratch_scope():
            candidates = docs.select(
                text_digest().alias("digest"), forms.alias("forms")
            )
            candidates = materialize(candidates).select(
                "digest", F.explode("forms").alias("cue")
            )
            matches = lookup(candidates, self.table, "cue", "inner").groupBy("digest")
            cues = F.collect_set(F.struct("cue", "log_odds")).alias("cues")
            return output.write("cues", matches.agg(cues))

    def _sieve(self) -> Callable[[], np.ndarray]:
        position = sliced_udf(
            lambda cues: pa.array(_hash_to_bit_positions(cues)), "BIGINT"
        )("cue")
        grouped_bits = self.table.select(position.alias("bit")).groupBy(
            F.shiftright("bit", 6)
        )
        masks = grouped_bits.agg(
            F.expr("bit_or(shiftleft(1L, int(bit & 63)))")
        ).toArrow()
        return broadcast_per_worker(
            self.table.sparkSession,
            _build_dense_bloom_filter,
            *map(np.asarray, masks.columns),
        )


def _build_dense_bloom_filter(places: np.ndarray, masks: np.ndarray) -> np.ndarray:
    bloom_filter = np.zeros(SIEVE_BITS // 64, np.int64)
    bloom_filter[places] = masks
    return bloom_filter


def _hash_to_bit_positions(forms: pa.Array) -> np.ndarray:
    return (
        hash_binary_array(forms.cast(pa.large_binary()).fill_null(b"")) % SIEVE_BITS
    ).astype(np.int64)


def _find_candidate_cues(texts: pa.Array, bloom_filter: np.ndarray) -> pa.Array:
    words = Words.of(texts)
    forms = pa.concat_arrays(list(iter_word_forms(words)))
    bits = _hash_to_bit_positions(forms).reshape(
        len(STEM_LENGTHS) + 1, len(words.vocabulary)
    )
    rows, word_ids = distinct_pairs(offsets_to_parent_indices(words.offsets), words.ids)
    pair_indices, form_indices = np.nonzero(
        (bloom_filter[bits >> 6] >> (bits & 63) & 1).T[word_ids]
    )
    candidates = forms.take(
        form_indices * len(words.vocabulary) + word_ids[pair_indices]
    )
    return build_list_array(rows[pair_indices], candidates, len(texts))
