"""Align the tokens that two tokenizers, A and B, produce for the same text.

Alignment is needed to distil a model into one with a different vocabulary, or to transfer labels.
Each side's tokens end at ascending byte offsets, and ``galloping`` intersects the two lists. Shared
end offsets split both sides into groups that cover the same text, and the ranks of the remaining
offsets determine which tokens overlap. A link is a pair of tokens with the same end offset.
Alignment takes one scan and no shuffle.
"""

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    Texts,
    build_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    sliced_udf,
    build_struct_array,
)
from tastegrid.llm.galloping import Ranks, intersect
from tastegrid.llm.spans import SPANS_TYPE
from tastegrid.llm.token_bytes import ByteTokenizer, load_tokenizer
from tastegrid.sources.scratch import materialize

LINKS_TYPE = "ARRAY<STRUCT<a_id: INT, b_id: INT, n: INT>>"
ALIGNMENT_SCHEMA = (
    f"a_ids ARRAY<INT>, a_cuts ARRAY<INT>, a_overlaps {SPANS_TYPE},"
    f" b_ids ARRAY<INT>, b_cuts ARRAY<INT>, b_overlaps {SPANS_TYPE}, links {LINKS_TYPE}"
)
SLICE_BYTES = 1 << 19


class TokenAligner:
    """Aligns two tokenizers, each loaded from a byte-level JSON file or a SentencePiece model."""

    def __init__(self, spark: SparkSession, a_path: str, b_path: str):
        self._tokenizers = [load_tokenizer(spark, path) for path in (a_path, b_path)]

    def alignment(self, text: Column | str) -> Column:
        """Return an ``ALIGNMENT_SCHEMA`` struct for the untruncated text, prefixed with a space.

        For each side, ``cuts`` holds the cumulative token count at the end of each group, and
        ``overlaps`` holds, per token, the span of the other side's tokens that share a byte with it.
        ``links`` lists the distinct pairs of linked ids with their counts. All fields are empty if
        the text is null or empty, or if either side's tokens do not round-trip byte for byte.
        """
        get_a, get_b = self._tokenizers
        return sliced_udf(
            lambda texts: align(texts, get_a(), get_b()), ALIGNMENT_SCHEMA, SLICE_BYTES
        )(text)

    def align(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``alignment`` fields for each input row.

        Duplicate rows are kept, and empty input produces an empty result.
        """
        aligned_df = docs_df.select("doc_id", self.alignment("text").alias("alignment"))
        return aligned_df.select("doc_id", "alignment.*")


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Aggregate ``links`` into ``a_id, b_id, n_links``; ``is_best`` flags the top count per B id.

    All tied rows are flagged. In a linked pair, one token is a suffix of the other, so the result
    size is bounded by the vocabularies alone: at most about one row per byte of their entries.
    """
    links_df = aligned_df.select(F.inline("links"))
    counts_df = links_df.groupBy("a_id", "b_id").agg(F.sum("n").alias("n_links"))
    max_count = F.max("n_links").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", F.col("n_links") == max_count)


def with_link_scores(aligned_df: DataFrame) -> DataFrame:
    """Materialize the input and replace each row's ``links`` with table-wide frequency scores.

    ``n_links`` counts the row's links, ``n_best`` counts those flagged best by ``count_links``, and
    ``count_sum`` sums the table-wide counts of all its links. Rows without links get zeros.
    Existing columns with these names are overwritten.
    """
    row_id_col = f"row_{uuid.uuid4().hex}"
    n = F.col("n")
    materialized_df = materialize(
        aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    counts_df = F.broadcast(materialize(count_links(materialized_df)))
    score_exprs = {
        "n_links": n,
        "n_best": F.when(F.col("is_best"), n),
        "count_sum": n * F.col("n_links"),
    }
    links_df = materialized_df.select(row_id_col, F.inline("links")).join(
        counts_df, ["a_id", "b_id"]
    )
    scores_df = links_df.groupBy(row_id_col).agg(
        *(F.sum(expr).alias(name) for name, expr in score_exprs.items())
    )
    return (
        materialized_df.drop("links", *score_exprs)
        .join(scores_df, row_id_col, "left")
        .fillna(0, list(score_exprs))
        .drop(row_id_col)
    )


class _Side(NamedTuple):
    """One tokenizer's token ids for a batch, with each token's end byte offset and row index."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, id_lists: pa.ListArray, is_valid: np.ndarray, token_bytes: pa.Array
    ) -> "_Side":
        ids = id_lists.filter(is_valid).flatten().to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy() * is_valid)
        ends = np.cumsum(pc.binary_length(token_bytes).to_numpy().take(ids))
        return cls(ids, ends, offsets, offsets_to_parent_indices(offsets))

    def fields(
        self, prefix: str, matches: Ranks, other: "_Side"
    ) -> dict[str, pa.Array]:
        group_ends = np.flatnonzero(matches.is_common)
        offsets = self.offsets.astype(np.int32)
        boundaries = group_ends + 1 - self.offsets[self.rows[group_ends]]
        overlap_starts = np.append(0, matches.ranks + matches.is_common)[:-1]
        base_offsets = other.offsets[self.rows]
        overlaps = build_struct_array(
            start=np.int32(overlap_starts - base_offsets),
            end=np.int32(matches.ranks + 1 - base_offsets),
        )
        return {
            f"{prefix}_ids": pa.ListArray.from_arrays(offsets, self.ids),
            f"{prefix}_cuts": build_list_array(
                self.rows[group_ends], np.int32(boundaries), len(offsets) - 1
            ),
            f"{prefix}_overlaps": pa.ListArray.from_arrays(offsets, overlaps),
        }


def align(texts: pa.Array, *tokenizers: ByteTokenizer) -> pa.StructArray:
    """Align two tokenizers on a batch, returning one ``ALIGNMENT_SCHEMA`` struct per text."""
    data, offsets = Texts.of(texts)
    prefixed = Texts(
        np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))
    )
    encoded = [
        (encode(prefixed.to_arrow()), token_bytes) for encode, token_bytes in tokenizers
    ]
    is_valid = np.diff(offsets) > 0
    for id_lists, token_bytes in encoded:
        is_valid &= np.asarray(
            pc.equal(_ids_to_bytes(id_lists, token_bytes), prefixed.to_arrow())
        )

    a, b = (
        _Side.of(id_lists, is_valid, token_bytes) for id_lists, token_bytes in encoded
    )
    a_in_b, b_in_a = intersect(a.ends, a.offsets, b.ends, b.offsets)
    shape = (max(len(texts), 1), *(len(token_bytes) for _, token_bytes in encoded))
    link_indices = (
        a.rows[a_in_b.is_common],
        a.ids[a_in_b.is_common],
        b.ids[b_in_a.is_common],
    )
    link_keys = np.sort(np.ravel_multi_index(link_indices, shape))
    key_starts = np.flatnonzero(run_starts(link_keys))
    rows, a_ids, b_ids = np.int32(np.unravel_index(link_keys[key_starts], shape))
    links = build_struct_array(
        a_id=a_ids, b_id=b_ids, n=np.int32(np.diff(key_starts, append=len(link_keys)))
    )
    side_fields = a.fields("a", a_in_b, b) | b.fields("b", b_in_a, a)
    return build_struct_array(
        **side_fields, links=build_list_array(rows, links, len(texts))
    )


def format_alignment_groups(alignments: pa.StructArray) -> pa.Array:
    """Format each alignment's groups as ASCII bytes like ``a1,a2|b1;a3|b2,b3``, with decimal ids."""
    sides = [
        (alignments.field(f"{prefix}_ids"), alignments.field(f"{prefix}_cuts"))
        for prefix in "ab"
    ]
    offsets = [
        sizes_to_offsets(id_lists.value_lengths().to_numpy()) for id_lists, _ in sides
    ]
    a_boundaries, b_boundaries = (
        np.append(
            0,
            boundaries.flatten().to_numpy()
            + np.repeat(row_offsets[:-1], boundaries.value_lengths()),
        )
        for (_, boundaries), row_offsets in zip(sides, offsets)
    )
    group_sizes = np.column_stack(
        (np.diff(a_boundaries), np.diff(b_boundaries))
    ).ravel()
    is_b = np.repeat(np.arange(len(group_sizes)) % 2 == 1, group_sizes)
    ids = np.empty(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = (id_lists.flatten().to_numpy() for id_lists, _ in sides)

    encoded_ids = pa.array(ids).dictionary_encode()
    id_strings = pc.binary_join_element_wise(
        encoded_ids.dictionary.cast(pa.string()), "", ","
    )
    data, byte_offsets = Texts.of(id_strings.take(encoded_ids.indices))
    data = data.copy()
    delimiter_offsets = byte_offsets[np.cumsum(group_sizes)] - 1
    data[delimiter_offsets[::2]], data[delimiter_offsets[1::2]] = b"|;"
    return pc.binary_slice(Texts(data, byte_offsets[sum(offsets)]).to_arrow(), 0, -1)


def _ids_to_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    data, byte_offsets = Texts.of(token_bytes.take(id_lists.flatten()))
    return Texts(
        data, byte_offsets[sizes_to_offsets(id_lists.value_lengths().to_numpy())]
    ).to_arrow()
