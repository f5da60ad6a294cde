"""Deduplicate passages across a corpus, keeping the first occurrence.

Texts are split into content-defined chunks, and duplicates are found by shuffling chunk digests
and offsets. Counting uses partial aggregation, so a passage shared by a third of the corpus costs
one row per task, and the join back to its occurrences is salted. Passages are then broadcast-joined
to the texts if they are few enough; otherwise the join shuffles the texts once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import Texts, hash_binary_array, mix64, slice_by_bytes
from tastegrid.llm.chunking import Chunker
from tastegrid.llm.spans import SPANS_TYPE, merge_spans, replace_spans, span
from tastegrid.operators.lookup import lookup, lookup_with_key_counts
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

# The join key includes a hash of the text because doc_id may not be unique.
TEXT_KEY = ("doc_id", "variant")
CHUNK_SCHEMA = (
    "doc_id BIGINT, variant INT, start INT, size SMALLINT, digest BIGINT, again BOOLEAN"
)
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\r\n", b"   ")


@dataclass(frozen=True)
class SubstringDedup:
    """Deduplicate passages: runs of chunks shared across documents, at least ``min_bytes`` long.

    Shorter runs are treated as common phrases and kept. Matching misses about one chunk at each
    end, so the default detects duplicates of roughly 35 words or more. Line breaks and tabs are
    normalized to spaces, so rewrapped passages still match. ``within_documents`` also removes
    duplicates within a single text.
    """

    chunker: Chunker = Chunker()
    min_bytes: int = 128
    within_documents: bool = False

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``repeated`` and ``removed`` spans, and remaining ``text``.

        A chunk is removed only if it also occurs under a smaller id or earlier in the same text, so
        at least one copy is kept. Rows sharing an id are not deduplicated against each other. Rows
        with a null id or a null or empty text pass through unchanged. Texts are never truncated,
        and empty input returns no rows.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
        )
        joined = lookup(texts, self._passages(texts.dropna()), TEXT_KEY)
        repeated, removed = (
            F.coalesce(name, F.array().cast(SPANS_TYPE))
            for name in ("repeated", "removed")
        )
        return joined.select(
            "doc_id",
            repeated.alias("repeated"),
            removed.alias("removed"),
            replace_spans(F.col("text"), removed).alias("text"),
        )

    def _passages(self, texts: DataFrame) -> DataFrame:
        def collect_passages(chunk_span: Column) -> Column:
            runs = merge_spans(F.collect_set(chunk_span), touching=True)
            return F.filter(
                runs, lambda run: run["end"] - run["start"] >= self.min_bytes
            )

        output_scratch = Scratch(texts.sparkSession)
        with scratch_scope():
            # Recomputing the chunks is cheaper than persisting them between uses.
            chunks = texts.mapInArrow(
                partial(_chunk_batches, self.chunker), CHUNK_SCHEMA
            )
            is_repeat_in_doc = F.col("again") & F.lit(self.within_documents)
            digest_stats = chunks.groupBy("digest").agg(
                F.count("*").alias("count"),
                F.min("doc_id").alias("owner"),
                (
                    F.bool_or(is_repeat_in_doc) | (F.max("doc_id") > F.min("doc_id"))
                ).alias("repeats"),
            )
            digest_stats = materialize(digest_stats.filter(F.col("count") > 1))
            owners = digest_stats.filter("repeats").select("digest", "owner")
            duplicate_chunks = lookup_with_key_counts(
                chunks, owners, "digest", digest_stats
            )

            chunk_span = span(F.col("start"), F.col("start") + F.col("size"))
            is_later_copy = is_repeat_in_doc | (F.col("doc_id") > F.col("owner"))
            passages = duplicate_chunks.groupBy(*TEXT_KEY).agg(
                collect_passages(chunk_span).alias("repeated"),
                collect_passages(F.when(is_later_copy, chunk_span)).alias("removed"),
            )
            return output_scratch.write(
                "passages", passages.filter(F.size("repeated") > 0)
            )


def _chunk_batches(
    chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], 1 << 19)
    ):
        data, offsets = Texts.of(sub_batch["text"])
        texts = Texts(
            np.frombuffer(data.tobytes().translate(WHITESPACE_TO_SPACE), np.uint8),
            offsets,
        )
        boundaries = chunker.cuts(texts)
        digests = hash_binary_array(Texts(texts.data, boundaries).to_arrow())
        rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
        _, first_indices = np.unique(
            digests + mix64(rows.astype(np.uint64)), return_index=True
        )
        is_repeat_in_doc = np.ones(len(rows), bool)
        is_repeat_in_doc[first_indices] = False
        yield pa.record_batch(
            {
                **{name: sub_batch[name].take(rows) for name in TEXT_KEY},
                "start": (boundaries[:-1] - texts.offsets[rows]).astype(np.int32),
                "size": np.diff(boundaries).astype(np.int16),
                "digest": digests.view(np.int64),
                "again": is_repeat_in_doc,
            }
        )
