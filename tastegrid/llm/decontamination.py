"""Detect benchmark contamination in training texts, using one FM-index per corpus shard.

Each task splits its documents into shards, indexes each shard's words, runs a backward search for
every benchmark window (word n-gram), locates the matches and merges them into spans. The benchmark
is broadcast in size-limited parts, each requiring one pass over the corpus. A single part needs no
shuffle. For additional parts, only the matches are materialized, then merged once and joined back
on the text digest.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    distinct_pairs,
    build_list_array,
    offsets_to_parent_indices,
    broadcast_per_worker,
    ranges,
    run_starts,
    sliced_udf,
    build_struct_array,
)
from tastegrid.llm.corpus import text_digest, with_text
from tastegrid.llm.fm_index import FMIndex
from tastegrid.llm.spans import SPANS_TYPE, merge_spans, replace_spans, total_length
from tastegrid.llm.words import Words
from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

# Sentinel that separates documents and replaces each run of words not in the benchmark vocabulary.
GAP = 1


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for n-gram overlap with a ``benchmark`` table of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item. Shorter items form a single window, and
    items without words have none. A hit is a document word inside any occurrence of a window. A
    document is contaminated if it has any hits and its hit rate is at least ``1 / words_per_hit``.

    Null and empty texts have no words. Rows are evaluated independently, including duplicates, and
    a long text gets its own shard. Items with the same id count as one; items with a null id
    produce hits but are omitted from ``item_ids``. ``shard_bytes`` and ``part_bytes`` limit memory
    use without affecting results. An empty benchmark matches nothing; empty input yields no rows.
    """

    benchmark: DataFrame
    window: int = 13
    words_per_hit: int = 20
    shard_bytes: int = 2 << 20
    part_bytes: int = 8 << 20

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each row."""
        annotated, matches = self._with_findings(docs.select("doc_id", "text"))
        findings = annotated.select("doc_id", matches.alias("found"))
        return (materialize(findings) if self._n_parts > 1 else findings).select(
            "doc_id",
            "found.n_words",
            total_length(F.col("found.word_spans")).alias("n_hit"),
            F.sort_array(F.array_compact("found.item_ids")).alias("item_ids"),
            "found.spans",
            self._is_contaminated(F.col("found")).alias("contaminated"),
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated rows, leaving the rest unchanged."""
        annotated, matches = self._with_findings(docs)
        return annotated.filter(~self._is_contaminated(matches)).drop(matches)

    def cut_passages(self, docs: DataFrame) -> DataFrame:
        """Remove every matched span from the text, keeping all rows."""
        annotated, matches = self._with_findings(docs)
        return with_text(
            annotated, replace_spans(F.col("text"), matches["spans"])
        ).drop(matches)

    def _is_contaminated(self, matches: Column) -> Column:
        threshold = F.greatest(matches["n_words"], F.lit(1))
        return self.words_per_hit * total_length(matches["word_spans"]) >= threshold

    def _with_findings(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        matches_col, digest_col, extra_col = (
            f"{prefix}_{uuid.uuid4().hex}" for prefix in ("found", "digest", "more")
        )
        annotated = docs.withColumn(matches_col, self._finder(0))
        if self._n_parts > 1:
            extra_matches = self._hits_of_later_parts(docs).toDF(digest_col, extra_col)
            annotated = lookup(
                annotated.withColumn(digest_col, text_digest()),
                extra_matches,
                digest_col,
            )
            merged = F.when(
                F.isnotnull(extra_col),
                _merge_findings(F.concat(F.array(matches_col), extra_col)),
            )
            annotated = annotated.withColumn(
                matches_col, F.coalesce(merged, matches_col)
            ).drop(digest_col, extra_col)
        return annotated, F.col(matches_col)

    def _hits_of_later_parts(self, docs: DataFrame) -> DataFrame:
        """Return the matches from all benchmark parts after the first, grouped by text digest."""
        output = Scratch(docs.sparkSession)
        with scratch_scope():
            staging = Scratch(docs.sparkSession)
            for part in range(1, self._n_parts):
                matches = docs.select(text_digest(), self._finder(part)).toDF(
                    "digest", "found"
                )
                staging.write(
                    f"part-{part}", matches.filter("size(found.word_spans) > 0")
                )
            by_digest = staging.read("part-*").groupBy("digest")
            return output.write(
                "hits", by_digest.agg(F.collect_set("found").alias("findings"))
            )

    @cached_property
    def _n_parts(self) -> int:
        n_bytes = self._items().agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        return n_bytes // self.part_bytes + 1

    def _items(self) -> DataFrame:
        return self.benchmark.select("item_id", "text").dropna(subset="text").distinct()

    def _finder(self, part: int) -> Column:
        bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(self._n_parts))
        items = self._items().filter(bucket == part)
        get_windows = broadcast_per_worker(
            items.sparkSession, BenchmarkWindows, items.toArrow(), self.window
        )
        id_type = items.schema["item_id"].dataType.simpleString()
        schema = f"n_words BIGINT, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids ARRAY<{id_type}>"
        return sliced_udf(
            lambda shard: get_windows().find_in(shard), schema, self.shard_bytes
        )("text")


class BenchmarkWindows:
    """Word n-grams of benchmark items, stored as ranges into a single array of word symbols."""

    def __init__(self, items: pa.Table, window_size: int):
        words = Words.of(items["text"].combine_chunks())
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        sizes = np.diff(words.offsets)
        lengths = np.minimum(sizes, window_size)
        counts = np.where(sizes > 0, sizes - lengths + 1, 0)
        self.vocabulary = words.vocabulary
        self.symbols = words.ids + GAP + 1
        self.stops = ranges(words.offsets[:-1] + lengths, counts)
        self.lengths = np.repeat(lengths, counts)
        self.item_ids = ids.dictionary
        self.items = np.repeat(ids.indices.to_numpy(), counts)

    def find_in(self, shard: pa.Array) -> pa.StructArray:
        """Return each text's word count, merged word and byte spans, and matched item ids."""
        words = Words.of(shard)
        encoded, word_indices = self._spell(words)
        index = FMIndex(encoded)
        first_rows, counts = index.search(self.symbols, self.stops, self.lengths)

        # Identical windows match the same index rows, so deduplicate to locate each phrase once.
        matched = np.flatnonzero(counts)
        matched = matched[np.lexsort((self.lengths[matched], first_rows[matched]))]
        group_starts = np.flatnonzero(
            run_starts(first_rows[matched]) | run_starts(self.lengths[matched])
        )
        phrases = matched[group_starts]
        starts = word_indices[
            index.locate(ranges(first_rows[phrases], counts[phrases]))
        ]
        phrase_ids = np.repeat(np.arange(len(phrases)), counts[phrases])

        rows, row_phrase_ids = distinct_pairs(words.rows_of(starts), phrase_ids)
        n_windows = np.diff(group_starts, append=len(matched))[row_phrase_ids]
        items = self.items[matched[ranges(group_starts[row_phrase_ids], n_windows)]]
        item_rows, items = distinct_pairs(np.repeat(rows, n_windows), items)

        starts, stops = _merge_intervals(
            starts, starts + self.lengths[phrases][phrase_ids]
        )
        rows = words.rows_of(starts)
        start, end = (
            np.int32(bound - words.offsets[rows]) for bound in (starts, stops)
        )
        return build_struct_array(
            n_words=np.diff(words.offsets),
            word_spans=build_list_array(
                rows, build_struct_array(start=start, end=end), len(shard)
            ),
            spans=build_list_array(
                rows, build_struct_array(**words.byte_spans(starts, stops)), len(shard)
            ),
            item_ids=build_list_array(item_rows, self.item_ids.take(items), len(shard)),
        )

    def _spell(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard encoded as benchmark symbols, and the word index at each position."""
        vocab_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.full(len(words.ids) + len(words.offsets), GAP, np.int32)
        positions = np.arange(len(words.ids)) + offsets_to_parent_indices(words.offsets)
        symbols[positions] = (vocab_ids + GAP + 1)[words.ids]
        word_indices = np.zeros(len(symbols), np.int64)
        word_indices[positions] = np.arange(len(words.ids))
        keep_mask = (symbols != GAP) | run_starts(symbols)
        return symbols.compress(keep_mask), word_indices.compress(keep_mask)


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def _merge_findings(findings: Column) -> Column:
    return F.struct(
        findings[0]["n_words"].alias("n_words"),
        merge_spans(F.flatten(findings["word_spans"])).alias("word_spans"),
        merge_spans(F.flatten(findings["spans"])).alias("spans"),
        F.array_distinct(F.flatten(findings["item_ids"])).alias("item_ids"),
    )
