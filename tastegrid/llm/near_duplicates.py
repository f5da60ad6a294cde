"""Cluster near-duplicate documents by the similarity of their weighted word shingles.

A single scan computes a digest and a ProbMinHash sketch for each text. Exact duplicates are grouped
by digest. Texts that share an LSH band and pass a full-sketch comparison form candidate groups.
Only candidate texts are read again and compared exactly. Large groups of similar but non-matching
texts, such as pages generated from one template, are first split by the prefix filter in
``rare_shingles``.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.batches import Texts
from tastegrid.llm.components import connected_components, get_component_members
from tastegrid.llm.corpus import broadcast_if_small
from tastegrid.llm.linking import GroupLinker
from tastegrid.llm.probminhash import LSHBanding, Shingles
from tastegrid.llm.rare_shingles import split_groups
from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import (
    Scratch,
    materialize,
    materialize_with_count,
    scratch_scope,
)

# Reject a pair if its sketch similarity estimate is this many standard errors below the threshold.
SCREEN_MARGIN = 4.5
# Each unmatched block costs about two copies of its group. Above this, prefix filtering is cheaper.
MAX_UNMATCHED_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose texts are identical or have a similarity of at least ``threshold``.

    Similarity is the probability Jaccard of the count-weighted shingles of the full texts. A
    duplicate class is a connected component of the links. Texts without words match only exact
    duplicates, and null is treated as empty. Rows with the same id form one document, which can be
    linked through any of its texts. Rows with a null id are ignored, and empty input returns no
    rows. The block limits bound per-task memory and do not affect the result.
    """

    threshold: float = 0.8
    banding: LSHBanding = LSHBanding()
    block_docs: int = 1024
    block_bytes: int = 2 << 20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id``, with the smallest id in its class as ``class_id``."""
        return self._classified(docs).select("doc_id", "class_id")

    def duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``classes`` with ``is_duplicate`` set for all but the smallest id in each class.

        Each duplicate also has a ``partner_id``, the id of a document it was verified to match.
        """
        is_duplicate = F.col("doc_id") != F.col("class_id")
        return self._classified(docs).select(
            "doc_id",
            "class_id",
            is_duplicate.alias("is_duplicate"),
            F.when(is_duplicate, F.col("partner_id")).alias("partner_id"),
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the smallest id in each class.

        If that id has several rows, keep the one whose text sorts first. Null-id rows are retained.
        """
        classified = self._classified(docs)
        is_canonical = F.col("doc_id") == F.col("class_id")
        is_repeated = F.col("n_rows") > 1
        excluded = materialize_with_count(
            classified.filter(~is_canonical | is_repeated).select("doc_id")
        )
        unique_docs = docs.join(
            broadcast_if_small(*excluded), "doc_id", "left_anti"
        ).to(docs.schema)
        repeated, n_repeated = materialize_with_count(
            classified.filter(is_canonical & is_repeated)
        )
        if not n_repeated:
            return unique_docs
        candidates = docs.select("doc_id", F.struct("*").alias("row"))
        candidates = candidates.join(
            broadcast_if_small(repeated, n_repeated), "doc_id", "left_semi"
        )
        window = Window.partitionBy("doc_id").orderBy("row.text", F.to_json("row"))
        first_rows = candidates.withColumn("place", F.row_number().over(window)).filter(
            "place = 1"
        )
        return unique_docs.union(first_rows.select("row.*"))

    def _classified(self, docs: DataFrame) -> DataFrame:
        """Materialize ``doc_id, class_id, partner_id, n_rows`` and free all intermediate tables."""
        output_scratch = Scratch(docs.sparkSession)
        texts = docs.selectExpr("bigint(doc_id) AS node", "text").dropna(subset="node")
        with scratch_scope():
            fingerprints = self.banding.fingerprint("text").alias("print")
            fingerprints = texts.select(
                "node", F.octet_length("text").alias("n_bytes"), fingerprints
            )
            fingerprints = materialize(
                fingerprints.select("node", "n_bytes", "print.*")
            )

            by_digest = fingerprints.groupBy("digest")
            digest_counts = by_digest.agg(
                F.min("node").alias("root"), F.count("*").alias("n")
            )
            with_roots = lookup(
                fingerprints,
                materialize(digest_counts.filter("n > 1").drop("n")),
                "digest",
            )
            is_exact_duplicate = F.coalesce(
                F.col("node") != F.col("root"), F.lit(False)
            )
            originals = with_roots.filter(
                ~is_exact_duplicate & F.col("sketch").isNotNull()
            )
            originals = materialize(
                originals.select("node", "n_bytes", "sketch").distinct()
            )

            near_duplicate_links = self._verified(
                self._neighbourhoods(originals), originals, texts
            )
            links = (
                with_roots.filter(is_exact_duplicate)
                .select("node", "root")
                .union(near_duplicate_links)
            )
            symmetric_links = links.union(links.select("root", "node")).toDF(
                "node", "partner"
            )
            rows = fingerprints.select("node", F.lit(1).alias("n")).unionByName(
                symmetric_links, True
            )
            rows = rows.unionByName(connected_components(links), True)
            classified = rows.groupBy(F.col("node").alias("doc_id")).agg(
                F.min(F.least("node", "root")).alias("class_id"),
                F.min("partner").alias("partner_id"),
                F.sum("n").alias("n_rows"),
            )
            return output_scratch.write("classes", classified)

    def _neighbourhoods(self, originals: DataFrame) -> DataFrame:
        n_registers = self.banding.n_registers
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / n_registers)
        members = originals.select(
            F.explode(self.banding.buckets("sketch")).alias("group"),
            "node",
            F.lit(1 / self.block_docs).alias("load"),
            F.lit(True).alias("is_anchor"),
        )
        make_matcher = partial(
            SketchMatcher, n_registers * (self.threshold - SCREEN_MARGIN * std_error)
        )
        sketches = originals.selectExpr("node", "sketch AS payload")
        linker = GroupLinker(members, sketches, make_matcher, MAX_UNMATCHED_BLOCKS)
        if linker.crowded is not None:
            # Screening is only an optimization. If it is too costly, pass on the whole bucket.
            roots = materialize(
                linker.crowded.groupBy("group").agg(F.min("node").alias("root"))
            )
            linker.add(
                lookup(linker.crowded, roots, "group").select("node", "root").distinct()
            )
        return linker.classes()

    def _verified(
        self, candidates: DataFrame, originals: DataFrame, texts: DataFrame
    ) -> DataFrame:
        load = F.greatest(
            F.col("n_bytes") / self.block_bytes, F.lit(1 / self.block_docs)
        )
        loads = originals.select("node", F.least(load, F.lit(0.5)).alias("load"))
        members, n_members = materialize_with_count(
            get_component_members(candidates).join(loads, "node")
        )
        nodes = broadcast_if_small(members.select("node"), n_members)
        candidate_texts = texts.join(nodes, "node", "left_semi")
        payloads = materialize(
            candidate_texts.withColumnRenamed("text", "payload").distinct()
        )
        make_matcher = partial(
            ShingleMatcher, self.threshold, self.banding.shingle_words
        )
        members = members.withColumn("is_anchor", F.lit(True))
        linker = GroupLinker(members, payloads, make_matcher, MAX_UNMATCHED_BLOCKS)
        if linker.crowded is None:
            return linker.links
        members = split_groups(
            linker.crowded, payloads, self.threshold, self.banding.shingle_words
        )
        return linker.links.union(GroupLinker(members, payloads, make_matcher).links)


class SketchMatcher:
    """Matches pairs whose sketches have at least a minimum number of equal registers."""

    def __init__(self, min_matches: float, sketches: pa.Array):
        self.least_agreeing = min_matches
        self.registers = Texts.of(sketches).data.reshape(len(sketches), -1)

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        n_matches = (self.registers[candidates] == self.registers[row]).sum(
            axis=1, dtype=np.int16
        )
        return candidates[n_matches >= self.least_agreeing]

    def confirm(self, row: int, candidate: int) -> bool:
        return True


class ShingleMatcher:
    """Matches pairs of texts whose exact similarity meets a threshold."""

    def __init__(self, threshold: float, shingle_words: int, texts: pa.Array):
        self.threshold = threshold - 1e-9
        self.shingles = Shingles.of(texts, shingle_words)
        self.possible = self.shingles.similarity_bounds() >= self.threshold

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[self.possible[row, candidates]]

    def confirm(self, row: int, candidate: int) -> bool:
        return self.shingles.similarity(row, candidate) >= self.threshold
