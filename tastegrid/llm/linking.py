"""Link members of candidate groups into connected components without enumerating all pairs.

The result is equivalent to an all-pairs comparison within each group. A task processes a tile (one
or two blocks of a group), skips pairs that are already connected, and emits only spanning edges.

1. Compare members within each block. A sample of members is replicated to a second block, which
   connects the blocks of a large duplicate cluster at linear cost.
2. In multi-block groups, compare the unmatched members against all other blocks. These are the
   members outside the largest component or, if that is a smaller set, the anchors (every matching
   pair contains an anchor).

Step 2 is quadratic when there are many unmatched blocks, so callers can choose to have such groups
returned for separate handling.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import release_memory, rebatch_by_group
from tastegrid.llm.components import EDGE_SCHEMA, connected_components_from_materialized
from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import Scratch, materialize, materialize_with_count

VISITOR_SAMPLING_MODULUS = 8


class PairMatcher(Protocol):
    """A symmetric match predicate over pairs of rows in one tile."""

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Prefilter ``candidates`` to those that might match ``row``."""

    def confirm(self, row: int, candidate: int) -> bool:
        """Return whether a pair that passed the prefilter is a true match."""


class GroupLinker:
    """Finds enough edges to connect all matching pairs within each group.

    ``members`` has ``group``, ``node``, ``is_anchor`` and ``load``, the fraction of a block that
    the node occupies. ``payloads`` has ``node`` and the ``payload`` passed to ``make_test``.

    ``links`` holds the confirmed pairs. Groups with more than ``max_unmatched_blocks`` blocks of
    unmatched members skip step 2. ``crowded`` holds their ``group, node, load``, or is None if
    there are no such groups.
    """

    def __init__(
        self,
        members: DataFrame,
        payloads: DataFrame,
        make_test: Callable[[pa.Array], PairMatcher],
        max_unmatched_blocks: float = math.inf,
    ):
        self._payloads = payloads
        self._make_test = make_test
        self._n_links = 0
        self.links = self.crowded = self._classes = None
        sizes = members.groupBy("group").agg(
            F.count("*").alias("n"), F.ceil(F.sum("load")).alias("n_blocks")
        )
        sizes, totals = Scratch(members.sparkSession).write_with_totals(
            "sizes", sizes.filter("n > 1").drop("n"), {"most_blocks": F.max("n_blocks")}
        )
        members = materialize(lookup(members, sizes, "group", "inner"))
        self._test(_build_diagonal_tiles(members))
        if (totals["most_blocks"] or 0) > 1:
            self._settle_strays(members.filter("n_blocks > 1"), max_unmatched_blocks)

    def add(self, edges: DataFrame) -> None:
        """Append edges to ``links``, invalidating the cached components if any are added."""
        edges, n_new = materialize_with_count(edges.toDF("node", "root"))
        self.links = edges if self.links is None else self.links.union(edges)
        self._n_links += n_new
        if n_new:
            self._classes = None

    def classes(self) -> DataFrame:
        """Return the ``connected_components`` of the edges added so far."""
        if self._classes is None:
            self._classes = connected_components_from_materialized(
                self.links, self._n_links
            )
        return self._classes

    def _test(self, tiles: DataFrame) -> None:
        rows = tiles.join(self._payloads, "node").repartition("tile")
        rows = rows.sortWithinPartitions("tile", F.desc("probes"), "node")
        self.add(rows.mapInArrow(partial(_link_tiles, self._make_test), EDGE_SCHEMA))

    def _settle_strays(self, members: DataFrame, max_unmatched_blocks: float) -> None:
        label = F.coalesce("root", "node").alias("label")
        members = lookup(members, self.classes(), "node")
        members = materialize(
            members.select("group", "node", "load", "is_anchor", label)
        )
        is_oversized = F.col("n_stray") > max_unmatched_blocks
        groups, totals = Scratch(members.sparkSession).write_with_totals(
            "groups",
            _find_groups_with_unmatched(members),
            {"n_crowded": F.count_if(is_oversized)},
        )
        if totals["n_crowded"]:
            oversized = lookup(members, groups.filter(is_oversized), "group", "inner")
            self.crowded = materialize(oversized.select("group", "node", "load"))
        if totals["n_crowded"] < totals["n_rows"]:
            self._test(_build_unmatched_tiles(members, groups.filter(~is_oversized)))


def _hash_bucket(salt: int, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node", F.lit(salt)), n_buckets)


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    primary = _hash_bucket(0, F.col("n_blocks"))
    replica = F.when(
        _hash_bucket(1, F.lit(VISITOR_SAMPLING_MODULUS)) == 0,
        _hash_bucket(2, F.col("n_blocks")),
    ).otherwise(primary)
    assigned = members.withColumn(
        "block", F.explode(F.array_distinct(F.array(primary, replica)))
    )
    return assigned.select(
        F.xxhash64("group", "block").alias("tile"),
        "node",
        F.col("node").alias("label"),
        F.lit(True).alias("probes"),
    )


def _find_groups_with_unmatched(members: DataFrame) -> DataFrame:
    """Return groups with unmatched members, how to select those members, and the block counts."""
    loads = members.groupBy("group", "label").agg(
        F.sum("load").alias("load"),
        F.sum(F.expr("if(is_anchor, load, 0)")).alias("anchored"),
    )
    load_outside_largest = F.sum("load") - F.max("load")
    anchor_load = F.sum("anchored")
    unmatched_load = F.least(load_outside_largest, anchor_load)
    groups = loads.groupBy("group").agg(
        F.max_by("label", "load").alias("largest"),
        (anchor_load < load_outside_largest).alias("by_anchors"),
        F.ceil(F.sum("load") - unmatched_load).alias("n_main"),
        F.ceil(unmatched_load).alias("n_stray"),
    )
    return groups.filter("n_stray > 0")


def _build_unmatched_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each block of unmatched members with every block in its group."""
    n_main_blocks = F.col("n_main")
    n_unmatched_blocks = F.col("n_stray")
    is_unmatched = F.expr("if(by_anchors, is_anchor, label != largest)")
    block = F.when(is_unmatched, _hash_bucket(0, n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _hash_bucket(0, n_main_blocks)
    )
    n_tiles = F.when(is_unmatched, n_unmatched_blocks + n_main_blocks).otherwise(
        n_unmatched_blocks
    )
    assigned = lookup(members, groups, "group", "inner").withColumn("block", block)
    return assigned.withColumn(
        "met", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        F.xxhash64("group", F.least("block", "met"), F.greatest("block", "met")).alias(
            "tile"
        ),
        "node",
        "label",
        (F.col("block") <= F.col("met")).alias("probes"),
    )


def _link_tiles(
    make_test: Callable[[pa.Array], PairMatcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        labels, payloads = batch["label"].to_numpy().copy(), batch["payload"]
        is_probe = batch["probes"].to_numpy(zero_copy_only=False)
        pairs = [
            (start + row, start + other)
            for start, stop in pairwise(offsets.tolist())
            for row, other in _find_spanning_pairs(
                make_test(payloads.slice(start, stop - start)),
                labels[start:stop],
                np.count_nonzero(is_probe[start : stop - 1]),
            )
        ]
        endpoints = batch["node"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)]
        yield pa.record_batch({"node": endpoints[:, 0], "root": endpoints[:, 1]})
    release_memory()


def _find_spanning_pairs(
    matcher: PairMatcher, labels: np.ndarray, n_probes: int
) -> Iterator[tuple[int, int]]:
    for row in range(n_probes):
        unconnected = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        for candidate in (
            matcher.screen(row, unconnected).tolist() if len(unconnected) else ()
        ):
            if labels[candidate] != labels[row] and matcher.confirm(row, candidate):
                labels[labels == labels[candidate]] = labels[row]
                yield row, candidate
