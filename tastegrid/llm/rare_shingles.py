"""Split large candidate groups by their rarest shingles without losing any matching pair.

Pages generated from one template share most of their shingles, so sketches cannot separate them.
This is a weighted version of the prefix filter of Chaudhuri et al. (2006). With shingles ordered
from rare to common, a text's suffix weight (the ``rest`` column) at a shingle is its total weight
from that shingle onwards. The overlap of two texts is bounded by their suffix weights a and b at
their first shared shingle, so their similarity is at most ``1 / (1/a + 1/b - 1)``. A page with
enough unique content therefore has no candidates on the template's shingles and is filtered out.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.batches import sliced_udf, build_struct_array
from tastegrid.llm.components import connected_components, get_component_members
from tastegrid.llm.probminhash import Shingles
from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

# Prevents rounding errors in summed weights from rejecting a pair exactly at the threshold.
TOLERANCE = 1e-7


def split_groups(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Split groups into subgroups, keeping every pair that meets the threshold together.

    ``members`` has ``group, node, load``, and ``texts`` has ``node`` and its texts as ``payload``.
    The result adds an ``is_anchor`` flag; every matching pair includes at least one anchor. Only
    the hashes of shingles of ``shingle_words`` words are shuffled, a fixed number of times each.
    """
    output_scratch = Scratch(members.sparkSession)
    min_similarity = threshold - TOLERANCE
    with scratch_scope():
        suffix_weights = _compute_suffix_weights(
            members.join(texts, "node"), shingle_words
        )
        prefixes = materialize(suffix_weights.filter(F.col("rest") >= min_similarity))
        max_weights = prefixes.groupBy("shingle").agg(
            F.max(F.struct("rest", "node")).alias("fullest")
        )
        candidates = lookup(prefixes, materialize(max_weights), "shingle")
        can_match = (
            1 / F.col("rest") + 1 / F.col("fullest.rest") - 1 <= 1 / min_similarity
        )
        links = candidates.filter(can_match).selectExpr("node", "fullest.node AS root")
        groups = get_component_members(
            connected_components(links.filter("node != root").distinct())
        )

        # If two suffix weights meet the threshold, so does the larger one paired with itself.
        is_anchor = F.max("rest") >= 2 * min_similarity / (1 + min_similarity)
        anchors = prefixes.groupBy("node").agg(is_anchor.alias("is_anchor"))
        subgroup_members = groups.join(members.drop("group"), "node").join(
            anchors, "node"
        )
        return output_scratch.write("members", subgroup_members)


def _compute_suffix_weights(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``node, shingle, rest`` for shingles that occur in multiple texts of a group."""

    def extract_shingles(strings: pa.Array) -> pa.Array:
        hashes, weights, offsets = Shingles.of(strings, shingle_words)
        shingles = build_struct_array(hash=hashes.view(np.int64), weight=weights)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), shingles)

    # A node may have several texts, so assign each text a unique id.
    shingle_arrays = sliced_udf(
        extract_shingles, "ARRAY<STRUCT<hash: BIGINT, weight: DOUBLE>>"
    )("payload")
    text_id = F.monotonically_increasing_id().alias("text_no")
    shingled_texts = materialize(
        texts.select("group", "node", text_id, shingle_arrays.alias("shingles"))
    )
    shingles = shingled_texts.select(
        "group", "node", "text_no", F.inline("shingles")
    ).select("node", "text_no", F.xxhash64("group", "hash").alias("shingle"), "weight")
    doc_freq = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("text_no").orderBy(F.desc("count"), "shingle")
    suffix_weight = F.sum("weight").over(frequency_window).alias("rest")
    return lookup(shingles, doc_freq, "shingle", "inner").select(
        "node", "shingle", suffix_weight
    )
