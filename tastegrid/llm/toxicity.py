"""Score documents for toxicity by their highest-scoring passages.

The log-odds of each word and stem are estimated from labelled examples with Dirichlet smoothing.
Significantly toxic terms are called cues; all other words share one small negative score. A linear
scan finds every maximal scoring segment of a text, so an insult is not diluted by long clean text
around it. Extreme-value statistics then estimate how unlikely those segments are in clean text of
that length. All significant cues are used. Scoring needs no shuffle if they can be broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    distinct_pairs,
    build_list_array,
    offsets_to_parent_indices,
    release_memory,
    slice_by_bytes,
    sorted_distinct,
    build_struct_array,
)
from tastegrid.llm.corpus import broadcast_if_small
from tastegrid.llm.cue_table import Cues, Lexicon, iter_word_forms
from tastegrid.llm.near_duplicates import NearDuplicateDetector
from tastegrid.llm.scoring_segments import find_maximal_segments, neg_log_p_value
from tastegrid.llm.spans import bind
from tastegrid.llm.words import Words
from tastegrid.session import create_local_dataframe
from tastegrid.sources.folders import Folder
from tastegrid.sources.scratch import Scratch, materialize, scratch_scope

# Effect size and significance thresholds for cues. A few false positives are acceptable: they are
# rare words with modest scores, and it takes several close together to form a passage.
MIN_LOG_ODDS = 1.5
MIN_GAIN = 6.0
MAX_CHANCE_CUES = 20
# Report a passage only if its E-value (expected count in equally long clean text) is at most this.
MAX_E_VALUE = 0.05
DEFAULT_THRESHOLD = 0.7

MODEL_FILE = "toxicity.json"
PASSAGE_TYPE = "STRUCT<start: INT, end: INT, log_odds: DOUBLE, expected: DOUBLE>"
PREDICTION_SCHEMA = f"score DOUBLE, passages ARRAY<{PASSAGE_TYPE}>, is_suspect BOOLEAN"


class Calibration(NamedTuple):
    """Parameters for converting cue scores to a probability.

    Scores are log-likelihood ratios, so n clean words contain about ``rate * n * exp(-s)`` segments
    scoring at least s. The resulting p-value is uniform in clean texts and assumed to be
    Beta(shape, 1) in toxic ones; Bayes' rule gives the posterior.
    """

    prior_log_odds: float
    background: float = -1.0
    rate: float = 1.0
    shape: float = 1.0

    def weight(self, neg_log_p: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of each text, given its negative log p-value."""
        return math.log(self.shape) + (1 - self.shape) * neg_log_p

    def probability(self, neg_log_p: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text is toxic."""
        return 1 / (1 + np.exp(-self.prior_log_odds - self.weight(neg_log_p)))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier consisting of cue log-odds and a score calibration."""

    cues: Cues
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 500_000,
        prior: float = 1.0,
    ) -> "ToxicityModel":
        """Fit on the texts whose ``toxic`` value in ``labels`` is 0 or 1; others are ignored.

        At most ``max_examples`` ids are sampled by hash, and near-duplicates count once. An id with
        conflicting labels is treated as toxic. ``prior`` is the Dirichlet pseudo-count per word. If
        either class has no examples, as with empty input, the model has no cues and every text
        scores the smoothed fraction of toxic examples.
        """
        folder = Scratch(docs.sparkSession)
        with scratch_scope():
            examples = _sample_training_examples(docs, labels, max_examples)
            cues = Cues.write(_fit_cues(examples, prior), folder)
            return cls(cues, _fit_calibration(examples, cues))

    @classmethod
    def load(cls, folder: Folder) -> "ToxicityModel":
        """Load a saved model from a folder."""
        metadata = folder.read_json(MODEL_FILE)
        return cls(
            Cues(folder.read("cues"), metadata["n_bytes"]),
            Calibration(**metadata["calibration"]),
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a folder."""
        metadata = {
            "calibration": self.calibration._asdict(),
            "n_bytes": self.cues.n_bytes,
        }
        folder.write("cues", self.cues.table)
        folder.write_json(MODEL_FILE, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``passages`` per row, including duplicates.

        The score depends only on the text, which may be any length; null and empty texts get the
        lowest score. Each significant passage has its span, its ``log_odds`` and the number of
        equally strong passages ``expected`` by chance. Empty input returns no rows.
        """
        df, prediction = self._judged(docs.select("doc_id", "text"))
        scored = df.select("doc_id", prediction.alias("verdict"))
        return scored.select("doc_id", "verdict.score", "verdict.passages")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Drop rows scoring above the prior and at least ``threshold``; keep the rest unchanged.

        A high class prior alone never drops a row, so null and empty texts are always kept and a
        model without cues drops nothing.
        """
        df, prediction = self._judged(docs)
        is_toxic = bind(
            prediction, lambda pred: pred["is_suspect"] & (pred["score"] >= threshold)
        )
        return df.filter(~is_toxic).drop(*df.columns[len(docs.columns) :])

    def _judged(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        return self.cues.apply(
            docs, partial(_score_texts, calibration=self.calibration), PREDICTION_SCHEMA
        )


def _score_texts(
    texts: pa.Array, lexicon: Lexicon, calibration: Calibration
) -> pa.StructArray:
    words = Words.of(texts)
    scores = lexicon.scores(words)
    neg_log_p, passages = np.zeros(len(texts)), []
    for row in sorted_distinct(words.rows_of(np.flatnonzero(scores))):
        start, stop = words.offsets[row : row + 2]
        row_scores = scores[start:stop]
        cue_indices = np.flatnonzero(row_scores)
        cum_scores = np.cumsum(
            np.where(row_scores > 0, row_scores, calibration.background)
        )[cue_indices]
        cue_steps = (
            start + cue_indices,
            cum_scores - row_scores[cue_indices],
            cum_scores,
        )
        segments = find_maximal_segments(
            zip(*(values.tolist() for values in cue_steps))
        )
        log_search_space = math.log(max(calibration.rate * len(row_scores), 1))
        neg_log_p[row] = neg_log_p_value(
            [segment.score - log_search_space for segment in segments]
        )
        for segment in segments:
            if (expected := math.exp(log_search_space - segment.score)) <= MAX_E_VALUE:
                passages.append((segment.first, segment.stop, segment.score, expected))

    starts, stops, log_odds, expected = np.array(passages).reshape(-1, 4).T
    starts = starts.astype(np.int64)
    stops = stops.astype(np.int64)
    passage_structs = build_struct_array(
        **words.byte_spans(starts, stops), log_odds=log_odds, expected=expected
    )
    return build_struct_array(
        score=calibration.probability(neg_log_p),
        passages=build_list_array(words.rows_of(starts), passage_structs, len(texts)),
        is_suspect=calibration.weight(neg_log_p) > 0,
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, keeping one per label from each ``NearDuplicateDetector`` cluster.

    Without deduplication, every word of a frequently duplicated toxic text would look toxic.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labelled = labelled.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    sampled = materialize(
        labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, max_examples), "doc_id"
    )
    # Add a surrogate key so that different texts sharing a doc_id are not treated as duplicates.
    examples = materialize(
        examples.distinct().withColumn("key", F.xxhash64("doc_id", "text"))
    )

    clusters = NearDuplicateDetector().classes(
        examples.selectExpr("key AS doc_id", "text")
    )
    members = examples.drop("text").join(
        clusters.withColumnRenamed("doc_id", "key"), "key"
    )
    first_key = F.min(F.struct("doc_id", "key"))["key"].alias("key")
    representatives = members.groupBy("class_id", "toxic").agg(first_key)
    representatives = broadcast_if_small(
        materialize(representatives.select("key")), max_examples
    )
    return examples.join(representatives, "key", "left_semi").select("text", "toxic")


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of each word and stem in toxic and clean texts."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 2 << 20):
            words = Words.of(batch["text"][row_slice])
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)
            word_rows, word_ids = distinct_pairs(
                offsets_to_parent_indices(words.offsets), words.ids
            )
            for forms in iter_word_forms(words):
                forms = forms.dictionary_encode(null_encoding="encode")
                form_rows, form_ids = distinct_pairs(
                    word_rows, forms.indices.to_numpy()[word_ids]
                )
                bins = 2 * form_ids + is_toxic[form_rows]
                counts = np.bincount(bins, minlength=2 * len(forms.dictionary))
                columns = {
                    "cue": forms.dictionary,
                    "clean": counts[::2],
                    "toxic": counts[1::2],
                }
                yield pa.record_batch(columns).drop_null()
    release_memory()


def _fit_cues(examples: DataFrame, prior: float) -> DataFrame:
    clean, toxic = F.col("clean"), F.col("toxic")
    counts = examples.mapInArrow(_count_forms, "cue STRING, clean BIGINT, toxic BIGINT")
    counts = counts.groupBy("cue").agg(
        F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic")
    )
    counts, totals = Scratch(examples.sparkSession).write_with_totals(
        "counts", counts, {"clean": F.sum(clean), "toxic": F.sum(toxic)}
    )
    if not (totals["clean"] and totals["toxic"]):
        return create_local_dataframe(
            examples.sparkSession, [], "cue STRING, log_odds DOUBLE"
        )

    # Split the prior in proportion to class size, so a term with no evidence has log-odds of 0.
    toxic_share = totals["toxic"] / (totals["clean"] + totals["toxic"])
    log_odds = F.log(toxic / toxic_share + prior) - F.log(
        clean / (1 - toxic_share) + prior
    )
    gain = sum(
        F.when(count > 0, count * F.log(count / (clean + toxic) / expected)).otherwise(
            0
        )
        for count, expected in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    # Fewer than one in n words reach a log-likelihood gain of log(n) by chance.
    min_gain = max(math.log(totals["n_rows"] / MAX_CHANCE_CUES), MIN_GAIN)
    significant = counts.filter((gain >= min_gain) & (log_odds >= MIN_LOG_ODDS))
    return significant.select("cue", log_odds.alias("log_odds"))


def _compute_cue_stats(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    words = Words.of(texts)
    scores = lexicon.scores(words)
    scores_by_row = [scores[start:stop] for start, stop in pairwise(words.offsets)]
    return build_struct_array(
        words=np.diff(words.offsets),
        cues=np.array([np.count_nonzero(row_scores) for row_scores in scores_by_row]),
        log_odds=np.array([row_scores.sum() for row_scores in scores_by_row]),
    )


def _fit_calibration(examples: DataFrame, cues: Cues) -> Calibration:
    df, cue_stats = cues.apply(
        examples, _compute_cue_stats, "words BIGINT, cues BIGINT, log_odds DOUBLE"
    )
    by_label = df.select("toxic", cue_stats.alias("tally")).groupBy("toxic")
    sums = [
        F.sum(f"tally.{name}").alias(name) for name in ("words", "cues", "log_odds")
    ]
    totals = {
        row.toxic: row
        for row in by_label.agg(F.count("*").alias("texts"), *sums).collect()
    }
    toxic, clean = totals.get(True), totals.get(False)
    prior_log_odds = math.log(
        (toxic.texts + 1 if toxic else 1) / (clean.texts + 1 if clean else 1)
    )
    if not cues.n_bytes:
        return Calibration(prior_log_odds)

    non_cue_rates = [
        (stats.words - stats.cues + 1) / (stats.words + 1) for stats in (toxic, clean)
    ]
    background = min(math.log(non_cue_rates[0] / non_cue_rates[1]), -1e-6)
    toxic_drift, clean_drift = (
        (stats.log_odds + background * (stats.words - stats.cues)) / stats.words
        for stats in (toxic, clean)
    )
    toxic_drift = max(toxic_drift, 1e-6)
    # Cramer-Lundberg rate of high excursions for a random walk with negative drift and upward jumps.
    rate = clean_drift**2 / toxic_drift
    return Calibration(
        prior_log_odds,
        background,
        rate,
        1 / (1 + toxic_drift * toxic.words / toxic.texts),
    )
