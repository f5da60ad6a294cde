"""Test segment scoring against brute force, and toxicity on held-out texts with made-up insults."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import cue_table
from tastegrid.llm.scoring_segments import find_maximal_segments, neg_log_p_value
from tastegrid.llm.toxicity import ToxicityModel
from tastegrid.session import create_local_dataframe
from tastegrid.sources.folders import Folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import NO_BROADCAST, row_multiset, session_settings

INSULTS = [
    "blorx",
    "snarg",
    *(f"grumq{suffix}" for suffix in random_text(0, 200).split()),
]


def insulting(seed):
    rng = random.Random(seed)
    words = random_text(seed, 150).split()
    for insult in (rng.choice(INSULTS[:2]), *rng.sample(INSULTS, 2)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id BIGINT, toxic INT")


def max_scoring_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    prefix_sums = list(accumulate(scores, initial=0))
    pairs = combinations(range(len(prefix_sums)), 2)
    score, _, start, stop = max(
        ((prefix_sums[b] - prefix_sums[a], a - b, a, b) for a, b in pairs),
        default=[0] * 4,
    )
    if score <= 0:
        return []
    left = max_scoring_segments(scores[:start], offset)
    right = max_scoring_segments(scores[stop:], offset + stop)
    return [*left, (offset + start, offset + stop, score), *right]


def forms(word):
    return {word, *(f"{word[:size]}*" for size in range(4, 8) if len(word) >= size)}


def reference_cues(toxic_texts, clean_texts):
    toxic_counts, clean_counts = (
        Counter(
            form for text in texts for form in set().union(*map(forms, words_of(text)))
        )
        for texts in (toxic_texts, clean_texts)
    )
    toxic_share = toxic_counts.total() / (toxic_counts + clean_counts).total()
    min_gain = max(math.log(len(toxic_counts + clean_counts) / 20), 6)
    for form in toxic_counts:
        class_stats = [
            (toxic_counts[form], toxic_share),
            (clean_counts[form], 1 - toxic_share),
        ]
        gain = sum(
            n * math.log(n / (toxic_counts[form] + clean_counts[form]) / share)
            for n, share in class_stats
            if n
        )
        log_odds = math.log(
            (toxic_counts[form] / toxic_share + 1)
            / (clean_counts[form] / (1 - toxic_share) + 1)
        )
        if gain >= min_gain and log_odds >= 1.5:
            yield form, log_odds


def reference_scores(toxic_texts, clean_texts, texts):
    """Score texts with a brute-force, pure-Python model. Assumes distinct training examples."""
    cues = dict(reference_cues(toxic_texts, clean_texts))

    def score_words(*docs):
        words = (word for text in docs for word in words_of(text))
        return [max(cues.get(form, 0) for form in forms(word)) for word in words]

    toxic_scores = score_words(*toxic_texts)
    clean_scores = score_words(*clean_texts)
    non_cue_rates = [
        (scores.count(0) + 1) / (len(scores) + 1)
        for scores in (toxic_scores, clean_scores)
    ]
    background = math.log(non_cue_rates[0] / non_cue_rates[1])
    toxic_mean, clean_mean = (
        sum(score or background for score in scores) / len(scores)
        for scores in (toxic_scores, clean_scores)
    )
    shape = 1 / (1 + toxic_mean * len(toxic_scores) / len(toxic_texts))
    for scores in map(score_words, texts):
        length_correction = math.log(max(clean_mean**2 / toxic_mean * len(scores), 1))
        segments = max_scoring_segments([score or background for score in scores])
        p_value = math.exp(
            -neg_log_p_value([score - length_correction for *_, score in segments])
        )
        odds = (
            (len(toxic_texts) + 1)
            / (len(clean_texts) + 1)
            * shape
            * p_value ** (shape - 1)
        )
        yield odds / (1 + odds)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        insulting(seed) if seed % 5 == 0 else random_text(seed, 150)
        for seed in range(1, 401)
    ]
    toxic_flags = [int(seed % 5 == 0) for seed in range(1, 401)]
    texts += [replace_random_words(insulting(5), seed, 1) for seed in range(200)]
    toxic_flags += [1] * 200
    label_rows = [
        *enumerate(toxic_flags),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9_999, 1),
        (700, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (700, None), (None, "blorx")])
    )
    return ToxicityModel.fit(docs, labels(spark, label_rows))


@given(st.lists(st.integers(-4, 4), max_size=40))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    actual = [
        (segment.first, segment.stop, segment.score)
        for segment in find_maximal_segments(positive_steps)
    ]
    assert actual == max_scoring_segments(scores)


def test_neg_log_p_value_follows_gumbel_tail_and_grows_with_passage_count():
    assert neg_log_p_value([]) == 0
    assert neg_log_p_value([2.0]) == pytest.approx(
        -math.log(1 - math.exp(-math.exp(-2)))
    )
    assert neg_log_p_value([5.0, 5.0]) == pytest.approx(
        -math.log(math.exp(-10) * 10 / 2)
    )
    assert neg_log_p_value([-50.0]) == pytest.approx(0) and neg_log_p_value(
        [5.0, -1.0]
    ) == neg_log_p_value([5.0])


def test_classifies_held_out_texts(spark, model):
    texts = [
        insulting(seed) if seed % 2 else random_text(seed, 150)
        for seed in range(1000, 1200)
    ]
    for doc_id, score, _ in model.score(documents(spark, texts)).collect():
        assert score > 0.9 if doc_id % 2 else score < 0.1


def test_scores_match_reference_with_joined_or_broadcast_cues(spark, monkeypatch):
    toxic_texts = list(map(insulting, range(60)))
    clean_texts = [random_text(seed, 150) for seed in range(60, 300)]
    labels_df = labels(spark, [(i, int(i < 60)) for i in range(300)])
    texts = [
        *EDGE_CASE_TEXTS,
        "blorx",
        "blorx",
        f"{random_text(7, 99)} snarg",
        *map(insulting, (400, 401)),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    with monkeypatch.context() as patch:
        patch.setattr(cue_table, "MAX_BROADCAST_BYTES", 0)
        model = ToxicityModel.fit(
            documents(spark, toxic_texts + clean_texts), labels_df
        )
        with session_settings(spark, NO_BROADCAST):
            join_scores = sorted(model.score(docs).collect())
            retained_rows = row_multiset(model.drop_toxic(docs))
    assert dict(model.cues.table.collect()) == pytest.approx(
        dict(reference_cues(toxic_texts, clean_texts))
    )
    assert [row.score for row in join_scores] == pytest.approx(
        list(reference_scores(toxic_texts, clean_texts, texts))
    )
    assert join_scores == sorted(model.score(docs).collect())
    assert retained_rows == row_multiset(model.drop_toxic(docs)) and len(
        EDGE_CASE_TEXTS
    ) <= retained_rows.total() < len(texts)


def test_high_prior_alone_does_not_drop_texts(spark, model):
    docs = documents(
        spark, [*(random_text(seed, 30) for seed in range(9)), *EDGE_CASE_TEXTS]
    )
    no_cue_model = ToxicityModel.fit(docs, labels(spark, [(0, 1), (1, 1), (2, 1)]))
    high_prior_model = ToxicityModel(
        model.cues, model.calibration._replace(prior_log_odds=9)
    )
    for classifier in (no_cue_model, high_prior_model):
        assert min(row.score for row in classifier.score(docs).collect()) > 0.7
        assert row_multiset(classifier.drop_toxic(docs)) == row_multiset(docs)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    folder = Folder(spark, str(tmp_path))
    docs = documents(spark, [insulting(1), random_text(1, 99)])
    model.save(folder)
    assert (
        ToxicityModel.load(folder).score(docs).collect() == model.score(docs).collect()
    )


def test_benign_words_in_near_duplicates_do_not_become_cues(model):
    assert {row.cue[:4] for row in model.cues.table.collect()} == {
        "blor",
        "snar",
        "grum",
    }


def test_near_duplicates_are_removed_only_within_same_label(spark):
    distinct = [
        f"{random_text(0, 100)} {random_text(seed, 40)}" for seed in range(1, 41)
    ]
    duplicates = [distinct[0], replace_random_words(distinct[1], 0, 1)]
    # ID 40 has both a duplicate and a unique text; ID 42 is a duplicate with the opposite label.
    docs = documents(
        spark, [*distinct, *duplicates, distinct[2], (40, random_text(99, 140))]
    )
    model = ToxicityModel.fit(
        docs, labels(spark, [(i, int(i < 42)) for i in range(43)])
    )
    assert math.exp(model.calibration.prior_log_odds) == pytest.approx(
        (41 + 1) / (1 + 1)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = ["Blorx, you snarg grumqnew", "snarg é snarg é blorx"]
    text = " ".join(
        [random_text(1, 100_000), passages[0], random_text(2, 200_000), passages[1]]
    )
    (row,) = model.score(documents(spark, [text])).collect()
    assert [
        text.encode()[span.start : span.end].decode() for span in row.passages
    ] == passages
    assert row.score > 0.9


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    clean_docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "fine"), (1, ""), (1, "")])
    )
    toxic_docs = with_conflicting_columns(
        documents(spark, [(None, insulting(1)), (1, insulting(2))])
    )
    assert all(
        0 < row.score < 0.1 and not row.passages
        for row in model.score(clean_docs).collect()
    )
    assert row_multiset(model.drop_toxic(clean_docs.union(toxic_docs))) == row_multiset(
        clean_docs
    )
    assert model.score(clean_docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 1), (1, 0)], 0.5)]
)
def test_scores_equal_base_rate_without_cues(spark, marks, score):
    docs = documents(spark, ["some words", "other words"])
    scores = ToxicityModel.fit(docs, labels(spark, marks)).score(docs)
    assert [row.score for row in scores.collect()] == pytest.approx([score, score])
