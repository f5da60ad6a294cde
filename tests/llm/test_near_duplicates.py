"""Test ProbMinHash, connected components and near-duplicate classes against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import corpus
from tastegrid.llm.components import connected_components
from tastegrid.llm.linking import GroupLinker
from tastegrid.llm.near_duplicates import NearDuplicateDetector
from tastegrid.llm.probminhash import Shingles
from tastegrid.session import create_local_dataframe
from tests.llm.support import (
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import row_multiset

SHORT_TEXTS = st.lists(st.sampled_from("abc"), max_size=25).map(" ".join)


def shingle_counts(text, size=5):
    words = words_of(text)
    return Counter(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def probability_jaccard(x, y):
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in count_pairs.items())
        for (a, b), n in count_pairs.items()
        if a and b
    )


def connected_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def similar_pairs(texts):
    counts = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    return {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if texts[a] == texts[b]
        or not counts[a].keys().isdisjoint(counts[b].keys())
        and probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-12
    }


def assert_matches_brute_force(duplicates_df, texts):
    edges = similar_pairs(texts)
    rows = duplicates_df.collect()
    assert {row.doc_id: row.class_id for row in rows} == connected_component_roots(
        texts, edges
    )
    for doc_id, class_id, is_duplicate, partner_id in rows:
        assert is_duplicate == (doc_id != class_id) == (partner_id is not None)
        assert not is_duplicate or tuple(sorted((doc_id, partner_id))) in edges


@given(SHORT_TEXTS, SHORT_TEXTS)
def test_similarity_matches_reference_and_upper_bound_holds(first, second):
    shingles = Shingles.of(pa.array([first, None, second]), 2)
    expected = probability_jaccard(shingle_counts(first, 2), shingle_counts(second, 2))
    assert shingles.similarity(0, 2) == pytest.approx(expected)
    assert all(
        shingles.similarity_bounds(n_bins)[0, 2] >= expected for n_bins in (2, 64)
    )


@pytest.mark.parametrize(
    "other", ["a a a a a a a b c", "a b c d e f", "c", random_text(0, 900) + " a" * 600]
)
def test_register_match_rate_approximates_weighted_similarity(other):
    shingles = Shingles.of(pa.array(["a b b c c c", other]), 1)
    first, second = shingles.sketches(4096)
    assert np.mean(first == second) == pytest.approx(
        shingles.similarity(0, 1), abs=0.03
    )


def test_sketch_is_independent_of_other_rows_in_batch():
    texts = ["one", random_text(1, 7), random_text(2, 3000)]
    unbatched = [Shingles.of(pa.array([text]), 5).sketches(64)[0] for text in texts]
    np.testing.assert_array_equal(
        Shingles.of(pa.array(texts), 5).sketches(64), unbatched
    )


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_of_chains_stars_and_self_loops(spark, links_per_task):
    nodes = random.Random(3).sample(range(-500, 500), 130)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[50:110]),
    ]
    edges += [*zip(nodes[110:120], nodes[120:]), *edges[:5]]
    random.Random(4).shuffle(edges)
    result = connected_components(
        create_local_dataframe(spark, edges, "a BIGINT, b BIGINT"), links_per_task
    )
    expected = connected_component_roots(nodes, edges).items()
    assert sorted(result.collect()) == sorted(
        (node, root) for node, root in expected if node != root
    )


@pytest.mark.parametrize("block_docs", [8, 1024])
def test_classes_match_all_pairs_comparison(spark, block_docs):
    texts = [
        replace_random_words(random_text(0, 150), seed, seed % 7) for seed in range(60)
    ]
    texts += [random_text(1, 150)]
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], 100 + seed, 2))
    texts += [
        f"{random_text(2, 60)} {random_text(seed, seed)}" for seed in range(3, 40)
    ]
    texts += [
        f"{random_text(seed, 10)} {'same old line again and again ' * 30}"
        for seed in (50, 51)
    ]
    random.Random(5).shuffle(texts)
    counts = list(map(shingle_counts, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-12
    ]
    expected = connected_component_roots(range(len(texts)), edges)
    assert 20 < len(set(expected.values())) < 70
    result = NearDuplicateDetector(block_docs=block_docs).classes(
        documents(spark, texts)
    )
    assert dict(result.collect()) == expected


def test_finds_all_near_duplicates_among_templated_texts(spark):
    template = random_text(0, 124)
    texts = [
        f"{template} {random_text(seed, 16 + seed % 14)}" for seed in range(1, 120)
    ]
    # Add shorter documents that match some of the others, then near-duplicates of a few documents.
    texts += [f"{template} {random_text(seed, 13)}" for seed in (200, 201)]
    texts += [replace_random_words(texts[i], i, 1) for i in (10, 11, 12)]
    result = NearDuplicateDetector(block_docs=8).duplicates(documents(spark, texts))
    assert_matches_brute_force(result, dict(enumerate(texts)))
    assert 90 < result.filter("NOT is_duplicate").count() < 115


def test_shuffle_volume_scales_linearly_for_templated_texts(spark, monkeypatch):
    shuffled_rows = Counter()
    original_test = GroupLinker._test

    def count_and_test(self, tiles):
        shuffled_rows[dict(self._payloads.dtypes)["payload"], n_texts] += tiles.count()
        original_test(self, tiles)

    monkeypatch.setattr(GroupLinker, "_test", count_and_test)
    for n_texts in (500, 2_000):
        # Every pair of these texts has a similarity of 0.75.
        texts = [
            f"{random_text(0, 124)} x{seed} {random_text(seed, 19)}"
            for seed in range(1, n_texts + 1)
        ]
        result = NearDuplicateDetector(block_docs=16).duplicates(
            documents(spark, texts)
        )
        assert result.filter("is_duplicate").count() == 0
    assert (
        shuffled_rows["string", 2_000]
        <= 5 * shuffled_rows["string", 500]
        <= 5 * 2 * 500
    )
    assert shuffled_rows["binary", 2_000] <= 6 * shuffled_rows["binary", 500]


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_keeps_one_row_per_class_with_edge_case_rows(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", max_broadcast_ids)
    long_text = random_text(7, 300_000)
    retained = [
        (1, None),
        (3, "!!"),
        (4, "??"),
        (6, "Two words"),
        (8, long_text),
        (10, long_text[: len(long_text) // 2]),
    ]
    retained += [(11, "again"), (12, "first text"), (None, "no id"), (None, "no id")]
    duplicates = [
        (2, ""),
        (5, "!!"),
        (7, "two, WORDS"),
        (9, replace_random_words(long_text, 0, 99)),
        (11, "again"),
    ]
    duplicates += [(12, "second text"), (13, "second text")]
    docs = with_conflicting_columns(
        documents(spark, duplicates + retained).select("text", "doc_id")
    )
    result = NearDuplicateDetector().keep_one_per_class(docs)
    assert result.columns == docs.columns
    assert row_multiset(result.select("doc_id", "text", "class_id")) == Counter(
        (*row, "mine") for row in retained
    )


def test_empty_input_returns_no_classes(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).count() == 0
