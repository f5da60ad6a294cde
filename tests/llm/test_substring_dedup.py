"""Test content-defined chunking, and check substring deduplication against a reference loop."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm.batches import Texts
from tastegrid.llm.chunking import GEAR, Chunker, gear_hashes
from tastegrid.llm.substring_dedup import SubstringDedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, row_multiset, session_settings


def split_into_chunks(*texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    return [
        batch.data[a:b].tobytes().decode() for a, b in pairwise(Chunker().cuts(batch))
    ]


def reference_deduplicate(texts):
    seen = set()
    for text in texts:
        chunks = split_into_chunks(re.sub("[\t\r\n]", " ", text))
        bounds = pairwise(accumulate(map(len, chunks), initial=0))
        flagged = [
            (chunk in seen, text[start:end])
            for chunk, (start, end) in zip(chunks, bounds)
        ]
        seen.update(chunks)
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged, lambda pair: pair[0])
        ]
        yield "".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < 128
        )


def shared_bytes(texts, n_words):
    """Return each text's byte offsets covered by ``n_words``-grams that occur in another text."""
    ngram_index = defaultdict(list)
    shared = [set() for _ in texts]
    for doc_id, text in enumerate(texts):
        matches = list(re.finditer(rb"\S+", (text or "").encode()))
        words = [match[0] for match in matches]
        for i, (first_word, last_word) in enumerate(
            zip(matches, matches[n_words - 1 :])
        ):
            ngram = tuple(words[i : i + n_words])
            ngram_index[ngram].append((doc_id, first_word.start(), last_word.end()))
    for occurrences in ngram_index.values():
        for doc_id, start, end in (
            occurrences if occurrences[0][0] != occurrences[-1][0] else ()
        ):
            shared[doc_id].update(range(start, end))
    return shared


def assert_close_to_brute_force(spans_per_doc, texts):
    """Assert high byte-level recall on shared 51-grams and precision on shared 10-grams."""
    actual = [
        {i for start, end in spans for i in range(start, end)}
        for spans in spans_per_doc
    ]
    required = shared_bytes(texts, 51)
    allowed = shared_bytes(texts, 10)
    assert (
        np.mean(
            [bool(offsets) for offsets, expected in zip(actual, required) if expected]
        )
        >= 0.9
    )
    assert sum(map(len, map(set.intersection, actual, required))) >= 0.9 * sum(
        map(len, required)
    )
    assert sum(map(len, map(set.intersection, actual, allowed))) >= 0.98 * sum(
        map(len, actual)
    )


def test_injected_passage_detection_matches_brute_force_ngram_search(spark):
    rng = random.Random(0)
    texts = [random_text(seed, 150) for seed in range(300)]
    for seed in range(80):
        passage = random_text(1_000 + seed, rng.randint(51, 200))
        for doc_id in rng.sample(range(200), rng.randint(2, 4)):
            texts[doc_id] += f" {passage} {random_text(rng.random(), 9)}"
    rows = sorted(SubstringDedup().apply(documents(spark, texts)).collect())
    assert_close_to_brute_force([row.repeated for row in rows], texts)
    assert [bool(row.repeated) for row in rows] == list(
        map(bool, shared_bytes(texts, 51))
    )


@given(st.binary(max_size=100))
def test_gear_hashes_match_rolling_recurrence(data):
    value, expected = 0, []
    for byte in data:
        value = ((value << 1) + int(GEAR[byte])) % 2**16
        expected.append(value)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(
    st.lists(
        st.text(max_size=300) | st.integers(0, 99).map(lambda n: random_text(n, n)),
        max_size=5,
    )
)
def test_chunks_do_not_depend_on_neighbouring_texts(texts):
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert "".join(split_into_chunks(*texts)) == "".join(texts)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(0, 2_000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"x{text[:5_000]}yz{text[5_000:]}")
    assert len(before) > 250 and len(set(before) - set(after)) <= 5


def test_chunk_size_is_bounded_for_periodic_text():
    assert (
        max(
            len(chunk.encode())
            for chunk in split_into_chunks("日" * 9_000, "a" * 9_000)
        )
        <= 259
    )


@pytest.mark.parametrize("period", ["=", "日", "of ", "again ", "on and on, "])
def test_periodic_text_is_chunked_consistently_regardless_of_prefix(period):
    baseline = set(split_into_chunks(period * 400))
    for seed in range(20):
        chunks = split_into_chunks(f"{random_text(seed, 3 + seed % 4)} {period * 300}")
        assert (
            sum(len(chunk.encode()) for chunk in chunks if chunk not in baseline) < 128
        )
        assert len(chunks) < len(period.encode()) * 300 / 15 + 3


def test_deduplicates_repeated_word_run_shared_by_two_documents(spark):
    texts = [
        f"{random_text(seed, 20)} {'again ' * 51}{random_text(-seed, 20)}"
        for seed in (1, 2)
    ]
    first, second = sorted(SubstringDedup().apply(documents(spark, texts)).collect())
    assert first.repeated and first.text == texts[0]
    assert second.text.count("again") < 15


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_keeps_only_first_occurrence_of_duplicate_passages(spark, settings):
    passages = [random_text(1_000 + seed, 51) for seed in range(40)]
    texts = [
        f"{random_text(seed, seed)} {passages[seed % 40]} {random_text(-seed - 0.5, 30)}"
        for seed in range(120)
    ]
    clean = [
        f"{random_text(2_000 + seed, 99)} all rights reserved by those who wrote it"
        for seed in range(30)
    ]
    with session_settings(spark, settings):
        rows = sorted(SubstringDedup().apply(documents(spark, texts + clean)).collect())
    assert [row.text for row in rows] == list(reference_deduplicate(texts + clean))
    assert [row.text for row in rows[:40] + rows[120:]] == texts[:40] + clean
    assert all(row.repeated for row in rows[:120]) and not any(
        row.repeated for row in rows[120:]
    )
    assert all(len(texts[row.doc_id]) - len(row.text) > 120 for row in rows[40:120])


def test_removes_rewrapped_duplicates_and_keeps_within_document_repeats_by_default(
    spark,
):
    text = random_text(0, 60)
    repeated_lines = f"{random_text(1, 60)}\n" * 3
    result = SubstringDedup().apply(
        documents(spark, [text, text.replace("a ", "a\n"), repeated_lines])
    )
    assert [row.text for row in sorted(result.collect())] == [text, "", repeated_lines]


def test_handles_edge_case_rows(spark):
    line = random_text(1, 60)
    long_text = random_text(2, 200_000)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, line),
        (20, line),
        (20, f"é {line}"),
        (None, line),
        (21, long_text),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*unchanged, (22, long_text), (23, f"{random_text(3, 60)}\n" * 500)]
        )
    )
    result = SubstringDedup(within_documents=True).apply(docs).select("doc_id", "text")
    assert row_multiset(result.filter("doc_id IS DISTINCT FROM 23")) == Counter(
        [*unchanged, (22, "")]
    )
    remaining_text = result.filter("doc_id = 23").first().text
    assert remaining_text.startswith(random_text(3, 60)) and len(remaining_text) < 700
    assert SubstringDedup().apply(docs.limit(0)).count() == 0
