"""Test the word, batch and span helpers against pure Python references."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegrid.llm.batches import slice_by_bytes, rebatch_by_group
from tastegrid.llm.spans import SPANS_TYPE, merge_spans, replace_spans, prefix_sums
from tastegrid.llm.words import Words
from tests.llm.support import words_of


@given(st.lists(st.none() | st.text()))
def test_word_tokenization_matches_reference(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert [decoded[a:b] for a, b in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )


def test_slices_are_bounded_without_splitting_oversized_rows():
    values = pa.array(["aa", None, "bb", "c" * 50, "dd", "ee", "ff"])
    assert [(part.start, part.stop) for part in slice_by_bytes(values, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [3, 4])
    ]
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatch_by_group(iter(batches), "key")
        for start, stop in pairwise(offsets)
    ]
    assert groups == [[1, 1, 1], [2], [3, 3, 3], [4]]


def test_prefix_sums_match_accumulate(spark):
    rows = [(random.Random(size).choices(range(9), k=size),) for size in range(1, 70)]
    df = spark.createDataFrame(rows, "sizes ARRAY<INT>")
    for sizes, totals in df.select("sizes", prefix_sums(F.col("sizes"))).collect():
        assert totals == list(accumulate(sizes))


def test_spans_are_merged_and_replaced_by_byte_offset(spark):
    rows = [
        ("é23456789ab", [(8, 9), (2, 6), (3, 4), (6, 7), (2, 6)]),
        ("abc", []),
        (None, []),
    ]
    df = spark.createDataFrame(rows, f"text STRING, spans {SPANS_TYPE}")
    spans = F.col("spans")
    merged = merge_spans(spans)
    result = df.select(
        merged, merge_spans(spans, touching=True), replace_spans(df.text, merged, "_")
    )
    assert result.collect() == [
        ([(2, 6), (6, 7), (8, 9)], [(2, 7), (8, 9)], "é__7_9ab"),
        ([], [], "abc"),
        ([], [], None),
    ]
