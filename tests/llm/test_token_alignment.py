"""Test galloping search against bisect, and alignment against full-text library tokenization."""

from bisect import bisect_left
from collections import Counter
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tastegrid.llm.batches import sizes_to_offsets
from tastegrid.llm.galloping import galloping_search, intersect
from tastegrid.llm.queries import BYTE_TOKENIZER
from tastegrid.llm.stages import PIECE_MODEL
from tastegrid.llm.token_alignment import (
    TokenAligner,
    align,
    format_alignment_groups,
    count_links,
    with_link_scores,
)
from tastegrid.llm.token_bytes import byte_level_tokenizer, piece_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset

FRAGMENTS = [
    *"ab Z9.,'-\n\r\t\0é́\xa0 ▁日\U0001f3ac",
    *("  ", "the", "'s", "'ll", "<|endoftext|>", "<s>", "<unk>", "<0x41>"),
]


class AlignedTokens(NamedTuple):
    """Each tokenizer's tokens as ``(id, first byte, last byte)``, plus their alignment groups."""

    a: list
    b: list
    groups: list

    def links(self):
        b_id_by_end = {last: token for token, _, last in self.b}
        return [
            (token, b_id_by_end[last])
            for token, _, last in self.a
            if last in b_id_by_end
        ]

    def notation(self):
        return ";".join(
            "|".join(",".join(str(token) for token, *_ in side) for side in group)
            for group in self.groups
        )


class ReferenceAligner:
    def __init__(self, tokenizer_dir):
        self.a = Tokenizer.from_file(str(tokenizer_dir / BYTE_TOKENIZER))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(tokenizer_dir / PIECE_MODEL))
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        self.to_byte = dict(
            zip(alphabet, sorted(range(256), key=lambda byte: byte not in alphabet))
        )

    def a_bytes(self, token):
        return bytes(
            self.to_byte[ord(character)] for character in self.a.id_to_token(token)
        )

    def b_bytes(self, token):
        piece = self.b.id_to_piece(token).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(token) else piece.encode()
        )

    def align(self, text):
        ids = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(
            text or ""
        )
        sides = []
        for side_ids, to_bytes in zip(ids, (self.a_bytes, self.b_bytes)):
            pieces = list(map(to_bytes, side_ids))
            if not text or b"".join(pieces) != f" {text}".encode():
                return AlignedTokens([], [], [])
            spans = pairwise(accumulate(map(len, pieces), initial=0))
            sides.append(
                [
                    (token, start, end - 1)
                    for token, (start, end) in zip(side_ids, spans)
                ]
            )
        shared_ends = sorted(
            set.intersection(*({last for *_, last in side} for side in sides))
        )
        groups = [([], []) for _ in shared_ends]
        for i, side in enumerate(sides):
            for token in side:
                groups[bisect_left(shared_ends, token[2])][i].append(token)
        return AlignedTokens(*sides, groups)


def link_scores(alignments):
    """Yield ``(n_links, n_best, count_sum)`` for each text."""
    counts = Counter(link for alignment in alignments for link in alignment.links())
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    for links in map(AlignedTokens.links, alignments):
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        yield len(links), n_best, sum(counts[link] for link in links)


@pytest.fixture(scope="module")
def plain(tokenizer_dir):
    return ReferenceAligner(tokenizer_dir)


@pytest.fixture(scope="module")
def tokenizers(tokenizer_dir):
    a, b = (
        (tokenizer_dir / name).read_bytes() for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    return byte_level_tokenizer(a), piece_tokenizer(b)


@pytest.fixture(scope="module")
def aligner(spark, tokenizer_dir):
    return TokenAligner(
        spark, tokenizer_dir / BYTE_TOKENIZER, tokenizer_dir / PIECE_MODEL
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.floats(0, 1), st.floats(0, 1)), max_size=5
    )
)
def test_intersect_ranks_match_binary_search(cases):
    rng, sides = np.random.default_rng(0), ([], [])
    for size, *densities in cases:
        for side, density in zip(sides, densities):
            side.append(
                [
                    end
                    for end in range(size)
                    if end == size - 1 or rng.random() < density
                ]
            )
    flat = [
        (np.int64(sum(side, [])), sizes_to_offsets(list(map(len, side))))
        for side in sides
    ]
    for i, result in enumerate(intersect(*flat[0], *flat[1])):
        pairs = zip(sides[i], sides[1 - i], flat[1 - i][1])
        assert list(zip(*result)) == [
            (offset + bisect_left(other_ends, end), end in other_ends)
            for ends, other_ends, offset in pairs
            for end in ends
        ]


def test_galloping_search_probe_count_is_logarithmic_in_distance():
    class ProbeRecorder(list):
        def take(self, indices):
            self.extend(indices)
            return indices

    probes, start = ProbeRecorder(), np.array([10**9])
    assert (
        galloping_search(probes, start + 1_000, start, np.array([10**15]))
        == start + 1_000
    )
    assert len(probes) <= 21


@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_alignments_match_reference(plain, tokenizers, texts):
    result = align(pa.array(["skipped", *texts], pa.string()), *tokenizers)[1:]
    expected = list(map(plain.align, texts))
    assert format_alignment_groups(result).to_pylist() == [
        ref.notation().encode() for ref in expected
    ]
    for row, ref in zip(result.to_pylist(), expected):
        links = {(link["a_id"], link["b_id"]): link["n"] for link in row["links"]}
        assert links == Counter(ref.links())
        for i, name in enumerate("ab"):
            assert row[f"{name}_ids"] == [token for token, *_ in ref[i]]
            assert row[f"{name}_cuts"] == list(
                accumulate(len(group[i]) for group in ref.groups)
            )
            assert [
                list(range(*span.values())) for span in row[f"{name}_overlaps"]
            ] == [
                [
                    j
                    for j, (_, x, y) in enumerate(ref[1 - i])
                    if x <= last and first <= y
                ]
                for _, first, last in ref[i]
            ]


def test_link_scores_use_corpus_wide_counts(spark, plain, aligner):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        random_text(1, 200_000),
        *(random_text(seed % 5, 40) for seed in range(9)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id"), (5, "another one")]
    aligned = aligner.align(with_conflicting_columns(documents(spark, rows)))
    expected = [plain.align(text) for _, text in rows]
    scored = with_link_scores(
        aligned.selectExpr("doc_id", "size(b_ids)", "links", "-1 AS n_best")
    )
    assert row_multiset(scored) == Counter(
        (doc_id, len(ref.b), *scores)
        for (doc_id, _), ref, scores in zip(rows, expected, link_scores(expected))
    )


def test_links_tied_for_max_count_per_b_id_are_all_marked_best(spark):
    schema = "links ARRAY<STRUCT<a_id: INT, b_id: INT, n: INT>>"
    df = spark.createDataFrame(
        [([(1, 7, 2), (2, 7, 1)],), ([(2, 7, 1), (3, 7, 1)],)], schema
    )
    assert row_multiset(count_links(df)) == {
        (1, 7, 2, True): 1,
        (2, 7, 2, True): 1,
        (3, 7, 1, False): 1,
    }


def test_empty_input_returns_no_rows(spark, aligner):
    assert with_link_scores(aligner.align(documents(spark, []))).count() == 0
