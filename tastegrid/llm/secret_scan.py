"""Detect and redact credentials using only Spark built-ins, in a single scan with no shuffle.

Three regexes match known secret formats. In addition, every long run of key-like characters is a
candidate for entropy detection. A sliding window incrementally updates character counts and Shannon
entropy from the incoming and outgoing characters. A candidate is a secret if any window that is not
allow-listed reaches the entropy threshold of its character class.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.corpus import with_text
from tastegrid.llm.spans import (
    SPANS_TYPE,
    bind,
    merge_spans,
    replace_spans,
    prefix_sums,
    span,
)

LengthFunction = Callable[[Column], Column]


class Rule(NamedTuple):
    """A known secret format. ``group`` must end the match and be at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int
    min_chars: int


class CharacterClass(NamedTuple):
    """An alphabet and its entropy threshold, in bits per character."""

    characters: str
    min_entropy: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", group=0, min_chars=20),
    Rule("hex", "[0-9a-f]{24,}", group=0, min_chars=24),
)
ENTROPY_KIND = "entropy"
KINDS = (*(rule.kind for rule in RULES), ENTROPY_KIND)

# Hexadecimal, upper- and lowercase base36, mixed-case letters, and base64. A candidate uses the
# first matching class.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 3.0),
    CharacterClass("0-9A-Z=", 3.6),
    CharacterClass("0-9a-z", 3.7),
    CharacterClass("A-Za-z", 3.8),
    CharacterClass("0-9A-Za-z+/_=-", 3.9),
)

# Words and separators in a camelCase identifier. The shortest words must contain a vowel.
NAME_WORDS = r"(?:(?:[A-Z]?[a-z]{3,}+|[A-Z]?[a-z]?[aeiouy][a-z]?+|[AEIOU][a-z]{1,2}+)(?![a-z])|[/_+-])*+"

# Common high-entropy false positives: UUIDs, integrity hashes, paths or identifiers made of plain
# words and short numbers, camelCase identifiers with at most one acronym, plain numbers,
# placeholders and alphabet sequences.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-.*",
    r"^(?=.*[/_-])[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]{0,8}+(?:[/_-]++|$))++$",
    rf"^(?=.*[a-z][A-Z/_+-]){NAME_WORDS}(?:[A-Z]{{1,5}}(?![a-z]))?{NAME_WORDS}=*$",
    r"^[^A-Za-z]*+$",
    r"(?i)example|sample|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678",
)
# Any character except the segment separators of a path or identifier.
SEGMENT_CHAR_PATTERN = "[^/_-]"

# Candidates contain only ASCII characters from "+" to "z". Slot 0 counts unfilled window positions.
FIRST_CODE = ord("+") - 1
N_SLOTS = ord("z") - ord("+") + 2
# Long candidates are scanned in chunks of this many windows, stopping at the first high-entropy one.
WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret scanner. Allow-list entries are Java regexes searched for in candidates.

    An allow-list match exempts the segments it touches and every window overlapping them. A key
    after ``/samples/`` is therefore still detected, but one ending in ``EXAMPLE`` is not. The
    allow-list never suppresses matches from ``RULES``.

    An assignment's span covers its value. With ``whole_matches`` it starts at the assigned name.
    """

    window: int = 20
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``secrets``, as ``(start, end, kind)`` in code points.

        Secrets are sorted by start, then in ``KINDS`` order. Different kinds may overlap.
        Null and empty texts have no secrets. Duplicate rows and null ids are scanned normally,
        texts and candidates are never truncated, and empty input returns no rows.
        """
        return docs.select("doc_id", self._secrets(F.length).alias("secrets"))

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace each secret or overlapping group of secrets, keeping all rows and columns."""
        spans = merge_spans(self._secrets(F.octet_length))
        return with_text(docs, replace_spans(F.col("text"), spans, placeholder))

    def _secrets(self, length_fn: LengthFunction) -> Column:
        text = F.coalesce("text", F.lit(""))
        by_rule = F.array(
            *(
                _find_rule_spans(text, rule, length_fn, self.whole_matches)
                for rule in RULES
            )
        )
        candidate_pattern = f"[A-Za-z0-9+/_-]{{{self.window},}}={{0,2}}"
        by_entropy = _find_match_spans(
            text, candidate_pattern, 0, self._looks_random, length_fn
        )

        def sort_and_label(rule_spans: Column) -> Column:
            by_kind = F.array_append(
                rule_spans, F.array_except(by_entropy, F.flatten(rule_spans))
            )
            return F.transform(
                F.sort_array(F.flatten(F.transform(by_kind, _ranked))), _label_span
            )

        return bind(by_rule, sort_and_label)

    def _looks_random(self, candidate: Column) -> Column:
        parts = F.array(candidate)
        if self.allow_list:
            allowed = "|".join(f"(?:{pattern})" for pattern in self.allow_list)
            exempt_pattern = f"(?<!{SEGMENT_CHAR_PATTERN}){SEGMENT_CHAR_PATTERN}*?(?:{allowed}){SEGMENT_CHAR_PATTERN}*+"
            # Split twice: the text next to an exempt segment may itself be a plain path or name.
            parts = F.split(candidate, exempt_pattern)
            parts = F.flatten(
                F.transform(parts, lambda part: F.split(part, exempt_pattern))
            )
        long_parts = F.filter(parts, lambda part: F.octet_length(part) >= self.window)
        return F.exists(long_parts, self._has_random_window)

    def _has_random_window(self, part: Column) -> Column:
        max_length = self.window + WINDOWS_PER_BATCH - 1
        chunk_pattern = (
            f"(?=(.{{{self.window},{max_length}}})).{{1,{WINDOWS_PER_BATCH}}}"
        )
        chunks = F.regexp_extract_all(part, F.lit(chunk_pattern), 1)

        def meets_threshold(chunk: Column, threshold: Column) -> Column:
            # Entropy is at most log2(n) for n distinct characters, so this skips most padding.
            n_distinct = F.size(F.array_distinct(F.split(chunk, "")))
            has_enough_distinct = F.round(F.log2(n_distinct), 9) >= threshold
            return F.when(
                has_enough_distinct, peak_entropy(chunk, self.window) >= threshold
            )

        thresholds = (
            F.when(~part.rlike(f"[^{c.characters}]"), c.min_entropy)
            for c in self.classes
        )
        return bind(
            F.coalesce(*thresholds),
            lambda threshold: F.exists(
                chunks, lambda chunk: meets_threshold(chunk, threshold)
            ),
        )


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a string's sliding windows.

    For character counts c, entropy is ``log2(window) - sum(c * log2(c)) / window``, so each step
    updates only two terms of the sum. The counts are bit-packed into a few longs. A string shorter
    than the window scores 0.
    """
    bits = window.bit_length()
    n_lanes = math.ceil(N_SLOTS / (63 // bits))
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = F.lit([after - before for before, after in pairwise(terms)])

    def locate_counter(slot: Column) -> Column:
        shift = (slot / n_lanes).cast("int") * bits
        return F.struct((slot % n_lanes).alias("lane"), shift.alias("shift"))

    def get_count(counts: Column, location: Column) -> Column:
        shifted = F.call_function(
            "shiftright", counts[location["lane"]], location["shift"]
        )
        return shifted.bitwiseAND(2**bits - 1).cast("int")

    def get_increment(location: Column, lane: Column) -> Column:
        return F.call_function(
            "shiftleft", (location["lane"] == lane).cast("long"), location["shift"]
        )

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("mass"), min_sum.alias("least")
        )

    def get_min_sum(state: Column) -> Column:
        is_full = get_count(state["counts"], locate_counter(F.lit(0))) == 0
        return F.least(state["least"], F.when(is_full, state["mass"]))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        change = (
            deltas[get_count(counts, incoming)]
            - deltas[get_count(counts, outgoing) - 1]
        )
        term_sum = state["mass"] + F.when(incoming != outgoing, change).otherwise(0)
        new_counts = F.transform(
            counts,
            lambda n, lane: n
            + get_increment(incoming, lane)
            - get_increment(outgoing, lane),
        )
        return build_state(new_counts, term_sum, get_min_sum(state))

    def build_steps(locations: Column) -> Column:
        padding = F.array_repeat(locate_counter(F.lit(0)), window)
        lagged = F.slice(F.concat(padding, locations), 1, F.size(locations))
        return F.zip_with(
            locations,
            lagged,
            lambda a, b: F.struct(a.alias("enters"), b.alias("leaves")),
        )

    characters = F.regexp_extract_all(candidate, F.lit("."), 0)
    locations = F.transform(
        characters, lambda char: locate_counter(F.ascii(char) - FIRST_CODE)
    )
    max_sum = F.lit(terms[-1])
    initial_state = build_state(
        F.lit([window, *[0] * (n_lanes - 1)]).cast("array<long>"), max_sum, max_sum
    )
    min_sum = F.aggregate(
        bind(locations, build_steps), initial_state, slide_window, get_min_sum
    )
    return F.round((max_sum - min_sum) / window, 9)


def _find_rule_spans(
    text: Column, rule: Rule, length_fn: LengthFunction, whole_matches: bool
) -> Column:
    def is_long_enough(secret: Column) -> Column:
        return F.length(secret) >= rule.min_chars

    return _find_match_spans(
        text, rule.pattern, rule.group, is_long_enough, length_fn, whole_matches
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    length_fn: LengthFunction,
    whole_matches: bool = False,
) -> Column:
    """Return the span of ``group`` in each leftmost match where its value satisfies ``predicate``.

    The group must end the match. With ``whole_matches``, spans cover the entire match. Spark does
    not expose match offsets, so they are computed from prefix sums of match and gap lengths.
    """

    def compute_spans(secrets: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else secrets
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(secrets))
        ends = prefix_sums(
            F.zip_with(gaps, matches, lambda a, b: length_fn(a) + length_fn(b))
        )
        spans = F.zip_with(
            matches if whole_matches else secrets,
            ends,
            lambda part, end: span(end - length_fn(part), end),
        )
        nullable_spans = F.zip_with(
            secrets, spans, lambda value, one: F.when(predicate(value), one)
        )
        accepted = F.filter(nullable_spans, lambda one: one.isNotNull())
        return F.when(F.size(secrets) > 0, accepted).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), group), compute_spans)


def _ranked(spans: Column, rank: Column) -> Column:
    return F.transform(
        spans,
        lambda one: F.struct(
            one.start.alias("start"), rank.alias("rank"), one.end.alias("end")
        ),
    )


def _label_span(one: Column) -> Column:
    kind = F.lit(list(KINDS))[one["rank"]]
    return F.struct(
        one["start"].alias("start"), one["end"].alias("end"), kind.alias("kind")
    )
