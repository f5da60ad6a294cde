"""Test the secret scanner against pure Python references. All credentials here are fake."""

import base64
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegrid.llm.secret_scan import (
    ALLOW_LIST,
    KINDS,
    CharacterClass,
    SecretScanner,
    peak_entropy,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, physical_plan

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "zQ7vX2mK9pL4wR8tY1nB6cJ3hF5dS0gA"


def by_shape(text, whole_matches=False):
    secrets = [
        (*match.span(0 if whole_matches else group), kind)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: (secret[0], KINDS.index(secret[2])))


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_detection_matches_reference_regexes(spark):
    parts = [
        "Token",
        "api_key",
        "APIKEY",
        "paſſword",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        "abc",
        "AKIA",
        "é\U0001f3ac",
    ]
    parts += ["0123456789abcdef", "ABCDEFGH12", " ", "\n", "token=", "passwd: "]
    texts = ["".join(random.Random(seed).choices(parts, k=80)) for seed in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"token={'a' * 24}",
        "é token=abcdef " * 20_000,
        random_text(0, 200_000) + "f" * 30,
    ]
    result = SecretScanner().scan(with_conflicting_columns(documents(spark, texts)))
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(result))
    secrets = {
        row.doc_id: [s for s in row.secrets if s.kind in SECRET_PATTERNS]
        for row in result.collect()
    }
    assert secrets == dict(enumerate(map(by_shape, texts)))
    assert {secret.kind for matches in secrets.values() for secret in matches} == set(
        SECRET_PATTERNS
    )


def test_whole_match_includes_key_name_but_min_length_applies_to_value(spark):
    texts = [
        f"\U0001f3ac password=short Token : '{'a' * 24}' AKIA{'A' * 16}",
        "secret=abcde",
        None,
    ]
    result = SecretScanner(whole_matches=True).scan(documents(spark, texts))
    expected = [[(17, 50, "assign"), (26, 50, "hex"), (52, 72, "access")], [], []]
    assert [row.secrets for row in sorted(result.collect())] == expected


def test_incremental_entropy_matches_per_window_recomputation(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits + "+/_=-"
    texts = [
        "".join(rng.choices(rng.sample(alphabet, rng.randint(1, 40)), k=size))
        for size in range(1, 80)
    ]
    for text, peak in (
        documents(spark, texts)
        .select("text", peak_entropy(F.col("text"), 12))
        .collect()
    ):
        windows = (text[i : i + 12] for i in range(len(text) - 11))
        assert peak == pytest.approx(max(map(entropy, windows), default=0), abs=1e-8)


def test_flags_high_entropy_strings_by_character_class_threshold(spark):
    flagged = [
        RANDOM_KEY,
        "9F3A7C1E5B0D8246FA93C7E1",
        "K7Q2M9X4B1Z8V5N3W6RT",
        f"{'z' * 500}{RANDOM_KEY}==",
    ]
    benign = [
        "9G3a7c1e5b0d" * 2,
        "Donaudampfschifffahrtsgesellschaft",
        "3141592653589793238462",
        "3f2b8c1a-9d4e-4f60-b7a5-0c1d2e3f4a5b",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "org/blog/2019/Quick-fox_jumps-v2",
    ]
    result = SecretScanner().scan(
        documents(spark, [f"é {text}." for text in flagged + benign])
    )
    expected = [[(2, 2 + len(text), "entropy")] for text in flagged] + [[]] * len(
        benign
    )
    assert [row.secrets for row in result.orderBy("doc_id").collect()] == expected


def test_detects_and_redacts_keys_without_digits_but_not_identifiers(spark):
    # These are fake keys used only for testing.
    keys = [
        "zQvXmKpLwRtYnBcJhFdS",
        "zQvXmKpLwRtYnBczQvXm",
        "KQMXBZVNWRTPJHGFDSLC",
        "kqmxbzvnwrtpjhgfdslc",
        "zQvXmK+pLwRtY/nBcJhFdS==",
    ]
    identifiers = [
        "AbstractSingletonProxyFactoryBean",
        "convertJSONToBinaryFormat",
        "org/apache/spark/sql/DataFrameWriter",
        "QuickBrownFoxJumps" * 5_000,
    ]
    docs = documents(spark, [f"é {text}." for text in keys + identifiers])
    expected = [[(2, 2 + len(key), "entropy")] for key in keys] + [[]] * len(
        identifiers
    )
    assert [
        row.secrets for row in sorted(SecretScanner().scan(docs).collect())
    ] == expected
    redacted = [row.text for row in sorted(SecretScanner().redact(docs).collect())]
    assert redacted == ["é [SECRET]."] * len(keys) + [
        f"é {name}." for name in identifiers
    ]


def test_allow_list_suppresses_entropy_candidates_but_not_pattern_matches(spark):
    scanner = SecretScanner(allow_list=(*ALLOW_LIST, "^zQ7"))
    result = scanner.scan(documents(spark, [f"{RANDOM_KEY} token={RANDOM_KEY}"]))
    assert result.first().secrets == [(39, 71, "assign")]


def test_allow_listed_word_exempts_only_its_own_segment(spark):
    templates = [
        "/v1/hooks/{}",
        "/v1/samples/{}",
        "sample_{}",
        "{}-example",
        "dummy/{}/12345678",
    ]
    flagged = [template.format(RANDOM_KEY) for template in templates]
    benign = [
        f"/v1/hooks/{RANDOM_KEY}EXAMPLE",
        "x9Example7/org/blog/2019/Quick-fox_jumps-v2",
    ]
    redacted = SecretScanner().redact(documents(spark, flagged + benign))
    assert [row.text for row in sorted(redacted.collect())] == ["[SECRET]"] * len(
        flagged
    ) + benign


def test_very_long_candidates_are_fully_scanned(spark):
    image = base64.b64encode(random.Random(0).randbytes(750_000)).decode()
    # Only the window containing the entire key reaches the entropy threshold.
    key = RANDOM_KEY[:20]
    scanner = SecretScanner(classes=(CharacterClass("!-~", 4.3),))
    texts = [
        image,
        *(f"{'Q' * size}{key}Q" for size in (0, 236, 237, 255, 256, 257, 300_000)),
    ]
    result = scanner.scan(
        documents(spark, [*texts, f"{'Q' * 255}{key[:-1]}{'Q' * 300_000}"])
    )
    expected = [[(0, len(text), "entropy")] for text in texts] + [[]]
    assert [row.secrets for row in sorted(result.collect())] == expected


def test_redaction_replaces_only_secrets(spark):
    raw_text = f"é password='x-{'0f' * 12}' \U0001f3ac {RANDOM_KEY}"
    redacted = "é password='[SECRET]' \U0001f3ac [SECRET]"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, raw_text), (None, raw_text)])
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    result = SecretScanner().redact(docs)
    assert result.dtypes == docs.dtypes
    expected = [(text, None if text is None else len(text)) for text in EDGE_CASE_TEXTS]
    assert row_multiset(result.select("text", "n_chars")) == Counter(
        expected + 2 * [(redacted, len(redacted))]
    )
    assert SecretScanner().redact(docs.limit(0)).count() == 0
