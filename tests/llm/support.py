"""Test helpers for building small corpora. All text is synthetic."""

import random
import re

from tastegrid.session import create_local_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé".split()
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "!?",
    "\0",
    "one",
    "É é \U0001f3ac 日本語",
    "a\r\nb\tc  d\\",
    "İſK x",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node root group label load tile digest sketch class_id n n_rows row place score found spans"
    " secrets token_ids n_tokens start size variant owner block position payload bucket cell rank"
    " hash origin first_id toxic count _key _salt query_id low high wanted bin point cluster"
    " distance lot alignment links n_links a_id cue cues rest"
).split()


def random_text(seed, n_words):
    """Generate random words from a vocabulary large enough to avoid accidental shared phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text):
    """Split the text into words using the reference regex."""
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def documents(spark, rows):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_dataframe(spark, pairs, "doc_id BIGINT, text STRING")


def vectors(spark, rows):
    """Create an embeddings DataFrame from ``(vec_id, embedding)`` pairs."""
    return create_local_dataframe(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")


def with_conflicting_columns(df):
    """Add a column for every name an operator might use, to test for name collisions."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
