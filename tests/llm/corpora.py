"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CONFLICTING_COLUMN_NAMES = """
    score predicted label size metadata n_words n_removed kept counts license fingerprint component
    component_id first digest key start end spans body block index hash tokens values template
    item_id contaminated segmentations seed tie count value _salt odd.name
""".split()

_SYLLABLES = "ka lo mi ré tu sen var po ül dri an the os ñe bi zu".split()


def generate_text(seed, n_words):
    """Generate seeded random sentences with no long repeated passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(word + sep for word, sep in zip(words, separators)).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    rows = [
        (doc_id, text, "xx", "web", text and len(text) or 0) for doc_id, text in texts
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def make_edge_case_texts():
    """Return edge-case ``(doc_id, text)`` pairs.

    Covers nulls, blanks, a long text, unusual characters, and duplicate texts, rows and ids.
    """
    shared_text = generate_text("shared", 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, generate_text("long", 30_000)),
        (6, shared_text),
        (7, shared_text),
        (8, generate_text("twice", 80)),
        (8, generate_text("twice", 80)),
        (9, generate_text("first use", 70) + " " + shared_text),
        (9, generate_text("second use", 20)),
        (None, shared_text + " " + generate_text("no id", 40)),
        (None, None),
        (-(2**62), "Ünï code  😀 \x00 ▁ é İ ΟΔΟΣ \x1c\x85 <|endoftext|> ^ 漢字"),
        (2**62, "a" * 700),
        (10, "to be " * 150),
    ]


def sorted_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def with_conflicting_columns(docs):
    """Add columns that collide with operator output and internal names, and a NullType column."""
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")) | {"void": lit(None)}
    )
