"""Tests for quality counts against a Python reference, and for thresholds per language and source."""

import re
from collections import Counter

from salesmart.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_texts,
    generate_text,
    sorted_rows,
    split_words,
)
from tests.support import make_df, collect_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_counts_match_reference_for_edge_cases_and_boundaries(spark, as_if_large):
    distinct = [f"w{i}" for i in range(60)]
    texts = [
        *make_edge_case_texts(),
        (20, "a a a a"),
        (21, "x\nx\n \n \nx \nx\r\n<#>"),
        (22, " ".join(distinct[:49])),
        (23, " ".join(distinct[:50])),
        (24, " ".join(distinct[:45] + distinct[:15])),
        (25, " ".join(distinct[:44] + distinct[:15])),
    ]
    result = apply_quality_rules(documents(spark, texts))
    rows = collect_rows(result.select("doc_id", *COUNT_COLUMNS, "kept"))
    assert sorted_rows(row[:-1] for row in rows) == sorted_rows(
        (i, *compute_expected_counts(t)) for i, t in texts
    )
    assert not any(failed and kept for *_, failed, kept in rows)


def test_thresholds_apply_per_language_and_source(spark):
    def generate_markup_text(seed):
        return generate_text(seed, 200).replace(", ", " <> ")

    rows = [(i, generate_text(i, 200), "en", "news", 0) for i in range(900)]
    rows += [(1000 + i, generate_markup_text(i), "en", "forum", 0) for i in range(250)]
    rows += [(2000 + i, generate_markup_text(i), None, None, 0) for i in range(20)]
    rows += [
        (-1, generate_markup_text(0), "en", "news", 0),
        (-2, generate_markup_text(0), "en", "tiny", 0),
    ]
    rows += [(-3, generate_text(0, 200).upper(), "en", "forum", 0)]
    rejected_df = apply_quality_rules(make_df(spark, DOCUMENT_SCHEMA, rows)).where(
        "NOT kept"
    )
    assert dict(collect_rows(rejected_df.select("doc_id", "broken_rules"))) == {
        -1: ["symbols"],
        -2: ["symbols"],
        -3: ["capitals"],
    }
