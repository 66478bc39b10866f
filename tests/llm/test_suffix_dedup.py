"""Tests for removing repeated byte sequences, against a brute-force count of every window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from salesmart.llm.suffix_dedup import remove_repeated_bytes, strip_repeated_text
from salesmart.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    sorted_rows,
)


def brute_force_dedup(texts, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    window_counts = Counter(
        b[i : i + length] for _, b in encoded for i in range(len(b) - length + 1)
    )
    for doc_id, data in encoded:
        removal_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, len(data), sum(removal_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_bytes


def assert_matches_brute_force(spark, texts, length, **options):
    rows = remove_repeated_bytes(documents(spark, texts), length, **options).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            [tuple(s) for s in r.removed_spans],
            bytes(r.kept_bytes),
        )
        for r in rows
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(texts, length))


def test_edge_case_texts_match_brute_force(spark, as_if_large):
    assert_matches_brute_force(spark, make_edge_case_texts(), 200)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    ascii_texts = (
        generate_text(seed, 99).encode("ascii", "ignore").decode() for seed in "abc"
    )
    long_enough, too_short, split_text = ascii_texts
    texts = [f"<{long_enough[:200]}>", f"[{long_enough[:200]}]"]
    texts += [f"<{too_short[:199]}>", f"[{too_short[:199]}]"]
    texts += [split_text[:150], split_text[150:300], split_text[:300]]
    result = remove_repeated_bytes(documents(spark, enumerate(texts), partitions=1))
    assert [row.n_removed for row in result.orderBy("doc_id").collect()] == [
        200,
        200,
    ] + [0] * 5


@pytest.mark.parametrize("length", [1, 12, 31])
def test_two_letter_alphabet_with_skewed_anchors_matches_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(160))) for _ in range(120)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), length, max_group=8)


def test_splitting_large_boilerplate_groups_preserves_result(spark, as_if_large):
    passages = [generate_text("banner", 12), generate_text("footer", 70)]
    texts = [
        f"{generate_text(i, 30)} {passages[i % 2]} {generate_text(-i - 1, i % 40)}"
        for i in range(200)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200, max_group=8)


def test_stripping_removes_whole_characters_and_keeps_nulls(spark):
    shared = generate_text("shared", 60)
    # In UTF-8, é and è share their first byte, and ä and Ĥ share their last byte.
    texts = [(1, f"oneä{shared}étwo"), (2, f"threeĤ{shared}èfour"), (3, None), (4, "é")]
    result = strip_repeated_text(documents(spark, texts)).orderBy("doc_id")
    assert [row.text for row in result.collect()] == ["onetwo", "threefour", None, "é"]


@pytest.mark.parametrize("base", [0, 1, 1_000_003])
def test_suffix_sort_is_correct_despite_hash_collisions(base):
    rows = np.random.default_rng(base).integers(0, 2, (300, 9), np.uint8)
    group_offsets = np.array([0, 1, 38, 300])
    order, lcp = sort_suffixes(rows, group_offsets, first_base=base)
    for start, end in zip(group_offsets, group_offsets[1:]):
        expected = sorted(rows[start:end].tolist())
        assert rows[order[start:end]].tolist() == expected
        expected_lcp = [
            int(np.cumprod(np.equal(a, b)).sum())
            for a, b in zip(expected, expected[1:])
        ]
        assert lcp[start:end].tolist() == [-1, *expected_lcp]
