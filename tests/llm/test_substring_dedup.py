"""Tests for removing word n-grams seen in earlier documents, against a brute-force reference."""

import math
import random

import pytest

from salesmart.llm import substring_dedup
from salesmart.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    sorted_rows,
    split_words,
)


def brute_force_dedup(texts, window):
    tokenized = [
        (i, math.inf if i is None else i, split_words(text)) for i, text in texts
    ]
    min_rank_by_ngram = {}
    for _, rank, words in tokenized:
        for i in range(len(words) - window + 1):
            ngram = tuple(words[i : i + window])
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for doc_id, rank, words in tokenized:
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank:
                removed_positions.update(range(i, i + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_matches_brute_force(spark, texts, window, **options):
    result = remove_repeated_words(documents(spark, texts), window, **options)
    actual = result.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(texts, window))


def test_edge_case_texts_match_brute_force(spark, as_if_large):
    assert_matches_brute_force(spark, make_edge_case_texts(), 13)


@pytest.mark.parametrize("window, first_window", [(1, 4), (6, 1), (13, 4), (16, 8)])
def test_two_word_vocabulary_with_repeated_short_ngrams_matches_brute_force(
    spark, window, first_window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(["a", "b"], k=rng.randrange(70))) for _ in range(90)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, first_window=first_window
    )


def test_lowest_doc_id_keeps_passage_regardless_of_whitespace(spark):
    words = [f"w{i}" for i in range(13)]
    texts = [
        (7, "before\t" + "\n ".join(words) + "  after"),
        (3, " ".join(words * 2)),
        (9, " ".join(words[:12])),
    ]
    rows = remove_repeated_words(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(span) for span in row.removed_spans] for row in rows] == [
        [],
        [(1, 14)],
        [],
    ]
    assert rows[1].kept_text == "before after"


def test_finds_all_duplicates_despite_short_key_collisions(spark):
    words = [f"{n:x}" for n in range(13 * 30_000)]
    excerpts = [(n + 1, " ".join(words[n : n + 13])) for n in range(0, len(words), 13)]
    result = remove_repeated_words(
        documents(spark, [(0, " ".join(words)), *excerpts], 8)
    )
    assert [
        row.doc_id for row in result.where("n_removed != 13").select("doc_id").collect()
    ] == [0]


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    searched_lengths = []
    levels = list(substring_dedup._levels(4, 500))
    monkeypatch.setattr(
        substring_dedup,
        "_levels",
        lambda *_: (searched_lengths.append(level.length) or level for level in levels),
    )
    shared = " ".join(f"w{i}" for i in range(20))
    texts = [(i, f"{generate_text(i, 600)} x{i} {shared}") for i in range(2)]
    assert_matches_brute_force(spark, texts, 500)
    assert searched_lengths == [4, 8, 16, 32]
