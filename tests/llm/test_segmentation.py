"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

from salesmart.llm.lattice import Vocabulary
from salesmart.llm.segmentation import decode_pieces, sample_segmentations
from salesmart.llm.tables import PIECE_MODEL, tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    sorted_rows,
)
from tests.support import make_df, collect_rows

ALPHA = 0.15


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def compute_segmentation_probabilities(model, text):
    vocabulary = Vocabulary.parse(Path(model).read_bytes())
    piece_ids = {
        vocabulary.surfaces[i].as_py().decode(): i for i in vocabulary.ordinary_ids
    }

    def list_segmentations(suffix):
        if not suffix:
            return [()]
        pieces = (
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in piece_ids
        )
        return [
            (piece_ids[piece], *tail)
            for piece in pieces
            for tail in list_segmentations(suffix[len(piece) :])
        ]

    def compute_weight(segmentation):
        return math.exp(ALPHA * vocabulary.log_weights[list(segmentation)].sum())

    total = sum(map(compute_weight, list_segmentations(f" {text}")))
    return {
        segmentation: compute_weight(segmentation) / total
        for segmentation in list_segmentations(f" {text}")
    }


def test_edge_case_texts_round_trip(spark, model, processor):
    rows = sample_segmentations(
        documents(spark, make_edge_case_texts()), model
    ).collect()
    assert len(rows) == len(make_edge_case_texts())
    # In the whitespace-only text, only the two leading spaces have more than one segmentation.
    expected_counts = {None: 1, "": 1, " \t\r\n\x0b\x0c ": 2}
    for row in rows:
        assert row.round_trip
        assert len(set(map(tuple, row.segmentations))) == expected_counts.get(
            row.text, 3
        )
        assert {processor.decode(ids) for ids in row.segmentations} == {row.text or ""}
        assert all(
            -math.inf < score <= 0
            for score in row.inclusion_scores + row.log_probabilities
        )


def test_oversized_sample_returns_each_segmentation_once_with_its_probability(
    spark, model
):
    expected = compute_segmentation_probabilities(model, "in the")
    docs = documents(spark, [(1, "in the")])
    row = sample_segmentations(docs, model, len(expected) + 5, ALPHA).first()
    assert sorted(map(tuple, row.segmentations)) == sorted(expected)
    probabilities = [expected[tuple(ids)] for ids in row.segmentations]
    assert list(map(math.exp, row.log_probabilities)) == pytest.approx(probabilities)
    assert set(row.inclusion_scores) == {0.0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, model):
    probabilities = compute_segmentation_probabilities(model, "to be")
    n_docs = 12_000
    docs = documents(spark, [(i, "to be") for i in range(n_docs)])
    first_draw_freq = Counter()
    second_draw_freq = Counter()
    weighted_freq = Counter()
    for row in sample_segmentations(docs, model, 4, ALPHA).collect():
        first_draw_freq[tuple(row.segmentations[0])] += 1 / n_docs
        second_draw_freq[tuple(row.segmentations[1])] += 1 / n_docs
        scores = zip(row.log_probabilities, row.inclusion_scores)
        for ids, (log_prob, inclusion_score) in zip(row.segmentations, scores):
            weighted_freq[tuple(ids)] += math.exp(log_prob - inclusion_score) / n_docs
    for ids, p in probabilities.items():
        second_draw_prob = sum(
            q * p / (1 - q) for other, q in probabilities.items() if other != ids
        )
        actual = first_draw_freq[ids], second_draw_freq[ids], weighted_freq[ids]
        assert actual == pytest.approx((p, second_draw_prob, p), abs=0.015)


def test_samples_depend_only_on_row_and_seed(spark, model):
    texts = [(i, generate_text(i % 5, 60)) for i in range(20)]

    def collect_samples(rows, partitions, seed):
        result = sample_segmentations(
            documents(spark, rows, partitions), model, seed=seed
        )
        return sorted_rows(
            collect_rows(result.where("doc_id < 10").select("doc_id", "segmentations"))
        )

    baseline = collect_samples(texts, 1, seed=0)
    assert (
        baseline
        == collect_samples(texts[9::-1], 4, seed=0)
        != collect_samples(texts, 1, seed=1)
    )
    assert len({repr(segmentations) for _, segmentations in baseline}) == 10


def test_decoding_matches_sentencepiece(spark, model, processor):
    texts = ["", " two  spaces ", "née 漢字 😀\n"]
    invalid_utf8_ids = processor.piece_to_id(["<s>", "▁a", "<0xC3>"])
    rows = [*processor.encode(texts), None, [None, *invalid_utf8_ids]]
    ids_df = make_df(spark, "ids array<int>", [(row,) for row in rows])
    decoded = collect_rows(ids_df.select(decode_pieces(spark, "ids", model)))
    assert decoded == [(text,) for text in [*texts, "", "a�"]]
