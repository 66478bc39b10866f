"""Tests for the quality and toxicity classifiers on held-out data. All sentences are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from salesmart.llm.quality_classifier import QualityModel, fit_quality_model
from salesmart.llm.toxicity import fit_toxicity_model
from salesmart.llm.training import SampleLimit, CsrMatrix, sample_training_data
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_texts,
    generate_text,
)
from tests.support import make_df, collect_rows


def make_labels_df(spark, pairs):
    return make_df(spark, "doc_id long, label int", pairs)


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(size=11), rng.normal(size=(3, 10)))
    features = {1: 0.5, 4: -2.0, 7: 1.5, 9: 3.0}
    matrix = CsrMatrix(
        np.array([0, 0, 4]), np.array([*features]), np.array([*features.values()])
    )
    linear = sum(model.weights[i] * x for i, x in features.items())
    pairwise = sum(
        model.factors[:, i] @ model.factors[:, j] * features[i] * features[j]
        for i, j in combinations(features, 2)
    )
    assert model.logits(matrix)[0] == pytest.approx(
        model.weights[-1] + np.array([0, linear + pairwise])
    )


def test_factorization_machine_learns_word_metadata_interaction(spark):
    topic_sites = [(i % 2, i // 2 % 2) for i in range(800)]
    rows = [
        (
            i,
            f"{('recipe', 'invoice')[topic]} {generate_text(i, 4)}",
            "xx",
            ("kitchen", "office")[site],
            0,
        )
        for i, (topic, site) in enumerate(topic_sites)
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    labels = [(i, int(topic == site)) for i, (topic, site) in enumerate(topic_sites)]
    model = fit_quality_model(
        docs, make_labels_df(spark, labels[:600]), metadata=["source"]
    )
    predicted = collect_rows(model.score(docs).select("doc_id", "predicted"))
    assert len(set(predicted) & set(labels[600:])) >= 195


def test_identity_term_swapping_avoids_false_positives_and_still_detects_insults(spark):
    rng = random.Random(0)
    # The synthetic training data is biased: one identity term appears only in abusive examples.
    abusive = [
        f"That deaf neighbour is {rng.choice(['an idiot', 'a moron'])}."
        for _ in range(80)
    ]
    harmless = [
        f"That {rng.choice(['new', 'kind'])} neighbour is a baker." for _ in range(320)
    ]
    texts = [
        (i, f"{line} {generate_text(i, 20)}")
        for i, line in enumerate(abusive + harmless)
    ]
    labels = make_labels_df(spark, [(i, int(i < len(abusive))) for i, _ in texts])
    eval_docs = documents(
        spark, [(1, "A deaf friend is a baker."), (2, "A friend is a MORON!")]
    )

    def fit_and_score(**options):
        model = fit_toxicity_model(documents(spark, texts), labels, **options)
        return [row.score for row in model.score(eval_docs).orderBy("doc_id").collect()]

    assert fit_and_score(fairness=0)[0] > 0.5
    neutral_score, insult_score = fit_and_score()
    assert neutral_score < 0.1 and insult_score > 0.5


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_edge_case_rows_and_labels_produce_valid_scores(spark, fit):
    docs = documents(spark, make_edge_case_texts())
    labels = [
        (1, 0),
        (2, 1),
        (2, 0),
        (4, None),
        (5, 1),
        (8, 1),
        (8, 1),
        (None, 1),
        (404, 0),
    ]
    rows = fit(docs, make_labels_df(spark, labels)).score(docs).collect()
    assert len(rows) == len(make_edge_case_texts())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )


@pytest.mark.parametrize(
    "fit, harmless", [(fit_quality_model, 1), (fit_toxicity_model, 0)]
)
def test_flags_no_documents_when_labels_are_empty(spark, fit, harmless):
    docs = documents(spark, make_edge_case_texts())
    scored = fit(docs, make_labels_df(spark, [])).score(docs)
    assert collect_rows(scored.select("predicted").distinct()) == [(harmless,)]


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(i, "x" * (5000 if i % 10 == 0 else 100)) for i in range(200)]
    )
    labels = docs.select("doc_id", lit(1).alias("label"))
    assert len(sample_training_data(docs, labels, SampleLimit(documents=30))) == 30
    byte_limit = SampleLimit(text_bytes=4000)
    sample = sample_training_data(docs, labels, byte_limit)
    assert [len(text) for text in sample["text"].to_pylist()] == [100] * 40
    assert sample.equals(sample_training_data(docs.repartition(7), labels, byte_limit))
