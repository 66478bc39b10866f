"""Score toxicity with a classifier that is trained to be invariant to identity terms.

Abuse often names a group, so an ordinary classifier learns the names and flags neutral text about
those groups. Counterfactual logit pairing mitigates this: each labelled sentence with an identity
term is rewritten with other terms, and the squared logit difference is added to the loss (Garg et
al., "Counterfactual Fairness in Text Classification through Robustness", 2019). The model is a
logistic regression on binary word and prefix features, so an insult has the same weight regardless
of text length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.corpus import valid_text_bytes, with_struct_fields
from salesmart.llm.texts import (
    TextBuffer,
    iter_chunks,
    offsets_to_segment_ids,
    apply_text_udf,
)
from salesmart.llm.training import (
    SCORE_SCHEMA,
    Adam,
    SampleLimit,
    CsrMatrix,
    sigmoid,
    sample_training_data,
    logits_to_predictions,
)

# Neutral terms for groups of people. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist sikh catholic atheist",
    "muslims christians jews hindus buddhists sikhs catholics atheists",
    "gay lesbian bisexual straight queer transgender nonbinary",
    "black white asian african european arab latino mexican chinese indian american",
    "asians africans europeans arabs latinos mexicans indians americans",
    "immigrants refugees foreigners citizens",
    "woman man girl boy",
    "women men girls boys",
    "deaf blind disabled autistic elderly young",
)

# Features are whole words plus prefixes of these lengths, to cover inflected and compound forms.
_PREFIX_LENGTHS = (4, 5, 7)
_OTHER_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—· "
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")

# Minimum G statistic against the label for a feature to be selected; rarely reached by chance.
_MIN_FEATURE_SCORE = 16.0
_MAX_FEATURES = 50_000
_STEPS = 300
_LEARNING_RATE = 0.3
_SPARSITY = 0.3
# Fraction of features dropped at each step, so that one predictive word is sufficient on its own.
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes, and their weights followed by the bias."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        A null or empty text gets the same score as a text with no known features. See ``corpus``
        for other edge cases.
        """

        def score_chunk(chunk: pa.RecordBatch) -> tuple:
            feature_matrix = _vectorize_chunk(
                TextBuffer.of(chunk["text"]), self.features
            )
            return logits_to_predictions(
                feature_matrix.times(self.weights) + self.weights[-1]
            )

        return with_struct_fields(
            docs, apply_text_udf(score_chunk, SCORE_SCHEMA, valid_text_bytes())
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    limit: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit the classifier on a sample of the labelled documents, capped by ``limit``.

    ``fairness`` weights the per-sentence counterfactual penalty against the per-document loss; 0
    disables it. See ``sample_training_data`` for the label format. With no labelled documents,
    every score is just below 0.5, so nothing is flagged.
    """
    sample = sample_training_data(docs, labels, limit)
    if not len(sample):
        return ToxicityModel(np.empty(0, np.uint64), np.array([-0.01]))
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    features = _select_features(texts, targets >= 0.5)
    x_train = _build_feature_matrix(texts, features)
    originals, swapped, pair_counts = _build_counterfactuals(texts, identity_terms)
    x_original = _build_feature_matrix(originals, features)
    x_swapped = _build_feature_matrix(swapped, features)

    weights = np.zeros(len(features) + 1)
    optimizer = Adam(weights, _LEARNING_RATE, _STEPS)
    rng = np.random.default_rng(seed)
    for _ in range(_STEPS):
        x_masked = replace(
            x_train, values=rng.random(len(x_train.values), np.float32) >= _DROPOUT
        )
        errors = sigmoid(x_masked.times(weights) + weights[-1]) - targets
        pair_grads = (
            2
            * fairness
            * pair_counts
            * (x_original.times(weights) - x_swapped.times(weights))
        )
        gradient = (
            x_masked.transposed_times(errors, len(features))
            + x_original.transposed_times(pair_grads, len(features))
            - x_swapped.transposed_times(pair_grads, len(features))
            + _SPARSITY * np.tanh(10 * weights[:-1])
        )
        optimizer.step(np.append(gradient, errors.sum()))
    return ToxicityModel(features, weights)


def _build_counterfactuals(
    texts: pa.Array, groups: Sequence[str]
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the sentences with identity terms, their counterfactuals, and each pair's count.

    Replacements are chosen round-robin within a term's group, to pair it with every other term.
    """
    substitutes = {
        term: [t for t in group.split() if t != term]
        for group in groups
        for term in group.split()
    }
    term_counts, pair_counts = Counter(), Counter()

    def swap_term(match: re.Match) -> str:
        if not (choices := substitutes.get(match[0])):
            return match[0]
        term_counts[match[0]] += 1
        return choices[term_counts[match[0]] % len(choices)]

    term_pattern = "|".join(map(re.escape, substitutes))
    strings = texts.cast(pa.large_string())
    for text in strings.filter(
        pc.match_substring_regex(strings, term_pattern, ignore_case=True)
    ):
        for sentence in _SENTENCE_PATTERN.findall(text.as_py().lower()):
            if (counterfactual := _WORD_PATTERN.sub(swap_term, sentence)) != sentence:
                pair_counts[sentence, counterfactual] += 1
    originals, swapped = (
        pa.array([pair[i] for pair in pair_counts], pa.string()) for i in (0, 1)
    )
    return originals, swapped, np.array(list(pair_counts.values()))


def _iter_chunks(texts: pa.Array) -> Iterator[TextBuffer]:
    """Yield text chunks, starting with an empty one so that empty input still produces a matrix."""
    yield TextBuffer.of(texts[:0])
    yield from (
        TextBuffer.of(chunk["text"])
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    )


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> CsrMatrix:
    return CsrMatrix.stacked(
        [_vectorize_chunk(chunk, features) for chunk in _iter_chunks(texts)]
    )


def _hash_word_features(
    texts: TextBuffer,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash each distinct word and its prefixes.

    Returns one hash array per feature type, then the dictionary index and the text index of each
    word occurrence.
    """
    all_bytes = np.arange(256, dtype=np.uint8)
    is_word_byte = (all_bytes >= 0x80) | np.char.isalnum(all_bytes.view("S1"))
    words, offsets = TextBuffer(
        np.where(is_word_byte, all_bytes, ord(" ")).take(texts.data), texts.bounds
    ).words()
    dict_array = words.to_arrow().view(pa.large_string()).dictionary_encode()
    normalized = pc.utf8_lower(
        pc.utf8_trim(dict_array.dictionary, " " + _OTHER_PUNCTUATION)
    )
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _PREFIX_LENGTHS),
    ]
    hashes = [
        TextBuffer.of(form).hashes() + np.uint64(i) for i, form in enumerate(forms)
    ]
    return hashes, dict_array.indices.to_numpy(), offsets_to_segment_ids(offsets)


def _vectorize_chunk(texts: TextBuffer, features: np.ndarray) -> CsrMatrix:
    """Build a binary feature matrix with one row per text. ``features`` must be sorted."""
    hashes_by_type, word_indices, text_indices = _hash_word_features(texts)
    rows, columns = [], []
    for hashes in hashes_by_type:
        feature_indices = features.searchsorted(hashes)
        in_vocab = feature_indices < len(features)
        in_vocab[in_vocab] = features[feature_indices[in_vocab]] == hashes[in_vocab]
        matches = np.flatnonzero(in_vocab.take(word_indices))
        rows.append(text_indices[matches])
        columns.append(feature_indices[word_indices[matches]])
    counts = CsrMatrix.counting(
        np.concatenate(rows), np.concatenate(columns), len(texts)
    )
    return replace(counts, values=np.ones_like(counts.values))


def _select_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select the features that are significantly more frequent in toxic texts, using a G-test."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()

    def count_documents(features: np.ndarray, mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(features))
        for chunk in _iter_chunks(texts.filter(mask)):
            np.add.at(counts, _vectorize_chunk(chunk, features).columns, 1.0)
        return counts

    def log_likelihood(counts: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(total, 1))
            for n in (counts, total - counts)
        )

    def g_statistic(
        toxic_counts: np.ndarray, clean_counts: np.ndarray | int
    ) -> np.ndarray:
        per_class_ll = log_likelihood(toxic_counts, n_toxic) + log_likelihood(
            clean_counts, n_clean
        )
        pooled_ll = log_likelihood(toxic_counts + clean_counts, len(is_toxic))
        return (
            2
            * (per_class_ll - pooled_ll)
            * (toxic_counts * n_clean > clean_counts * n_toxic)
        )

    toxic_hashes = (
        hashes
        for chunk in _iter_chunks(texts.filter(is_toxic))
        for hashes in _hash_word_features(chunk)[0]
    )
    candidates = np.sort(pa.chunked_array(list(toxic_hashes)).unique().to_numpy())
    toxic_counts = count_documents(candidates, is_toxic)
    can_reach_threshold = g_statistic(toxic_counts, 0) >= _MIN_FEATURE_SCORE
    candidates = candidates[can_reach_threshold]
    scores = g_statistic(
        toxic_counts[can_reach_threshold], count_documents(candidates, ~is_toxic)
    )
    top_indices = np.argsort(-scores, kind="stable")[:_MAX_FEATURES]
    return np.sort(candidates[top_indices[scores[top_indices] >= _MIN_FEATURE_SCORE]])
