"""Score document quality with a factorization machine (Rendle, 2010).

The features are hashed words, structural text statistics and optional metadata columns. Each
feature has a linear weight and a short latent factor vector, and each pair of features interacts
through the dot product of their vectors. The pairwise terms add up to
(sum(v * x)^2 - sum((v * x)^2)) / 2, so scoring a document is linear in its number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, col, lit, pmod, rint, xxhash64
from pyspark.sql.types import NumericType

from salesmart.llm.corpus import (
    valid_text_bytes,
    filter_evaluating_once,
    with_struct_fields,
)
from salesmart.llm.texts import (
    TextBuffer,
    iter_chunks,
    offsets_to_segment_ids,
    apply_text_udf,
    window_hashes,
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

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_REPEAT_WINDOWS = (1, 3)
_N_STATISTICS = len(_BYTE_CLASSES) + len(_REPEAT_WINDOWS) + 3

# Each statistic is interpolated between its two nearest knots, so its effect can be nonlinear.
_N_KNOTS = 16
_WORD_BUCKETS = 1 << 14
_METADATA_BUCKETS = 1 << 10
_N_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _N_STATISTICS * _N_KNOTS

_TRAINING_STEPS = 600
_BATCH_SIZE = 128
_LEARNING_RATE = 0.03
# Precisions of the Gaussian priors (L2 regularization) on the weights and factors.
_WEIGHT_PRIOR = 1.0
_FACTOR_PRIOR = 20.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine.

    ``factors`` has one row per latent dimension. The last element of ``weights`` is the bias.
    """

    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

        Null and empty texts are treated the same and scored on their statistics and metadata. Null
        metadata is treated as a regular value. See ``corpus`` for other edge cases.
        """
        return with_struct_fields(docs, self._verdict(docs))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to have label 1, with their columns unchanged."""
        return filter_evaluating_once(docs, self._verdict(docs)["predicted"] == 1)

    def logits(self, features: CsrMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and its factor sums, which are reused for the gradient."""
        factor_sums = np.array([features.times(factor) for factor in self.factors])
        sum_of_squares = features.squared().times((self.factors**2).sum(axis=0))
        interactions = (
            sum(factor_sum**2 for factor_sum in factor_sums) - sum_of_squares
        ) / 2
        return (
            self.weights[-1] + features.times(self.weights) + interactions,
            factor_sums,
        )

    def _verdict(self, docs: DataFrame) -> Column:
        def score_chunk(chunk: pa.RecordBatch) -> tuple:
            return logits_to_predictions(self.logits(_extract_features(chunk))[0])

        metadata = _metadata_buckets(docs, self.metadata)
        return apply_text_udf(score_chunk, SCORE_SCHEMA, valid_text_bytes(), metadata)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    limit: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> QualityModel:
    """Fit a factorization machine on a sample of the labeled documents, capped by ``limit``.

    ``metadata`` lists extra feature columns; numeric values are bucketed by order of magnitude.
    See ``sample_training_data`` for how labels are handled. With no labels, every score is 0.5, so
    all documents are kept.
    """
    sample = sample_training_data(
        docs, labels, limit, _metadata_buckets(docs, metadata)
    )
    model = QualityModel(
        np.zeros(_N_FEATURES + 1), np.zeros((rank, _N_FEATURES)), tuple(metadata)
    )
    if len(sample):
        features = CsrMatrix.stacked(
            [_extract_features(chunk) for chunk in iter_chunks(sample.to_batches())]
        )
        _run_gradient_descent(
            model, features, sample["label"].to_numpy(), np.random.default_rng(seed)
        )
    return model


def _run_gradient_descent(
    model: QualityModel,
    features: CsrMatrix,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize the regularized logistic loss on random mini-batches, updating ``model`` in place."""
    weights, factors = model.weights, model.factors
    factors += rng.normal(0, 0.01, factors.shape)
    update_weights, update_factors = (
        Adam(p, _LEARNING_RATE, _TRAINING_STEPS).step for p in (weights, factors)
    )
    for _ in range(_TRAINING_STEPS):
        indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = features.take(indices)
        logits, factor_sums = model.logits(batch)
        errors = (sigmoid(logits) - labels[indices]) / _BATCH_SIZE
        weight_grad = np.append(
            batch.transposed_times(errors, _N_FEATURES), errors.sum()
        )
        factor_grad = np.array(
            [batch.transposed_times(errors * s, _N_FEATURES) for s in factor_sums]
        )
        factor_grad -= factors * batch.squared().transposed_times(errors, _N_FEATURES)
        update_weights(weight_grad + _WEIGHT_PRIOR / len(labels) * weights)
        update_factors(factor_grad + _FACTOR_PRIOR / len(labels) * factors)


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    def hash_to_bucket(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        return pmod(xxhash64(lit(name), value), _METADATA_BUCKETS)

    return array(*map(hash_to_bucket, columns)).cast("array<long>").alias("metadata")


def _extract_features(chunk: pa.RecordBatch) -> CsrMatrix:
    """Build the sparse feature matrix for a chunk of documents.

    Each row holds the square roots of the relative word frequencies, then one entry per metadata
    column, then the text statistics.
    """
    texts = TextBuffer.of(chunk["text"])
    words, word_offsets = texts.words()
    hashes = words.hashes()
    word_counts = CsrMatrix.counting(
        offsets_to_segment_ids(word_offsets), hashes % _WORD_BUCKETS, len(texts)
    )
    sqrt_freqs = np.sqrt(
        word_counts.values
        / np.repeat(np.diff(word_offsets), np.diff(word_counts.bounds)),
        dtype=np.float32,
    )

    metadata = _WORD_BUCKETS + chunk["metadata"].flatten().to_numpy().reshape(
        len(texts), -1
    )
    scaled_stats = _compute_text_statistics(texts, hashes, word_offsets) * (
        _N_KNOTS - 1
    )
    lower_knots = np.minimum(scaled_stats.astype(np.int64), _N_KNOTS - 2)
    knot_columns = (
        _WORD_BUCKETS
        + _METADATA_BUCKETS
        + _N_KNOTS * np.arange(_N_STATISTICS)
        + lower_knots
    )
    columns = np.hstack([metadata, knot_columns, knot_columns + 1])
    values = np.hstack(
        [
            np.ones(metadata.shape),
            lower_knots + 1 - scaled_stats,
            scaled_stats - lower_knots,
        ]
    )

    row_ends = np.repeat(word_counts.bounds[1:], columns.shape[1])
    return CsrMatrix(
        word_counts.bounds + columns.shape[1] * np.arange(len(texts) + 1),
        np.insert(word_counts.columns, row_ends, columns.ravel()),
        np.insert(sqrt_freqs, row_ends, values.ravel()),
    )


def _compute_text_statistics(
    texts: TextBuffer, word_hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for each text, scaled to [0, 1]."""
    n_bytes = np.maximum(np.diff(texts.bounds), 1)
    n_words = np.diff(word_offsets)
    text_ids = offsets_to_segment_ids(word_offsets)

    def byte_fraction(byte_class: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            np.isin(np.arange(256), list(byte_class)).take(texts.data)
        )
        return np.diff(positions.searchsorted(texts.bounds)) / n_bytes

    def word_fraction(matched_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_ids, minlength=len(texts)) / np.maximum(
            n_words, 1
        )

    def repeated_ngram_fraction(width: int) -> np.ndarray:
        starts = np.flatnonzero(
            np.arange(len(text_ids)) + width <= word_offsets[text_ids + 1]
        )
        hashes = window_hashes(word_hashes, width)[starts] >> np.uint64(24)
        sorted_keys = np.sort((text_ids[starts] << 40) | hashes.view(np.int64))
        return word_fraction(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40)

    is_adjacent_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    fractions = [
        *map(byte_fraction, _BYTE_CLASSES),
        *map(repeated_ngram_fraction, _REPEAT_WINDOWS),
        word_fraction(text_ids[1:][is_adjacent_repeat]),
    ]
    word_density = np.minimum(3 * n_words / n_bytes, 1)
    log_length = np.minimum(np.log2(n_words + 1) / 15, 1)
    return np.column_stack([*np.sqrt(fractions), word_density, log_length])
