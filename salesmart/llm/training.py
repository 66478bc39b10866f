"""Training utilities shared by both classifiers: bounded sampling, a CSR matrix and an optimizer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from salesmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    valid_text_bytes,
)
from salesmart.llm.texts import sizes_to_offsets, offsets_to_segment_ids

SCORE_SCHEMA = "score double, predicted int"


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size of a sample used for single-process training."""

    documents: int = 20_000
    text_bytes: int = 48 << 20


def sample_training_data(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, *extra_columns: Column
) -> pa.Table:
    """Randomly sample labelled documents with their full ``text``, ``label`` and ``extra_columns``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels and ids are ignored, multiple
    labels for a document are averaged, and documents are deduplicated. The sample and its order
    are deterministic and independent of partitioning.
    """
    doc_labels = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg(col("label").cast("double")).alias("label"))
    texts = docs.select(*document_key(), valid_text_bytes(), *extra_columns)
    sizes = texts.select(*DOCUMENT_KEY, length("text").alias("size"))
    candidates = (
        sizes.join(doc_labels, "doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), *DOCUMENT_KEY)
    )
    candidates = candidates.limit(limit.documents).toArrow()

    within_budget = []
    remaining_bytes = limit.text_bytes
    for size in candidates["size"].to_pylist():
        within_budget.append(size <= remaining_bytes)
        remaining_bytes -= size if within_budget[-1] else 0
    selected = candidates.filter(pa.array(within_budget, pa.bool_())).drop_columns(
        "size"
    )
    selected = docs.sparkSession.createDataFrame(
        selected, f"{DOCUMENT_KEY_SCHEMA}, label double"
    )
    sample = (
        texts.join(broadcast(selected), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .toArrow()
    )
    return sample.sort_by([(name, "ascending") for name in DOCUMENT_KEY])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logits_to_predictions(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert logits to the ``score`` and ``predicted`` columns of ``SCORE_SCHEMA``."""
    scores = sigmoid(logits)
    return scores, (scores >= 0.5).astype(np.int32)


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row matrix. Row ``i`` holds the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> CsrMatrix:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        cells, counts = np.unique(
            (rows << 32) | columns.astype(np.int64), return_counts=True
        )
        offsets = np.searchsorted(cells, np.arange(n_rows + 1) << 32)
        return cls(offsets, cells.astype(np.int32), counts.astype(np.float32))

    @classmethod
    def stacked(cls, blocks: Sequence[CsrMatrix]) -> CsrMatrix:
        return cls(
            sizes_to_offsets(
                np.concatenate([np.diff(block.bounds) for block in blocks])
            ),
            np.concatenate([block.columns for block in blocks]),
            np.concatenate([block.values for block in blocks]),
        )

    def take(self, rows: np.ndarray) -> CsrMatrix:
        offsets = sizes_to_offsets(np.diff(self.bounds)[rows])
        indices = (
            np.arange(offsets[-1])
            + (self.bounds[rows] - offsets[:-1])[offsets_to_segment_ids(offsets)]
        )
        return CsrMatrix(offsets, self.columns[indices], self.values[indices])

    def squared(self) -> CsrMatrix:
        return CsrMatrix(self.bounds, self.columns, self.values**2)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ weights``."""
        sums = np.zeros(len(self.bounds) - 1)
        is_nonempty = np.diff(self.bounds) > 0
        terms = self.values * weights.take(self.columns)
        sums[is_nonempty] = np.add.reduceat(terms, self.bounds[:-1][is_nonempty])
        return sums

    def transposed_times(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the matrix-vector product ``A.T @ weights``."""
        terms = self.values * np.repeat(weights, np.diff(self.bounds))
        return np.bincount(self.columns, terms, n_columns)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(self, parameters: np.ndarray, learning_rate: float, steps: int):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        m_hat = self._mean / (1 - 0.9**self._taken)
        v_hat = self._square / (1 - 0.99**self._taken)
        self._parameters -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
