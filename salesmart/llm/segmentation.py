"""Sample distinct SentencePiece segmentations of full texts and decode them back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of
them without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). The noise
is drawn top-down in an A* search (Maddison et al., "A* Sampling", 2014). A hypothesis is a set of
segmentations, keyed by their maximum perturbed score. The lattice provides each set's total
probability, so the heuristic is exact and every expansion yields a sample.
"""

from __future__ import annotations

import heapq
import itertools
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from salesmart.llm.corpus import read_model_file, text_bytes, with_struct_fields
from salesmart.llm.lattice import Lattice, PieceMatcher, Vocabulary
from salesmart.llm.texts import (
    TextBuffer,
    sizes_to_offsets,
    to_list_array,
    apply_text_udf_with_setup,
)

_SEGMENTATION_SCHEMA = (
    "segmentations array<array<int>>, log_probabilities array<double>, "
    "inclusion_scores array<double>, round_trip boolean"
)

# Margin in nats. Double-precision Gumbel noise spans less than half of it, so a branch that is this
# much less likely than an earlier branch on the same path can never outscore it.
_PRUNING_MARGIN = 100.0


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``segmentations``: ``samples`` distinct piece id sequences per text, in sampling order.

    Piece weights are raised to the power ``alpha``; lower values give more varied samples. Also adds
    ``log_probabilities`` and ``inclusion_scores`` (the log probability of being sampled). Weighting
    each sample by the exponential of their difference makes sums over samples unbiased.
    ``round_trip`` is true if every sample decodes to the original text. Texts are not normalized.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so it is deterministic across
    retries and duplicate rows. A text with fewer than ``samples`` segmentations returns all of them;
    null or empty text returns only the empty segmentation. See ``corpus`` for other edge cases.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    vocabulary = _broadcast_vocabulary(docs.sparkSession, model_path)

    def setup_task() -> Callable:
        return partial(
            _sample_chunk, PieceMatcher(Vocabulary(**vocabulary.value)), samples, alpha
        )

    row_seed = xxhash64(lit(seed), col("doc_id").cast("long")).alias("seed")
    return with_struct_fields(
        docs,
        apply_text_udf_with_setup(
            setup_task, _SEGMENTATION_SCHEMA, text_bytes(), row_seed
        ),
    )


def decode_pieces(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text.

    A null array decodes to an empty string, null and control ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """
    vocabulary = _broadcast_vocabulary(spark, model_path)

    def decode(rows: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        texts = Vocabulary(**vocabulary.value).decode(
            rows.flatten().to_numpy(), offsets
        )
        return texts.to_arrow().cast(pa.binary())

    return make_valid_utf8(
        arrow_udf(decode, "binary")(array_compact(ids)).cast("string")
    )


def _broadcast_vocabulary(spark: SparkSession, model_path: str):
    """Broadcast the model's ``Vocabulary`` fields, which are about the size of the model file."""
    return spark.sparkContext.broadcast(
        vars(Vocabulary.parse(read_model_file(spark, model_path)))
    )


def _sample_chunk(
    matcher: PieceMatcher, samples: int, alpha: float, chunk: pa.RecordBatch
) -> tuple:
    originals = TextBuffer.of(chunk["text"])
    texts = matcher.vocabulary.prefixed(originals)
    lattice = Lattice(matcher, texts, alpha)
    searches = [
        _AStarSearch(lattice, seed % 2**64, samples)
        for seed in chunk["seed"].to_pylist()
    ]
    for _ in range(samples):
        noise = [
            search.noise(n)
            for search, n in zip(searches, np.diff(texts.bounds).tolist())
        ]
        starts, edges = lattice.draw(np.concatenate(noise))
        edge_offsets = starts.searchsorted(texts.bounds).tolist()
        for search, begin, end in zip(searches, edge_offsets, edge_offsets[1:]):
            search.expand(starts[begin:end], edges[begin:end])

    paths = [path for search in searches for path in search.paths]
    ids = lattice.piece.take(np.concatenate(paths))
    path_offsets = sizes_to_offsets(list(map(len, paths)))
    path_counts = [len(search.paths) for search in searches]
    expected = originals.to_arrow().take(np.repeat(np.arange(len(chunk)), path_counts))
    round_trip_ok = pc.equal(
        matcher.vocabulary.decode(ids, path_offsets).to_arrow(), expected
    )
    return (
        to_list_array(sizes_to_offsets(path_counts), to_list_array(path_offsets, ids)),
        [search.log_probabilities for search in searches],
        [search.inclusion_scores() for search in searches],
        np.logical_and.reduceat(
            round_trip_ok.to_numpy(False), sizes_to_offsets(path_counts)[:-1]
        ),
    )


class _Hypothesis(NamedTuple):
    """The set of paths that start with ``prefix`` and whose next edge is not in ``taken``."""

    minus_key: float
    serial: int
    prefix: np.ndarray
    taken: tuple[int, ...]


class _AStarSearch:
    """Gumbel-perturbed A* search over the segmentations of a single text."""

    def __init__(self, lattice: Lattice, seed: int, samples: int):
        self.paths: list[np.ndarray] = []
        self.log_probabilities: list[float] = []
        self._random = np.random.default_rng(seed)
        self._lattice = lattice
        self._samples = samples
        self._serials = itertools.count(1)
        self._agenda = [
            _Hypothesis(-self._random.gumbel(), 0, np.empty(0, np.int64), ())
        ]

    def noise(self, n: int) -> np.ndarray:
        return self._random.bit_generator.random_raw(n // 2 + 1).view(np.uint32)[:n]

    def expand(self, starts: np.ndarray, sampled_edges: np.ndarray) -> None:
        """Emit the best path of the top hypothesis and enqueue the branches off that path.

        The argmax of a set's perturbed scores is an ordinary sample from that set. After the unit
        where it branches, the path can therefore follow the fresh ``sampled_edges`` at ``starts``.
        """
        if not self._agenda:
            return
        parent = heapq.heappop(self._agenda)
        lattice, path = self._lattice, sampled_edges
        if parent.taken:
            head = np.concatenate(
                [parent.prefix, self._finish_unit(self._untaken(parent.taken))]
            )
            head_end = starts[0] + lattice.sizes.take(lattice.piece.take(head)).sum()
            path = np.concatenate(
                [head, sampled_edges[starts.searchsorted(head_end) :]]
            )
        cumulative_costs = lattice.cost.take(path).cumsum()
        self.paths.append(path)
        self.log_probabilities.append(-cumulative_costs.item(-1) if len(path) else 0.0)
        if len(path):
            self._queue_departures(parent, path, cumulative_costs)

    def inclusion_scores(self) -> list[float]:
        """Return the log probability that each sample's perturbed score exceeds the best remaining."""
        if not self._agenda:
            return [0.0] * len(self.paths)
        gaps = (score + self._agenda[0].minus_key for score in self.log_probabilities)
        return [
            g if g < -30 else math.log(-math.expm1(-math.exp(min(g, 30)))) for g in gaps
        ]

    def _queue_departures(
        self, parent: _Hypothesis, path: np.ndarray, cumulative_costs: np.ndarray
    ) -> None:
        """Enqueue the other paths in ``parent``, partitioned by where they branch off ``path``."""
        branch_index = len(parent.prefix)
        steps = slice(
            branch_index,
            cumulative_costs.searchsorted(
                cumulative_costs[branch_index] + _PRUNING_MARGIN
            )
            + 1,
        )
        costs = self._lattice.cost.take(path[steps])
        # Odds of branching at each step, i.e. of taking any other edge instead of the path's own.
        odds = np.expm1(costs)
        excluded_at_branch = (*parent.taken, path.item(branch_index))
        if parent.taken:
            odds[0] = sum(self._untaken(excluded_at_branch).values()) * math.exp(
                costs[0]
            )
        odds /= self._random.standard_exponential(len(odds))
        keys = (
            np.log(odds, out=np.full(len(odds), -np.inf), where=odds > 0)
            - cumulative_costs[steps]
        )

        # Only the best (remaining samples + 1) branches can ever reach the top of the priority queue.
        for step in keys.argsort()[len(self.paths) - self._samples - 1 :].tolist():
            if (key := keys.item(step)) > -math.inf:
                low, high = sorted((parent.minus_key, -key))
                truncated_minus_key = high + math.log1p(math.exp(low - high))
                excluded = (
                    (path.item(branch_index + step),) if step else excluded_at_branch
                )
                prefix = path[: branch_index + step]
                heapq.heappush(
                    self._agenda,
                    _Hypothesis(
                        truncated_minus_key, next(self._serials), prefix, excluded
                    ),
                )

    def _chances(self, edges: Iterable[int]) -> dict[int, float]:
        return {edge: math.exp(-self._lattice.cost.item(edge)) for edge in edges}

    def _untaken(self, taken: tuple[int, ...]) -> dict[int, float]:
        return self._chances(
            e for e in self._lattice.siblings(taken[0]) if e not in taken
        )

    def _finish_unit(self, edge_probs: dict[int, float]) -> list[int]:
        """Sample an edge weighted by ``edge_probs``, then keep sampling until the unit ends."""
        edges = []
        while True:
            cumulative_probs = list(itertools.accumulate(edge_probs.values()))
            edges.append(
                list(edge_probs)[
                    bisect_left(
                        cumulative_probs, self._random.random() * cumulative_probs[-1]
                    )
                ]
            )
            if not (node := self._lattice.target.item(edges[-1])):
                return edges
            edge_probs = self._chances(self._lattice.siblings(node))
