"""Build a lattice of all SentencePiece segmentations of a batch of texts, with their probabilities.

A segmentation's probability is proportional to the product of its pieces' weights. Texts are split
into *units*, mostly words, at boundaries that no piece can span. Units are independent, so the
lattice is built once per distinct unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from salesmart.llm.texts import TextBuffer, sizes_to_offsets, offsets_to_segment_ids

# An edge is taken if a random uint32 is at most its threshold. This value marks a node's last edge.
_LAST_EDGE = 2**32 - 1


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes and log weight of each piece in a model, indexed by piece id."""

    surfaces: pa.Array
    log_weights: np.ndarray
    ordinary_ids: list[int]
    byte_ids: np.ndarray
    leading_space: bool

    @classmethod
    def parse(cls, model: bytes) -> Vocabulary:
        """Parse a model, which must have byte fallback so that any text can be encoded losslessly.

        A unigram model's scores are already log probabilities. A BPE model's scores only give the
        merge order, from which frequencies are estimated using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(processor.is_byte(byte_ids)):
            raise ValueError("the SentencePiece model has no byte fallback")
        checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ordinary_ids = [
            i for i in ids if not any(is_special(i) for is_special in checks)
        ]
        surfaces = {
            i: processor.id_to_piece(i).replace("▁", " ").encode() for i in ordinary_ids
        }
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}

        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            scores[np.setdiff1d(ids, ordinary_ids)] = -np.inf
            frequencies = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10)
            scores = np.log(frequencies / frequencies.sum())
        leading_space = processor.encode("a", out_type=str)[0].startswith("▁")
        surfaces_by_id = pa.array(
            [surfaces.get(i, b"") for i in ids], pa.large_binary()
        )
        return cls(
            surfaces_by_id, scores, ordinary_ids, np.array(byte_ids), leading_space
        )

    def prefixed(self, texts: TextBuffer) -> TextBuffer:
        """Prepend a space to each non-empty text if the model expects one."""
        if not self.leading_space:
            return texts
        non_empty = np.diff(texts.bounds) > 0
        data = np.insert(texts.data, texts.bounds[:-1][non_empty], ord(" "))
        return TextBuffer(data, texts.bounds + sizes_to_offsets(non_empty))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> TextBuffer:
        """Decode each sequence of ids delimited by ``bounds``. Control ids produce no text."""
        decoded = TextBuffer.of(self.surfaces.take(ids))
        offsets = decoded.bounds[bounds]
        has_prefix = (np.diff(offsets) > 0) & self.leading_space
        has_prefix[has_prefix] = decoded.data[offsets[:-1][has_prefix]] == ord(" ")
        return TextBuffer(
            np.delete(decoded.data, offsets[:-1][has_prefix]),
            offsets - sizes_to_offsets(has_prefix),
        )


class PieceMatcher:
    """A byte-level trie of the pieces, stored as lookup tables for vectorized traversal."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = vocabulary.surfaces.to_pylist()
        pieces = {surfaces[i]: i for i in vocabulary.ordinary_ids}
        # Non-leaf states are numbered first, so only they need a row in the transition table.
        stems = sorted({piece[:n] for piece in pieces for n in range(len(piece))})
        prefixes = [*stems, *sorted(pieces.keys() - set(stems))]
        state_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self.vocabulary = vocabulary
        self.sizes = np.array([len(surface) for surface in surfaces])
        self._n_stems = len(stems)
        self._piece = np.array(
            [*(pieces.get(prefix, -1) for prefix in prefixes), -1], np.int32
        )
        self._next = np.full(256 * len(stems), len(prefixes), np.int32)
        self._next[[256 * state_ids[p[:-1]] + p[-1] for p in prefixes[1:]]] = range(
            1, len(prefixes)
        )
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        self._joined[
            tuple(zip(*{prefix[-2:] for prefix in prefixes if len(prefix) > 1}))
        ] = True

    def units(self, texts: TextBuffer) -> TextBuffer:
        """Split texts between characters whose bytes are not adjacent in any piece."""
        byte_pairs = (texts.data[:-1].astype(np.uint16) << 8) | texts.data[1:]
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(byte_pairs)
        is_boundary[texts.bounds] = True
        return TextBuffer(texts.data, np.flatnonzero(is_boundary))

    def matches(
        self, data: np.ndarray, remaining: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the positions and ids of matching pieces, grouped by length, longest first.

        A piece must fit in the ``remaining`` bytes at its position. A character without a piece of
        its own uses byte fallback.
        """
        layers = []
        character_size = (
            1 + (data >= 0xC0).view(np.int8) + (data >= 0xE0) + (data >= 0xF0)
        )
        unknown = np.ones(len(data), bool)
        position = np.arange(len(data))
        state = np.zeros(len(data), np.int32)
        while len(position):
            state = self._next.take(256 * state + data[len(layers) :].take(position))
            piece = self._piece.take(state)
            matched = np.flatnonzero(piece >= 0)
            starts = position.take(matched)
            layers.append((starts, piece.take(matched)))
            unknown[starts.compress(character_size.take(starts) == len(layers))] = False
            active = np.flatnonzero(
                (state < self._n_stems) & (remaining.take(position) > len(layers))
            )
            position = position.take(active)
            state = state.take(active)
        return [
            *layers[::-1],
            (np.flatnonzero(unknown), self.vocabulary.byte_ids[data[unknown]]),
        ]


class Lattice:
    """A graph whose nodes are byte positions in distinct units and whose edges are matching pieces.

    A node's edges are stored contiguously, and its id is the index of its first edge; node 0 is the
    end of every unit. An edge's ``cost`` is the negative log probability of taking it from its
    node, marginalized over all paths to the end of the unit.
    """

    def __init__(self, matcher: PieceMatcher, texts: TextBuffer, alpha: float):
        units = matcher.units(texts)
        encoded = units.to_arrow().dictionary_encode()
        distinct = TextBuffer.of(encoded.dictionary)
        n_bytes = len(distinct.data)
        remaining = np.repeat(
            distinct.bounds[1:], np.diff(distinct.bounds)
        ) - np.arange(n_bytes)
        remaining = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
        layers = matcher.matches(distinct.data, remaining)
        out_degree = np.zeros(n_bytes, np.int16)
        for positions, _ in layers:
            out_degree[positions] += 1

        # Order nodes by distance from the end of the unit, as the backward pass requires.
        node_order = np.argsort(remaining, kind="stable")
        nodes = 1 + sizes_to_offsets(out_degree.take(node_order))
        next_edge = np.zeros(n_bytes + 1, np.int64)
        next_edge[node_order] = nodes[:-1]
        self._unit_starts = units.bounds[:-1]
        self._unit_nodes = next_edge.take(distinct.bounds).take(
            encoded.indices.to_numpy()
        )

        node_by_position = next_edge.astype(np.int32)
        node_by_position[distinct.bounds] = 0
        self.sizes = matcher.sizes
        self.piece, self.target = np.zeros((2, nodes[-1]), np.int32)
        for positions, pieces in layers:
            edges = next_edge.take(positions)
            self.piece[edges] = pieces
            self.target[edges] = node_by_position.take(
                positions + self.sizes[pieces[:1]]
            )
            next_edge[positions] = edges + 1

        self.cost = (-alpha * matcher.vocabulary.log_weights).take(self.piece)
        self._threshold = np.empty(len(self.piece), np.uint32)
        level_offsets = np.cumsum(np.bincount(remaining))
        total_cost = np.zeros(len(self.piece))
        for start, end in zip(level_offsets, level_offsets[1:]):
            self._normalize(nodes[start : end + 1], total_cost)

    def _normalize(self, nodes: np.ndarray, total_cost: np.ndarray) -> None:
        """Sum over the paths from ``nodes`` and normalize each node's edge probabilities.

        The target nodes must already have been processed.
        """
        edges = slice(nodes[0], nodes[-1])
        starts = nodes[:-1] - nodes[0]
        node = offsets_to_segment_ids(nodes)
        cost = self.cost[edges]
        cost += total_cost.take(self.target[edges])
        min_cost = cost.take(starts)
        np.minimum.at(min_cost, node, cost)
        total = min_cost - np.log(np.bincount(node, np.exp(min_cost[node] - cost)))
        total_cost[nodes[:-1]] = total
        cost -= total.take(node)
        # Each node's probabilities sum to 1, so the cumulative sum minus the node index is its CDF.
        self._threshold[edges] = np.clip(np.exp(-cost).cumsum() - node, 0, 1) * (
            _LAST_EDGE - 1
        )
        self._threshold[nodes[1:] - 1] = _LAST_EDGE

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``."""
        first = last = edge
        while first > 1 and self._threshold.item(first - 1) != _LAST_EDGE:
            first -= 1
        while self._threshold.item(last) != _LAST_EDGE:
            last += 1
        return range(first, last + 1)

    def draw(self, random_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through every unit, given 32 random bits for each byte of the texts.

        Returns the byte positions at which pieces start, in order, and their edges.
        """
        sampled_edges = np.zeros(len(random_bits), np.int32)
        position = self._unit_starts
        edge = self._unit_nodes.copy()
        while len(position):
            draws = random_bits.take(position)
            pending = np.flatnonzero(draws > self._threshold.take(edge))
            while len(pending):
                edge[pending] = next_edge = edge.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) > self._threshold.take(next_edge)
                )
            sampled_edges[position] = edge
            node = self.target.take(edge)
            active = np.flatnonzero(node > 0)
            position = position.take(active) + self.sizes.take(
                self.piece.take(edge.take(active))
            )
            edge = node.take(active).astype(np.int64)
        starts = np.flatnonzero(sampled_edges > 0)
        return starts, sampled_edges.take(starts).astype(np.int64)
