"""Remove long duplicate byte sequences using a sparse suffix array.

A *window* is a substring of length ``min_bytes``. Its *anchor* (minimizer) is the short substring
with the minimum hash, so equal windows always have the same anchor at the same offset. Consecutive
windows that share an anchor form a *piece*.

1. Count the anchors. Only pieces whose anchor occurs more than once are extracted and shuffled.
2. Partition the pieces by anchor. Each task sorts the suffixes that start at the anchor and those
   of the reversed text before it. A window is a duplicate if it has a long enough common prefix
   with the same other piece in both directions.
3. Process skewed anchors, such as those in boilerplate, in slices of the suffix order. A slice
   resolves every window that cannot have duplicates outside it. One representative of each other
   window moves on to slices of the reversed order, and the few still unresolved there are counted.

Hashes are only used for partitioning and sorting. Everything removed is verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnull,
    reverse,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
)

from salesmart.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_bytes,
    join_document_results,
)
from salesmart.llm.spans import (
    SPAN_ARRAY_TYPE,
    SPAN_SCHEMA,
    merge_spans,
    collect_document_spans,
)
from salesmart.llm.suffix_sort import sort_suffixes
from salesmart.llm.texts import (
    TextBuffer,
    sizes_to_offsets,
    iter_chunks,
    find_segment_ids,
    slice_by_size,
    apply_text_udf,
    rolling_reduce,
    find_true_runs,
    window_hashes,
)
from salesmart.operators.frames import union_all
from salesmart.operators.spread import with_group_size
from salesmart.sources.scratch import ScratchTables, materialize

# ``anchor`` is an offset in the document. A null ``body`` marks the whole piece as a duplicate.
_ANCHORED_SPAN_SCHEMA = f"{SPAN_SCHEMA}, anchor int, key long"
_PIECE_SCHEMA = f"{_ANCHORED_SPAN_SCHEMA}, body binary"
_COUNTED_PIECE_SCHEMA = f"{_ANCHORED_SPAN_SCHEMA}, crowd long, body binary"
_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]

_SCAN_BYTES = 1 << 17
_SORT_BYTES = 1 << 21
_FORWARD, _BACKWARD = "forward", "backward"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, max_group: int = 2048
) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span two, and are matched against the original input. Adds ``n_bytes``, ``n_removed``,
    ``removed_spans`` (the merged byte ranges) and ``kept_bytes``, which may hold partial characters.

    Duplicate rows count as separate occurrences. Nothing is removed from null, empty or short
    texts; see ``corpus`` for other edge cases. ``max_group`` limits the number of suffixes sorted
    together and does not affect the result.
    """
    schema = f"n_bytes long, n_removed long, removed_spans {SPAN_ARRAY_TYPE}, kept_bytes binary"
    return join_document_results(
        docs,
        find_repeated_spans(docs, min_bytes, max_group),
        lambda matched: apply_text_udf(
            _remove_byte_spans, schema, text_bytes(), matched["spans"].alias("spans")
        ),
    )


def strip_repeated_text(
    docs: DataFrame, min_bytes: int = 200, max_group: int = 2048
) -> DataFrame:
    """Like ``remove_repeated_bytes``, but overwrite ``text`` instead of adding columns.

    A character is removed if any of its bytes is, so texts stay valid UTF-8. Nulls are preserved.
    """

    def rewrite_text(matched: Column) -> Column:
        inputs = [
            text_bytes(),
            matched["spans"].alias("spans"),
            isnull("text").alias("missing"),
        ]
        return apply_text_udf(_remove_character_spans, "text string", *inputs)

    return join_document_results(
        docs, find_repeated_spans(docs, min_bytes, max_group), rewrite_text
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int, max_group: int) -> DataFrame:
    """Return byte ranges (``spans``) covering exactly the duplicates in each affected document."""
    if min(min_bytes, max_group) < 1:
        raise ValueError("min_bytes and max_group must be at least 1")
    texts = docs.select(*document_key(), text_bytes())
    is_resolved = isnull("body")
    is_hot_key = col("crowd") > max_group
    with ScratchTables() as scratch:
        pieces = _find_candidate_pieces(texts, min_bytes, scratch)
        results = [
            pieces,
            _compare_key_groups(pieces.where(~is_resolved & ~is_hot_key), min_bytes),
        ]
        unresolved = pieces.where(~is_resolved & is_hot_key)
        for direction in (_FORWARD, _BACKWARD):
            results.append(
                scratch.store(
                    _compare_sorted_slices(unresolved, min_bytes, max_group, direction)
                )
            )
            unresolved = results[-1].where(~is_resolved)
        spans = [df.where(is_resolved).select(*_SPAN_COLUMNS) for df in results]
        spans.append(_find_duplicate_windows(unresolved, min_bytes))
        return materialize(collect_document_spans(union_all(spans)))


def _count_anchor_offsets(min_bytes: int) -> int:
    """Count the possible anchor offsets in a window; an anchor is a sixth of the window length."""
    return min_bytes - max(1, min_bytes // 6) + 1


def _find_candidate_pieces(
    texts: DataFrame, min_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return the pieces whose key occurs more than once, with the key's count as ``crowd``."""
    anchored = scratch.store(
        texts.mapInArrow(partial(_find_anchors, min_bytes), _ANCHORED_SPAN_SCHEMA)
    )
    key_counts = (
        anchored.groupBy("key").agg(count("*").alias("crowd")).where(col("crowd") > 1)
    )
    # Materialize the counts so the join reads a plain shuffle, where Spark can split skewed keys.
    key_counts = scratch.store(key_counts)
    piece_array = sort_array(
        collect_set(struct("start", "end", "anchor", "key", "crowd"))
    )
    candidates = (
        anchored.join(key_counts, "key")
        .groupBy(*DOCUMENT_KEY)
        .agg(piece_array.alias("pieces"))
    )
    candidates = scratch.store(candidates, replacing=[anchored, key_counts])
    pieces = texts.join(candidates, DOCUMENT_KEY).mapInArrow(
        _extract_piece_bytes, _COUNTED_PIECE_SCHEMA
    )
    return scratch.store(pieces, replacing=[candidates])


def _find_anchors(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_offsets = _count_anchor_offsets(min_bytes)
    for chunk in iter_chunks(batches, _SCAN_BYTES):
        texts = TextBuffer.of(chunk["text"])
        if len(texts.data) < min_bytes:
            continue
        hashes = window_hashes(texts.data, min_bytes - n_offsets + 1)
        sort_keys = (hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
        anchors = rolling_reduce(sort_keys, n_offsets, np.minimum).astype(np.uint32)

        is_piece_start = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        for boundary in (texts.bounds, texts.bounds - min_bytes + 1):
            is_piece_start[np.clip(boundary, 0, len(anchors))] = True
        piece_bounds = np.flatnonzero(is_piece_start)
        starts = piece_bounds[:-1]
        ends = piece_bounds[1:] - 1 + min_bytes
        text_idx = find_segment_ids(texts.bounds, starts)
        in_bounds = ends <= texts.bounds[text_idx + 1]
        text_idx, starts, ends = text_idx[in_bounds], starts[in_bounds], ends[in_bounds]

        positions = {"start": starts, "end": ends, "anchor": anchors[starts]}
        yield pa.record_batch(
            {name: chunk[name].take(text_idx) for name in DOCUMENT_KEY}
            | {
                name: (pos - texts.bounds[text_idx]).astype(np.int32)
                for name, pos in positions.items()
            }
            | {"key": hashes[anchors[starts]].view(np.int64)}
        )


def _extract_piece_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract piece bodies in bounded batches, since periodic text yields one piece per period."""
    for chunk in iter_chunks(batches):
        texts, piece_structs = TextBuffer.of(chunk["text"]), chunk["pieces"].flatten()
        text_idx = np.repeat(
            np.arange(len(chunk)), chunk["pieces"].value_lengths().to_numpy()
        )
        columns = [
            *chunk.select(DOCUMENT_KEY).take(text_idx).columns,
            *piece_structs.flatten(),
        ]
        pieces = pa.record_batch(columns, [*DOCUMENT_KEY, *piece_structs.type.names])
        starts, ends = (
            texts.bounds[text_idx] + pieces[name].to_numpy()
            for name in ("start", "end")
        )
        for row_slice in slice_by_size(ends - starts, _SORT_BYTES):
            yield from _deduplicate_pieces(
                pieces[row_slice], texts.slices(starts[row_slice], ends[row_slice])
            )


def _deduplicate_pieces(
    pieces: pa.RecordBatch, bodies: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Mark pieces with equal bodies as duplicates, keeping one per body for further comparison."""
    encoded = pa.array(bodies, pa.binary()).dictionary_encode()
    body_ids = encoded.indices.to_numpy()
    _, first_idx, counts = np.unique(body_ids, return_index=True, return_counts=True)
    duplicates = pieces.filter(counts[body_ids] > 1)
    yield pieces.take(first_idx).append_column("body", encoded.dictionary)
    yield duplicates.append_column("body", pa.nulls(len(duplicates), pa.binary()))


def _compare_key_groups(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Compare all pieces with the same key in a single task, resolving all their windows."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, max(1, _SORT_BYTES // min_bytes)):
            yield from _compare_windows(batch, min_bytes, sliced=None)

    return (
        pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(compare_partition, _PIECE_SCHEMA)
    )


def _compare_sorted_slices(
    pieces: DataFrame, min_bytes: int, slice_size: int, direction: str
) -> DataFrame:
    """Compare pieces in slices of ``slice_size``, sorted by the text on one side of the anchor."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), slice_size):
                yield from _compare_windows(
                    batch[start : start + slice_size], min_bytes, direction
                )

    anchor_offset = col("anchor") - col("start")
    sort_keys = {
        _FORWARD: substr("body", anchor_offset + 1),
        _BACKWARD: reverse(F.hex(substring("body", 1, anchor_offset))),
    }
    sort_columns = ["key", sort_keys[direction], *_SPAN_COLUMNS]
    sorted_pieces = pieces.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_pieces.mapInArrow(compare_partition, _PIECE_SCHEMA)


def _find_duplicate_windows(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Explode pieces into windows and return the spans of those that occur more than once."""
    pos = col("at")
    starts = explode(sequence("start", col("end") - min_bytes))
    windows = pieces.withColumn("at", starts).select(
        struct(*DOCUMENT_KEY, pos.alias("start"), (pos + min_bytes).alias("end")).alias(
            "span"
        ),
        substring("body", pos - col("start") + 1, min_bytes).alias("window"),
    )
    return (
        with_group_size(windows, "window", "span", "copies")
        .where("copies > 1")
        .select("span.*")
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``batch_size`` rows without splitting a key."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch[start : start + batch_size]])
            keys = combined["key"].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
    yield from pending


def _compare_windows(
    pieces: pa.RecordBatch, min_bytes: int, sliced: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate windows as resolved, then one representative of each unresolved window.

    If the pieces are a slice of a sort order, ``sliced`` is its direction. A window is unresolved
    if it matches the first or last piece in that direction, as an adjacent slice may also hold it.
    """
    start, end, anchor, key = (
        pieces[c].to_numpy() for c in ("start", "end", "anchor", "key")
    )
    group_bounds = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
    bodies = TextBuffer.of(pieces["body"])
    # A row may extend past its piece. That affects its sort position, but no window reads that far.
    strings = sliding_window_view(np.pad(bodies.data, min_bytes), min_bytes)
    anchor_pos = bodies.bounds[:-1] + anchor - start
    forward = sort_suffixes(strings[anchor_pos + min_bytes], group_bounds)
    backward = sort_suffixes(strings[anchor_pos, ::-1], group_bounds)

    n_offsets = _count_anchor_offsets(min_bytes)
    is_duplicate, is_unresolved = np.zeros((2, len(pieces), n_offsets + 1), bool)
    for offset in range(n_offsets):
        piece_idx = np.flatnonzero(
            (anchor - offset >= start) & (anchor - offset + min_bytes <= end)
        )
        left = _prefix_classes(*backward, offset)
        right = _prefix_classes(*forward, min_bytes - offset)
        window_ids = (left * (len(pieces) + 1) + right)[piece_idx]
        order = np.argsort(window_ids)
        piece_idx = piece_idx[order]
        is_new = np.diff(window_ids[order], prepend=-1, append=-1) != 0
        is_duplicate[piece_idx, offset] = ~(is_new[:-1] & is_new[1:])
        if sliced:
            classes = right if sliced == _FORWARD else left
            first_idx = piece_idx[is_new[:-1]]
            is_unresolved[first_idx, offset] = (classes[first_idx] == classes[0]) | (
                classes[first_idx] == classes[-1]
            )

    yield _merge_window_runs(pieces, is_duplicate, min_bytes, with_bodies=False)
    yield _merge_window_runs(pieces, is_unresolved, min_bytes, with_bodies=True)


def _merge_window_runs(
    pieces: pa.RecordBatch, mask: np.ndarray, min_bytes: int, with_bodies: bool
) -> pa.RecordBatch:
    """Build a sub-piece from each run in ``mask`` (one row per piece, one column per offset)."""
    run_starts, run_ends = find_true_runs(mask.ravel())
    piece_idx, offset = np.divmod(run_starts, mask.shape[1])
    last_window = pieces["anchor"].to_numpy()[piece_idx] - offset
    start = last_window - (run_ends - run_starts) + 1
    end = last_window + min_bytes
    bodies = TextBuffer.of(pieces["body"])
    base_offset = bodies.bounds[piece_idx] - pieces["start"].to_numpy()[piece_idx]
    body = (
        bodies.slices(base_offset + start, base_offset + end)
        if with_bodies
        else [None] * len(piece_idx)
    )
    return pa.record_batch(
        {name: pieces[name].take(piece_idx) for name in DOCUMENT_KEY}
        | {"start": start.astype(np.int32), "end": end.astype(np.int32)}
        | {name: pieces[name].take(piece_idx) for name in ("anchor", "key")}
        | {"body": pa.array(body, pa.binary())}
    )


def _prefix_classes(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
    """Assign the same class id to suffixes in a group that share their first ``length`` bytes."""
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(lcp < length)
    return classes


def _remove_byte_spans(chunk: pa.RecordBatch) -> tuple:
    texts = TextBuffer.of(chunk["text"])
    spans, n_removed, keep_mask = merge_spans(chunk["spans"], texts.bounds)
    n_bytes = np.diff(texts.bounds)
    kept_bytes = TextBuffer(
        texts.data[keep_mask], sizes_to_offsets(n_bytes - n_removed)
    )
    return n_bytes, n_removed, spans, kept_bytes.to_arrow()


def _remove_character_spans(chunk: pa.RecordBatch) -> tuple:
    texts = TextBuffer.of(chunk["text"])
    _, _, keep_mask = merge_spans(chunk["spans"], texts.bounds)
    continuation_idx = np.setdiff1d(
        np.flatnonzero((texts.data & 0xC0) == 0x80), texts.bounds
    )
    for _ in range(3):  # A UTF-8 character has at most three continuation bytes.
        keep_mask[continuation_idx] &= keep_mask[continuation_idx - 1]
        keep_mask[continuation_idx - 1] &= keep_mask[continuation_idx]
    kept_bytes = TextBuffer(
        texts.data[keep_mask], sizes_to_offsets(keep_mask)[texts.bounds]
    ).to_arrow()
    nullable_idx = pa.array(
        np.arange(len(chunk)), mask=chunk["missing"].to_numpy(False)
    )
    return (kept_bytes.view(pa.large_string()).take(nullable_idx),)
