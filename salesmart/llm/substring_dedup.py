"""Remove word sequences that occur in an earlier document, using a window-doubling search.

A window of words can only be a duplicate if all shorter windows inside it are. Short windows are
therefore compared first, the corpus is pruned to the *passages* in which they all repeat, and only
those are searched at twice the length. The search stops when no candidates remain or the target
length is reached; any longer duplicate is already covered by windows of that length.

Passages are stored in numbered blocks. Each window is shuffled as a short key and its index in the
block, packed with the others in the same hash bucket. Duplicates within a block are resolved before
the shuffle, so a frequent phrase is sent to its bucket only once per block and document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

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
from salesmart.llm.texts import (
    HASH_MULTIPLIERS,
    TextBuffer,
    sizes_to_offsets,
    iter_chunks,
    find_segment_ids,
    offsets_to_segment_ids,
    apply_text_udf,
    find_true_runs,
    window_hashes,
)
from salesmart.session import shuffle_partitions
from salesmart.sources.scratch import ScratchTables, materialize

# ``index`` is the word offset of the passage within its block.
_PASSAGE_SCHEMA = f"{SPAN_SCHEMA}, block long, index int, text binary"
# Packed arrays with one entry per window. A cell without keys lists known duplicate windows.
_CELL_SCHEMA = pa.schema(
    dict.fromkeys(["bucket", "block"], pa.int64())
    | dict.fromkeys(["indices", "keys", "doc_ids"], pa.binary())
)
_MARK_SCHEMA = "block long, indices binary"

_BLOCK_BYTES = 1 << 21
_WINDOWS_PER_BUCKET = 1 << 19
_MIN_SETTLED_CELL = 2048


def remove_repeated_words(
    docs: DataFrame, window: int = 13, first_window: int = 4
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched
    against the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (the merged word
    ranges) and ``kept_text``, the remaining words joined by single spaces. The search starts at
    ``first_window`` words, which does not affect the result. Windows are compared by 128-bit hash.

    Rows with the same id, including duplicate rows, are not deduplicated against each other. A null
    or blank text has no words and yields an empty string; see ``corpus`` for other edge cases.
    """
    if min(window, first_window) < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(*document_key(), text_bytes())
    with ScratchTables() as scratch:
        passages = scratch.store(texts.mapInArrow(_encode_words, _PASSAGE_SCHEMA))
        for level in _levels(first_window, window):
            n_words = passages.agg(F.sum(col("end") - col("start"))).first()[0]
            if not n_words:
                break
            n_buckets = max(
                shuffle_partitions(docs.sparkSession), n_words // _WINDOWS_PER_BUCKET
            )
            duplicates = scratch.store(level.repeated_windows(passages, n_buckets))
            passages = scratch.store(
                level.survivors(passages, duplicates), replacing=[passages, duplicates]
            )
        spans = materialize(collect_document_spans(passages))

    schema = f"n_words long, n_removed long, removed_spans {SPAN_ARRAY_TYPE}, kept_text string"
    return join_document_results(
        docs,
        spans,
        lambda matched: apply_text_udf(
            _remove_word_spans, schema, text_bytes(), matched["spans"].alias("spans")
        ),
    )


def _levels(length: int, window: int) -> Iterator[_SearchLevel]:
    while length < window:
        yield _SearchLevel(length, next_length=min(2 * length, window), decides=False)
        length *= 2
    yield _SearchLevel(window, next_length=window, decides=True)


@dataclass(frozen=True)
class _SearchLevel:
    """One pass of the duplicate search, at a fixed window length.

    The final level (``decides``) flags windows that also occur in a document with a smaller id.
    Earlier levels flag any repeated window and use short keys, since false positives are cheap.
    """

    length: int
    next_length: int
    decides: bool

    def repeated_windows(self, passages: DataFrame, n_buckets: int) -> DataFrame:
        def partition_windows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, 8 * _BLOCK_BYTES):
                bounds = [
                    *np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1)),
                    len(batch),
                ]
                for start, end in zip(bounds, bounds[1:]):
                    yield self._cells(batch[start:end], n_buckets)

        by_bucket = passages.mapInArrow(
            partition_windows, from_arrow_schema(_CELL_SCHEMA)
        ).groupBy("bucket")
        return by_bucket.applyInArrow(lambda cells: self._marks(cells), _MARK_SCHEMA)

    def survivors(self, passages: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Return the runs of duplicate windows long enough to hold a window of the next length."""
        by_block = passages.groupBy("block").cogroup(duplicates.groupBy("block"))
        return by_block.applyInArrow(
            lambda left, right: self._narrow(left, right), _PASSAGE_SCHEMA
        )

    def _judge(
        self, keys: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the local duplicates and of the representatives to compare globally."""
        key_type = pa.binary(keys.itemsize * keys.shape[1])
        key_array = pa.Array.from_buffers(
            key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
        )
        group_ids = key_array.dictionary_encode().indices.to_numpy()
        rank = doc_ids if self.decides else np.arange(len(keys))
        min_rank = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(min_rank, group_ids, rank)
        is_first = rank == min_rank[group_ids]
        return (
            ~is_first if self.decides else np.bincount(group_ids)[group_ids] > 1
        ), is_first

    def _cells(self, passages: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
        """Hash-partition the windows of a batch of passages from one block into buckets."""
        words, bounds = TextBuffer.of(passages["text"]).words()
        passage_idx = offsets_to_segment_ids(bounds)
        starts = np.flatnonzero(
            np.arange(len(words)) + self.length <= bounds[passage_idx + 1]
        )
        passage_idx = passage_idx[starts]
        indices = (
            starts + (passages["index"].to_numpy() - bounds[:-1])[passage_idx]
        ).astype(np.int32)
        doc_ids = passages["doc_id"].to_numpy()[passage_idx]

        word_hashes = words.hashes()
        multipliers = HASH_MULTIPLIERS if self.decides else HASH_MULTIPLIERS[:1]
        hashes = np.stack(
            [window_hashes(word_hashes, self.length, m)[starts] for m in multipliers], 1
        )
        # Compare full hashes here: a window may only represent others in the same bucket.
        is_duplicate, is_first = self._judge(hashes, doc_ids)

        keys = hashes if self.decides else hashes.astype(np.uint32)
        bucket_ids = (hashes[:, 0] >> np.uint64(32)).astype(np.uint32) % n_buckets
        shuffle_idx = np.flatnonzero(is_first)
        shuffle_idx = shuffle_idx[np.argsort(bucket_ids[shuffle_idx])]
        buckets, sizes = np.unique(bucket_ids[shuffle_idx], return_counts=True)
        cell_bounds = sizes_to_offsets(sizes)
        block_id = passages["block"][0].as_py()
        packed_ids = (
            _pack_slices(doc_ids[shuffle_idx], cell_bounds)
            if self.decides
            else [b""] * len(buckets)
        )
        # Any bucket can forward known duplicates, so spread them across the buckets already in use.
        duplicates = indices[is_duplicate]
        n_splits = min(len(buckets), len(duplicates) // _MIN_SETTLED_CELL + 1)
        packed_duplicates = _pack_slices(
            duplicates, np.linspace(0, len(duplicates), n_splits + 1).astype(np.int64)
        )
        return pa.record_batch(
            {
                "bucket": [
                    *buckets.tolist(),
                    *np.roll(buckets, hash((block_id,)))[:n_splits].tolist(),
                ],
                "block": [block_id] * (len(buckets) + n_splits),
                "indices": _pack_slices(indices[shuffle_idx], cell_bounds)
                + packed_duplicates,
                "keys": _pack_slices(keys[shuffle_idx], cell_bounds) + [b""] * n_splits,
                "doc_ids": packed_ids + [b""] * n_splits,
            },
            _CELL_SCHEMA,
        )

    def _marks(self, cells: pa.Table) -> pa.Table:
        """Compare the windows in a bucket and return the duplicate indices for each block."""
        indices, keys, doc_ids = (
            _column_as_texts(cells, name) for name in ("indices", "keys", "doc_ids")
        )
        bounds = indices.bounds // 4
        is_duplicate = np.repeat(np.diff(keys.bounds) == 0, np.diff(bounds))
        key_rows = keys.data.reshape(-1, 16 if self.decides else 4)
        is_duplicate[~is_duplicate], _ = self._judge(
            key_rows, doc_ids.data.view(np.int64)
        )
        duplicate_bounds = sizes_to_offsets(is_duplicate)[bounds]
        packed = TextBuffer(
            indices.data.view(np.int32)[is_duplicate].view(np.uint8),
            4 * duplicate_bounds,
        )
        duplicates = pa.table(
            {"block": cells["block"], "indices": packed.to_arrow().cast(pa.binary())}
        )
        return duplicates.filter(np.diff(duplicate_bounds) > 0)

    def _narrow(self, passages: pa.Table, duplicates: pa.Table) -> pa.Table:
        passages = passages.sort_by("index")
        words, bounds = _column_as_texts(passages, "text").words()
        block_offsets = passages["index"].to_numpy()
        doc_offsets = passages["start"].to_numpy()
        indices = np.sort(_column_as_texts(duplicates, "indices").data.view(np.int32))
        passage_idx = find_segment_ids(block_offsets, indices)

        # Pad each passage with one unused position so that runs cannot cross passage boundaries.
        padded_bounds = bounds + np.arange(len(bounds))
        is_duplicate = np.zeros(padded_bounds[-1], bool)
        is_duplicate[
            padded_bounds[passage_idx] + indices - block_offsets[passage_idx]
        ] = True
        starts, ends = find_true_runs(is_duplicate)
        sizes = ends - starts + self.length - 1
        starts = starts[sizes >= self.next_length]
        sizes = sizes[sizes >= self.next_length]

        passage_idx = find_segment_ids(padded_bounds, starts)
        run_offsets = starts - padded_bounds[passage_idx]
        word_idx = bounds[passage_idx] + run_offsets
        texts = words.slices(words.bounds[word_idx], words.bounds[word_idx + sizes])
        start = doc_offsets[passage_idx] + run_offsets
        positions = {
            "start": start,
            "end": start + sizes,
            "index": block_offsets[passage_idx] + run_offsets,
        }
        return pa.table(
            {
                name: passages[name].take(passage_idx)
                for name in (*DOCUMENT_KEY, "block")
            }
            | {name: pos.astype(np.int32) for name, pos in positions.items()}
            | {"text": pa.array(texts, pa.binary())}
        )


def _encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one passage per non-blank document, assigning a block id to each chunk of documents."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, chunk in enumerate(
        iter_chunks(batches, _BLOCK_BYTES), first_block_id
    ):
        bounds = TextBuffer.of(chunk["text"]).words()[1].astype(np.int32)
        passages = {name: chunk[name] for name in DOCUMENT_KEY} | {
            "start": np.zeros(len(chunk), np.int32),
            "end": np.diff(bounds),
            "block": np.full(len(chunk), block_id),
            "index": bounds[:-1],
            "text": chunk["text"],
        }
        yield pa.record_batch(passages).filter(np.diff(bounds) > 0)


def _column_as_texts(rows: pa.Table, name: str) -> TextBuffer:
    return TextBuffer.of(rows[name].combine_chunks())


def _pack_slices(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]


def _remove_word_spans(chunk: pa.RecordBatch) -> tuple:
    words, bounds = TextBuffer.of(chunk["text"]).words()
    spans, n_removed, keep_mask = merge_spans(chunk["spans"], bounds)
    n_words = np.diff(bounds)
    kept_words = TextBuffer.of(words.to_arrow().filter(keep_mask))
    text_bounds = kept_words.bounds[sizes_to_offsets(n_words - n_removed)]
    texts = kept_words.slices(
        text_bounds[:-1], np.maximum(text_bounds[:-1], text_bounds[1:] - 1)
    )
    return n_words, n_removed, spans, pa.array(texts, pa.binary()).view(pa.string())
