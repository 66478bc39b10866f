"""Collect and merge the document spans to remove, as half-open byte or word ranges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from salesmart.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA
from salesmart.llm.texts import to_list_array

SPAN_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, end int"
SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"


def collect_document_spans(spans: DataFrame) -> DataFrame:
    """Collect ``SPAN_SCHEMA`` rows into one ``spans`` array per document, bounded by its length."""
    return spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def merge_spans(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within concatenated texts delimited by ``bounds``.

    Returns each text's merged spans in order, the number of positions they cover, and a mask of
    the positions outside all spans. A null list is treated as empty.
    """
    n_texts = len(bounds) - 1
    text_idx = np.repeat(
        np.arange(n_texts), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + bounds[text_idx] for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    text_idx, starts, ends = (
        text_idx[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )

    is_new_span = np.diff(text_idx, prepend=-1) > 0
    is_new_span[1:] |= starts[1:] > ends[:-1]
    text_idx, starts, ends = (
        text_idx[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )

    local_offsets = [
        (offsets - bounds[text_idx]).astype(np.int32) for offsets in (starts, ends)
    ]
    merged = pa.StructArray.from_arrays(local_offsets, ["start", "end"])
    n_covered = np.bincount(text_idx, ends - starts, n_texts).astype(np.int64)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=bounds[-1]
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return (
        to_list_array(np.searchsorted(text_idx, np.arange(n_texts + 1)), merged),
        n_covered,
        keep_mask,
    )
