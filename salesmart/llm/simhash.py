"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from salesmart.llm.anchors import link_fingerprints
from salesmart.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    original_doc_id,
    select_distinct_documents,
    text_bytes,
    join_document_results,
)
from salesmart.llm.texts import (
    TextBuffer,
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
)
from salesmart.operators.components import connected_components
from salesmart.operators.spread import with_group_minimum
from salesmart.sources.scratch import ScratchTables, materialize

_SHINGLE_SEED = 42


def simhash(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text`` by a strict bitwise majority of its shingle hashes.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words joined by spaces, hashed with
    XXH64. A shorter text forms a single shingle, and a text without words has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "bits long", text_bytes()
    )["bits"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the minimum id in its group.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Null and blank texts have fingerprint zero and therefore share a group.
    ``component_id`` is null only if no member has an id; see ``corpus`` for other edge cases.
    """

    def build_result(matched: Column) -> Column:
        component_id = original_doc_id(matched["first"]["doc_id"]).alias("component_id")
        return struct(matched["fingerprint"].alias("fingerprint"), component_id)

    return join_document_results(
        docs, _find_duplicate_groups(docs, shingle_words, max_distance), build_result
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``group_near_duplicates`` group."""
    groups = _find_duplicate_groups(docs, shingle_words, max_distance)
    return select_distinct_documents(
        docs, groups.where(col("document") == col("first"))
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct ``document`` with its ``fingerprint`` and group minimum (``first``)."""
    with ScratchTables() as scratch:
        hashed = docs.select(
            *document_key(), simhash(shingle_words).alias("fingerprint")
        )
        hashed = scratch.store(hashed.dropDuplicates(DOCUMENT_KEY))
        fingerprints = scratch.store(hashed.select("fingerprint").distinct())
        edges = link_fingerprints(fingerprints, max_distance)
        components = connected_components(edges, "one", "other").toDF(
            "fingerprint", "component"
        )
        members = (
            hashed.join(components, "fingerprint", "left")
            .withColumn("component", coalesce("component", "fingerprint"))
            .withColumn("document", struct(DOCUMENT_KEY))
        )
        return materialize(
            with_group_minimum(members, "component", "document", "first")
        )


def _compute_fingerprints(shingle_words: int, chunk: pa.RecordBatch) -> tuple:
    words, bounds = TextBuffer.of(chunk["text"]).words()
    words.data[(words.data >= ord("A")) & (words.data <= ord("Z"))] += ord("a") - ord(
        "A"
    )
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = offsets_to_segment_ids(sizes_to_offsets(n_shingles))
    start_word = (
        np.arange(len(text_idx)) + (bounds - sizes_to_offsets(n_shingles))[text_idx]
    )
    end_word = np.minimum(start_word + shingle_words, bounds[text_idx + 1])
    shingles = words.slices(words.bounds[start_word], words.bounds[end_word] - 1)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )

    fingerprints = np.zeros(len(chunk), np.uint64)
    has_words = n_words > 0
    shingle_offsets = sizes_to_offsets(n_shingles)[:-1][has_words]
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), shingle_offsets)
        fingerprints[has_words] |= (2 * votes > n_shingles[has_words]).astype(
            np.uint64
        ) << bit
    return (fingerprints.view(np.int64),)
