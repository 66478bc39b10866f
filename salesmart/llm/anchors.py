"""Link 64-bit fingerprints within a Hamming distance, using a covering code for the join keys.

See Afrati et al., "Fuzzy Joins Using MapReduce" (2012). Every value lies within the covering radius
of a codeword, its *home anchor*. Replicating a value to every codeword, or *anchor*, within the
radius plus the threshold joins it with each of its neighbours on that neighbour's home anchor.

Covering all 64 bits would replicate each value to about 100,000 anchors. But fingerprints that
differ in at most 4 bits differ in at most 2 of the low half or at most 1 of the high half. So each
half is covered separately by the Hamming code of radius 1, giving 2^27 anchors per half and a total
replication factor of 188.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    collect_list,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
)

from salesmart.llm.texts import sizes_to_offsets, offsets_to_segment_ids, slice_by_size
from salesmart.operators.spread import with_group_size

_HALF_BITS = 32
_COVERING_RADIUS = 1
_MAX_DISTANCE = 7
_PAIRS_PER_BATCH = 1 << 19


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile: int = 256
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column. Those sharing a half
    are grouped into tiles of about ``tile`` values, which splits a skewed anchor into many small
    comparisons. Each task emits a spanning forest instead of every matching pair; the connected
    components are the same.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    flip_masks = broadcast(
        _build_anchor_flip_masks(fingerprints.sparkSession, thresholds)
    )
    tiles = _build_tiles(fingerprints, tile).withColumn(
        "syndrome", _syndrome(F.col("value"))
    )

    def assign_anchors(masks: DataFrame, name: str) -> DataFrame:
        anchor = F.col("value").bitwiseXOR(F.col("flips")).alias("anchor")
        joined = tiles.join(masks, ["half", "syndrome"])
        return joined.select("half", anchor, F.col("members").alias(name))

    home_tiles = assign_anchors(flip_masks.where("leads_home"), "residents")
    probe_tiles = assign_anchors(flip_masks, "visitors")
    home_value = F.col("residents")[0]
    probe_value = F.col("visitors")[0]
    distance = bit_count(
        _split_fingerprint(home_value.bitwiseXOR(probe_value))[F.col("half")]
    )
    tile_pairs = probe_tiles.join(
        home_tiles.hint("shuffle_hash"), ["half", "anchor"]
    ).where((home_value <= probe_value) & (distance <= lit(thresholds)[F.col("half")]))
    compare = partial(_compare_tiles, max_distance)
    return tile_pairs.select("residents", "visitors").mapInArrow(
        compare, "one long, other long"
    )


def _split_fingerprint(fingerprint: Column) -> Column:
    low = fingerprint.bitwiseAND(2**_HALF_BITS - 1)
    return array(low, shiftrightunsigned(fingerprint, _HALF_BITS))


def _build_tiles(fingerprints: DataFrame, tile: int) -> DataFrame:
    halves = posexplode(_split_fingerprint(F.col("fingerprint"))).alias("half", "value")
    sized = with_group_size(
        fingerprints.select("fingerprint", halves), "value", "fingerprint", "n"
    )
    tile_id = pmod(F.hash("fingerprint"), ceil(F.col("n") / tile)).alias("tile")
    members = sort_array(collect_list("fingerprint")).alias("members")
    return sized.groupBy("half", "value", tile_id).agg(members)


def _syndrome(value: Column) -> Column:
    """Return the XOR of the positions of the set bits, which is zero exactly for codewords."""

    def parity(bit: int) -> Column:
        mask = sum(1 << position for position in range(_HALF_BITS) if position & bit)
        return bit_count(value.bitwiseAND(mask)) % 2 * bit

    return reduce(add, map(parity, (1, 2, 4, 8, 16)))


def _build_anchor_flip_masks(spark: SparkSession, thresholds: list[int]) -> DataFrame:
    """Build the XOR mask for each anchor in range, per half and syndrome (under 83,000 rows)."""
    masks = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "flips": sum(1 << position for position in positions),
            "leads_home": n_flips <= _COVERING_RADIUS and 0 not in positions,
        }
        for half, threshold in enumerate(thresholds)
        for n_flips in range(_COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(_HALF_BITS), n_flips)
    ]
    schema = "half int, syndrome int, flips long, leads_home boolean"
    return spark.createDataFrame(pa.Table.from_pylist(masks), schema)


def _compare_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_home, n_probe = (side.value_lengths().to_numpy() for side in batch.columns)
        for chunk in slice_by_size(n_home * n_probe, _PAIRS_PER_BATCH):
            home_values, probe_values = (
                side.flatten().to_numpy() for side in batch[chunk].columns
            )
            offsets = sizes_to_offsets(n_home[chunk] * n_probe[chunk])
            tile_pair = offsets_to_segment_ids(offsets)
            row, col = np.divmod(
                np.arange(offsets[-1]) - offsets[tile_pair], n_probe[chunk][tile_pair]
            )
            left = home_values[sizes_to_offsets(n_home[chunk])[tile_pair] + row]
            right = probe_values[sizes_to_offsets(n_probe[chunk])[tile_pair] + col]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _spanning_forest(left[is_match], right[is_match])


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Link each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := root[edges[:, root[edges[0]] != root[edges[1]]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"one": nodes[is_child], "other": nodes[root[is_child]]})
