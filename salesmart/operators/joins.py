"""Helpers for joining a large table to the lookup tables its foreign keys reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from salesmart.session import shuffle_partitions

# This much on-disk lookup data expands to a hash table of at most a few hundred MB.
_HASH_JOIN_BYTES_PER_TASK = 32 * 2**20


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input tables of ``rows`` without running a job."""
    return sum(
        int(table.computeStats().sizeInBytes()) for table in _get_plan_leaves(rows)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the inputs, scaled to the projected row width, fit the broadcast threshold."""
    return (
        _estimate_projected_bytes(rows)
        <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark ``lookup`` for broadcast if its inputs fit the session's broadcast threshold.

    Spark estimates a join's size as the product of its sides, so it never broadcasts a dimension
    that was joined to its parents. ``lookup`` must be built only from filters, projections and
    many-to-one joins, so that it has no more rows than its largest input. A larger lookup falls
    back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but hint a shuffled hash join for a larger lookup.

    The probe side is streamed without sorting, so task memory does not depend on key skew. Hash
    tables cannot spill, so a lookup whose partitions are too large falls back to a sort-merge join.
    """
    if fits_broadcast(lookup):
        return broadcast(lookup)
    max_bytes = _HASH_JOIN_BYTES_PER_TASK * shuffle_partitions(lookup.sparkSession)
    return (
        lookup.hint("shuffle_hash")
        if _estimate_projected_bytes(lookup) <= max_bytes
        else lookup
    )


def prune_by_key_range(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the ``key`` range of ``lookup`` so the scan can skip row groups.

    This helps when the table is sorted by the join key, as sales are by day. The range is computed
    in a single task, so ``lookup`` must be bounded in size, like the calendar.
    """
    ((min_key, max_key),) = (
        lookup.coalesce(1).selectExpr(f"min({key})", f"max({key})").collect()
    )
    return rows.where(col(key).between(min_key, max_key))


def left_join_parent(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Left-join ``parents`` on its unique ``key``, adding the match flag used by ``has_parent``."""
    return rows.join(parents.withColumn(f"_matched_{key}", lit(True)), key, "left")


def has_parent(key: str) -> Column:
    return col(f"_matched_{key}").isNotNull()


def _estimate_projected_bytes(rows: DataFrame) -> float:
    width = rows._jdf.schema().defaultSize()
    return sum(
        int(table.computeStats().sizeInBytes())
        * width
        / max(width, table.schema().defaultSize())
        for table in _get_plan_leaves(rows)
    )


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_sql_conf(rows: DataFrame):
    """Return the session's SQLConf, which gives numeric sizes where ``spark.conf`` gives "10MB"."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
