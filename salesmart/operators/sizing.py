"""Partition sizing and hot key detection, to keep per-task input bounded as tables grow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from salesmart.operators.joins import estimate_input_bytes
from salesmart.session import shuffle_partitions

_MAX_TASKS = 100_000
# Row count above which a single key would overload a task.
_HOT_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1_000


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count needed to use every core and stay within ``bytes_per_task``."""
    spark = rows.sparkSession
    size = estimate_input_bytes(rows)
    if size >= 2**63 - 1:  # Spark reports Long.MaxValue when the size is unknown.
        return shuffle_partitions(spark)
    return min(
        max(spark.sparkContext.defaultParallelism, size // bytes_per_task + 1),
        _MAX_TASKS,
    )


def may_have_hot_key(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows would overload a task if they all had the same key."""
    return n_rows >= _HOT_ROWS


def hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Estimate hot values of ``key`` from a sample. Correctness must not depend on the result."""
    sampled = (
        rows.select(key).dropna().sample(_SAMPLED_ROWS_PER_HOT_KEY / _HOT_ROWS, seed=0)
    )
    counts = (
        sampled.groupBy(key).count().where(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    )
    return [row[0] for row in counts.orderBy(desc("count"), key).take(_MAX_HOT_KEYS)]
