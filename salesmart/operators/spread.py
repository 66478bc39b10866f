"""Per-group operations that distribute skewed groups across many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from salesmart.session import shuffle_partitions

_COPIES_PER_CHUNK = 65_536


def _with_group_value(
    df: DataFrame, key: str, salt_by: str, output_col: str, agg_expr: Column
) -> DataFrame:
    """Apply a window function over per-salt aggregates and join the result back to the rows.

    The window processes one row per salt and the join key includes the salt, so no step shuffles
    an entire group to one task, and small groups are not replicated.
    """
    salt = pmod(xxhash64(salt_by), lit(4 * shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    per_salt = (
        salted.groupBy(key, "_salt")
        .agg(agg_expr.over(Window.partitionBy(key)))
        .toDF("_group", "_group_salt", output_col)
    )
    join_cond = col(key).eqNullSafe(col("_group")) & (
        col("_salt") == col("_group_salt")
    )
    return salted.join(per_salt, join_cond).select(*df.columns, output_col)


def with_group_minimum(
    df: DataFrame, key: str, column: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``column`` per ``key``. Null keys form their own group."""
    return _with_group_value(df, key, column, output_col, F.min(F.min(column)))


def with_group_size(df: DataFrame, key: str, row_id: str, output_col: str) -> DataFrame:
    """Add the row count per ``key``, salting by ``row_id``, which identifies rows in a group."""
    return _with_group_value(df, key, row_id, output_col, F.sum(count("*")))


def replicate_rows(df: DataFrame, num_copies: Column, output_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``output_col``.

    Each row's copies are first split into chunks and repartitioned, so a very large count is not
    exploded in a single task.
    """
    chunk_start = col(output_col)
    chunk_starts = sequence(lit(1).cast("long"), num_copies, lit(_COPIES_PER_CHUNK))
    chunks = df.where(num_copies > 0).withColumn(output_col, explode(chunk_starts))
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    chunk_end = least(chunk_start + _COPIES_PER_CHUNK - 1, num_copies)
    return repartitioned.withColumn(
        output_col, explode(sequence(chunk_start, chunk_end))
    )
