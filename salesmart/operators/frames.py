"""Helpers for unioning, labelling, counting, comparing and previewing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from salesmart.sources.scratch import materialize


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).where(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_labels(df: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, with nulls sorting first.

    Unlike a window function, this allows partial aggregation before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_winner")).select(*keys, "_winner.*")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_all(
        with_labels(df.agg(F.count("*").alias("row_count")), table_name=name)
        for name, df in tables.items()
    )


def compare_rows(
    left: DataFrame, right: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compare two DataFrames as multisets in a single shuffle, using null-safe equality.

    Returns one row with the total counts (``left_rows``, ``right_rows``) and the counts left
    unmatched after pairing equal rows one to one (``only_left``, ``only_right``). If
    ``num_partitions`` is set, the rows are repartitioned before any aggregation.
    """
    on_left = col("_on_left")
    combined = union_all(
        [with_labels(left, _on_left=True), with_labels(right, _on_left=False)]
    )
    if num_partitions:
        combined = combined.repartition(num_partitions, *left.columns)
    counts = combined.groupBy(*left.columns).agg(
        count_if(on_left).alias("_left"), count_if(~on_left).alias("_right")
    )
    matched_count = least("_left", "_right")
    totals = {
        "left_rows": col("_left"),
        "right_rows": col("_right"),
        "only_left": col("_left") - matched_count,
        "only_right": col("_right") - matched_count,
    }
    return counts.agg(
        *(zeroifnull(F.sum(count)).alias(name) for name, count in totals.items())
    )


def get_changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each changed key's ``change_type`` and ``old`` and ``new`` rows (null if absent)."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select(key, struct("*").alias("old"))
        .join(after.select(key, struct("*").alias("new")), key, "full")
        .where(~old.eqNullSafe(new))
        .select(key, change_type.alias("change_type"), old, new)
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in a leading ``rank_col``.

    Each task keeps only its local top ``n``, which avoids a global sort.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with their ``row_position`` and the total ``result_count``."""
    materialized = materialize(df)
    row_count = lit(materialized.count()).cast("long")
    return top_n_rows(materialized, order_by, n, "row_position").withColumn(
        "result_count", row_count
    )
