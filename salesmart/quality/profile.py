"""Table and column statistics for validating a load and detecting skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    zeroifnull,
)

from salesmart.model import TEXT, Layout, Table
from salesmart.operators.frames import with_labels, alias_columns, union_all
from salesmart.operators.joins import has_parent, left_join_parent
from salesmart.warehouse import Tables


def table_statistics(
    layout: Layout, tables: Tables, count_orphans: bool = False
) -> DataFrame:
    """Return a row of statistics per table, in one scan each. Only selected columns are computed.

    The columns are ``table_name``, ``column_names``, ``row_count``, ``null_cells``, ``text_chars``,
    and the key's ``distinct_ids`` and ``max_id``. ``count_orphans`` adds ``orphan_rows``, the count
    of rows with an unmatched foreign key, at the cost of joining every parent table.
    """

    def compute_statistics(table: Table) -> DataFrame:
        df = tables[table.name]
        column_names = ",".join(df.columns)
        text_columns = [
            column for column, data_type in table.types.items() if data_type == TEXT
        ]
        metrics = {
            "row_count": count("*"),
            "null_cells": _sum_or_zero(
                [isnull(column).cast("int") for column in table.columns]
            ),
            "text_chars": _sum_or_zero(
                [zeroifnull(length(column)) for column in text_columns]
            ),
            "distinct_ids": count_distinct(table.key),
            "max_id": zeroifnull(F.max(table.key)),
        }
        if count_orphans:
            is_orphan = lit(False)
            for key, parent in layout.foreign_keys(table).items():
                df = left_join_parent(df, tables[parent.name].select(key), key)
                is_orphan |= isnotnull(key) & ~has_parent(key)
            metrics["orphan_rows"] = count_if(is_orphan)
        return with_labels(
            df.agg(*alias_columns(metrics)),
            table_name=table.name,
            column_names=column_names,
        )

    return union_all(compute_statistics(table) for table in layout)


def column_profile(tables: Tables) -> DataFrame:
    """Return row, null, exact distinct and most frequent value counts for each column."""
    return union_all(
        with_labels(_profile_column(df, column), table_name=name, column_name=column)
        for name, df in tables.items()
        for column in df.columns
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    """Profile a single column.

    With columnar files, per-column scans cost no more than a full scan and keep group keys narrow.
    """
    value_counts = df.groupBy(col(column).alias("value")).count()
    return value_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count",
        "count(value) AS distinct_count",
        "coalesce(max(count) FILTER (WHERE value IS NOT NULL), 0) AS top_count",
    )


def _sum_or_zero(columns: list[Column]) -> Column:
    """Sum non-null columns across all rows, returning 0 if there are no rows or columns."""
    return zeroifnull(F.sum(sum(columns, lit(0).cast("long"))))
