"""Count the rows that violate the declared constraints of a layout.

Every check returns ``table_name``, ``check_name``, ``column_name`` and ``violations``, with one row
per constraint, including constraints with no violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, zeroifnull
from pyspark.sql.types import StructType

from salesmart.model import Table
from salesmart.operators.frames import empty_frame, with_labels, union_all
from salesmart.warehouse import Warehouse

_RESULT_SCHEMA = (
    "table_name string, check_name string, column_name string, violations bigint"
)


def check_primary_keys(warehouse: Warehouse) -> DataFrame:
    """Count rows with a null or duplicate primary key, including every occurrence."""

    def check(table: Table) -> DataFrame:
        is_invalid = isnull(table.key) | (col("count") > 1)
        violations_df = _value_counts(warehouse, table, table.key).where(is_invalid)
        return _count_violations(violations_df, table, "primary_key", table.key)

    return union_all(check(table) for table in warehouse.layout)


def check_not_null(warehouse: Warehouse) -> DataFrame:
    """Count nulls in required columns in one scan per table. Primary keys have their own check."""

    def check(table: Table) -> DataFrame:
        columns = [column for column in table.required if column != table.key]
        null_counts = warehouse[table.name].agg(
            *(count_if(isnull(c)).alias(c) for c in columns)
        )
        per_column = null_counts.unpivot([], columns, "column_name", "violations")
        return with_labels(per_column, table_name=table.name, check_name="not_null")

    return union_all(check(table) for table in warehouse.layout)


def check_unique(warehouse: Warehouse) -> DataFrame:
    """Count rows with duplicate non-null values in unique columns. The star declares none."""

    def check(table: Table, column: str) -> DataFrame:
        is_duplicate = isnotnull(column) & (col("count") > 1)
        violations_df = _value_counts(warehouse, table, column).where(is_duplicate)
        return _count_violations(violations_df, table, "unique", column)

    results = [
        check(table, column) for table in warehouse.layout for column in table.unique
    ]
    return union_all(
        results or [empty_frame(warehouse.spark, StructType.fromDDL(_RESULT_SCHEMA))]
    )


def check_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Count rows whose non-null foreign key has no parent. Only distinct keys are joined."""

    def check(table: Table, key: str, parent: Table) -> DataFrame:
        key_counts = _value_counts(warehouse, table, key).where(isnotnull(key))
        violations_df = key_counts.join(warehouse[parent.name], key, "left_anti")
        return _count_violations(violations_df, table, "foreign_key", key)

    return union_all(
        check(table, key, parent)
        for table in warehouse.layout
        for key, parent in warehouse.layout.foreign_keys(table).items()
    )


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Run the primary key, not-null, unique and foreign key checks and union the results."""
    checks = (check_primary_keys, check_not_null, check_unique, check_foreign_keys)
    return union_all(check(warehouse) for check in checks)


def _value_counts(warehouse: Warehouse, table: Table, column: str) -> DataFrame:
    return warehouse[table.name].groupBy(column).count()


def _count_violations(
    violations_df: DataFrame, table: Table, check_name: str, column: str
) -> DataFrame:
    total = violations_df.agg(zeroifnull(F.sum("count")).alias("violations"))
    return with_labels(
        total, table_name=table.name, check_name=check_name, column_name=column
    )
