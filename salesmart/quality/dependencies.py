"""Find exact and approximate functional dependencies between the columns of a table."""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from salesmart.model import DIMENSIONS
from salesmart.operators.frames import with_labels, union_all
from salesmart.warehouse import Warehouse


def dimension_dependencies(warehouse: Warehouse) -> DataFrame:
    """Run ``column_dependencies`` on each dimension without its key, labeled by ``table_name``."""
    return union_all(
        with_labels(
            column_dependencies(warehouse[dim.table].drop(dim.key)),
            table_name=dim.table,
        )
        for dim in DIMENSIONS
    )


def column_dependencies(df: DataFrame) -> DataFrame:
    """Measure the functional dependency ``determinant -> dependent`` for each ordered column pair.

    ``conflicting_values`` counts the determinant values that map to multiple dependent values, and
    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold. Null is
    treated as a regular value. The table is scanned once, and each column pair is counted once for
    both directions.
    """
    column_names = df.columns
    cells = [
        struct(lit(i).alias("column"), col(name).cast("string").alias("value"))
        for i, name in enumerate(column_names)
    ]
    pairs = (
        struct(a.alias("one"), b.alias("other")) for a, b in combinations(cells, 2)
    )
    both_directions_expr = (
        "stack(2, one, other.column, other, one.column) AS (given, dependent)"
    )
    value_stats = (
        df.select(inline(array(*pairs)))
        .groupBy("one", "other")
        .count()
        .selectExpr(both_directions_expr, "count")
        .groupBy("given", "dependent")
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("violating"),
        )
        .select(
            col("given.column").alias("determinant"), "dependent", "rows", "violating"
        )
    )
    # Add a placeholder row per pair so that every pair is reported even for an empty table.
    index_pairs_sql = ", ".join(map(str, permutations(range(len(column_names)), 2)))
    all_pairs = df.sparkSession.sql(
        f"VALUES {index_pairs_sql} AS pairs(determinant, dependent)"
    )
    labels = [lit(column_names)[col(side)].alias(side) for side in all_pairs.columns]
    return (
        value_stats.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*labels)
        .agg(
            zeroifnull(F.sum("rows")).alias("row_count"),
            count("rows").alias("determinant_values"),
            count_if(col("violating") > 0).alias("conflicting_values"),
            zeroifnull(F.sum("violating")).alias("violating_rows"),
        )
        .withColumn("holds", col("violating_rows") == 0)
    )
