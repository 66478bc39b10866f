"""Find dimension members that are missing from reports or ambiguous in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from salesmart.functions.money import revenue
from salesmart.model import (
    CALENDAR,
    GROWING_DIMENSIONS,
    SALES,
    SOURCES,
    TIME,
    Dimension,
    Table,
)
from salesmart.operators.frames import with_labels, union_all
from salesmart.operators.joins import has_parent, left_join_parent
from salesmart.warehouse import Tables, Warehouse


def members_dropped_from_star(snowflake: Warehouse) -> DataFrame:
    """Return members missing an ancestor, with the unmatched foreign key and the affected sales."""

    def find_orphans(dimension: Dimension) -> DataFrame:
        ancestors = snowflake.layout.hierarchy(dimension)[1:]
        hierarchy_df = snowflake[dimension.table]
        for ancestor in ancestors:
            hierarchy_df = left_join_parent(
                hierarchy_df, snowflake[ancestor.name], ancestor.key
            )
        unmatched_keys = [
            when(
                ~has_parent(ancestor.key),
                struct(
                    lit(ancestor.key).alias("column"), col(ancestor.key).alias("id")
                ),
            )
            for ancestor in ancestors
        ]
        sales_totals = snowflake.facts.groupBy(dimension.key).agg(
            count("*").alias("rows"), revenue().alias("amount")
        )
        return (
            hierarchy_df.select(
                dimension.key, coalesce(*unmatched_keys).alias("broken")
            )
            .where(isnotnull("broken"))
            .join(sales_totals, dimension.key, "left")
            .select(
                lit(dimension.table).alias("table_name"),
                col(dimension.key).alias("member_id"),
                col("broken.column").alias("broken_column"),
                col("broken.id").alias("missing_id"),
                zeroifnull("rows").alias("transaction_count"),
                zeroifnull("amount").alias("total_sales"),
            )
        )

    return union_all(find_orphans(dimension) for dimension in GROWING_DIMENSIONS)


def members_without_sales(warehouse: Warehouse, year: int) -> DataFrame:
    """Return members with no sales in ``year``, with their latest sale date in any other year."""
    dated_sales = warehouse.attach(warehouse.facts, TIME, "date", "year")

    def find_inactive(dimension: Dimension) -> DataFrame:
        activity = dated_sales.groupBy(dimension.key).agg(
            bool_or(col("year") == year).alias("active"),
            F.max("date").alias("last_sale_date"),
        )
        inactive_df = (
            warehouse.members(dimension)
            .join(activity, dimension.key, "left")
            .where(~col("active").eqNullSafe(True))
            .select(col(dimension.key).alias("member_id"), "last_sale_date")
        )
        return with_labels(
            inactive_df, table_name=warehouse.layout.table(dimension.table).source.name
        )

    return union_all(find_inactive(dimension) for dimension in GROWING_DIMENSIONS)


def find_duplicate_names(sources: Tables) -> DataFrame:
    """Return duplicate member names per table, using the same exact comparison as the reports."""

    def find_duplicates(table: Table) -> DataFrame:
        duplicates_df = (
            sources[table.name]
            .groupBy(col(table.name_column).alias("member_name"))
            .agg(
                count("*").alias("member_count"),
                F.min(table.key).alias("min_id"),
                F.max(table.key).alias("max_id"),
            )
            .where(isnotnull("member_name") & (col("member_count") > 1))
        )
        return with_labels(duplicates_df, table_name=table.name)

    return union_all(
        find_duplicates(table) for table in SOURCES if table not in (CALENDAR, SALES)
    )
