"""Load the star and snowflake schemas. Every load is a full overwrite, so it is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, least, lit, zeroifnull

from salesmart.model import DIMENSIONS, FACTS, SNOWFLAKE, Layout
from salesmart.operators.frames import alias_columns, row_counts
from salesmart.operators.joins import broadcast_if_small, has_parent, left_join_parent
from salesmart.quality.profile import table_statistics
from salesmart.sources.catalog import arrange_derived, open_warehouse, save_warehouse
from salesmart.sources.csv import read_csv_sources
from salesmart.warehouse import Tables, Warehouse, build_layout, flatten


def load_from_csv(
    spark: SparkSession,
    layout: Layout,
    source_dir: str,
    target: str,
    database: str | None = None,
) -> Warehouse:
    """Load a layout from a folder of the ten CSV sources. Sales are loaded unchanged."""
    sources = read_csv_sources(spark, source_dir)
    return save_warehouse(build_layout(spark, layout, sources), target, database)


def load_star_from_snowflake(
    spark: SparkSession, snowflake_dir: str, target: str, database: str | None = None
) -> Warehouse:
    """Denormalize a saved snowflake schema and write it as a star schema for faster reporting.

    The snowflake schema remains the source of truth.
    """
    snowflake = open_warehouse(spark, snowflake_dir, SNOWFLAKE)
    return save_warehouse(flatten(snowflake), target, database, arrange_derived)


def build_load_report(warehouse: Warehouse, sources: Tables) -> DataFrame:
    """Report each loaded table's source, row count, dropped rows, null count and column names."""
    layout = warehouse.layout
    source_names = create_map(
        *(lit(n) for t in layout for n in (t.name, t.source.name))
    )
    report = table_statistics(layout, warehouse.tables)

    # Only flattening drops rows, so avoid rescanning the other sources, especially the sales.
    flattened_sources = {
        t.name: sources[t.source.name] for t in layout if t not in SNOWFLAKE
    }
    dropped_rows = lit(0).cast("long")
    if flattened_sources:
        source_counts = row_counts(flattened_sources).withColumnRenamed(
            "row_count", "source_rows"
        )
        report = report.join(source_counts, "table_name", "left")
        dropped_rows = zeroifnull(col("source_rows") - col("row_count"))

    return report.select(
        "table_name",
        source_names[col("table_name")].alias("source_name"),
        "row_count",
        dropped_rows.alias("dropped_rows"),
        "null_cells",
        "column_names",
    )


def count_matched_sales(warehouse: Warehouse) -> DataFrame:
    """Count the sales that match each dimension and, for the fact table, those matching all four."""
    sales = warehouse.facts
    match_conditions = {}
    for dimension in DIMENSIONS:
        sales = left_join_parent(
            sales, broadcast_if_small(warehouse.members(dimension)), dimension.key
        )
        match_conditions[dimension.table] = has_parent(dimension.key)
    match_conditions[FACTS.name] = least(*match_conditions.values())
    counts = sales.agg(
        *alias_columns(
            {table: count_if(cond) for table, cond in match_conditions.items()}
        )
    )
    return counts.unpivot([], list(match_conditions), "table_name", "linked_sales")
