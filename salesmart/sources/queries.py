"""Write a folder of Parquet source tables in other formats and layouts, and query the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.money import money_as_double
from salesmart.model import SOURCES
from salesmart.operators.frames import row_counts
from salesmart.quality.profile import table_statistics
from salesmart.sources.catalog import data_dictionary, save_warehouse
from salesmart.sources.clustered import SalesByCustomer, SalesByYear
from salesmart.sources.csv import write_csv_sources
from salesmart.sources.parquet import layout_views, read_sources
from salesmart.sources.scratch import create_scratch_folder
from salesmart.warehouse import union_across_layouts


def export_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten source tables to CSV and count the rows, nulls and characters read back."""
    csv_tables = write_csv_sources(
        spark, read_sources(spark, data_dir), create_scratch_folder(spark, "csv")
    )
    stats_df = table_statistics(SOURCES, csv_tables)
    return stats_df.select("table_name", "row_count", "null_cells", "text_chars")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in each layout."""
    return union_across_layouts(
        layout_views(spark, data_dir), lambda warehouse: row_counts(warehouse.tables)
    )


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the tables of both layouts, then list their columns from the catalog."""
    saved_warehouses = [
        save_warehouse(warehouse, create_scratch_folder(spark, warehouse.layout.name))
        for warehouse in layout_views(spark, data_dir)
    ]
    return data_dictionary(spark, saved_warehouses)


def facts_stored_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales partitioned by year, then query that table for daily totals in Q4 2024."""
    sources = read_sources(spark, data_dir)
    sales_by_year = SalesByYear(spark, create_scratch_folder(spark, "by-year"))
    sales_by_year.store(sources["sales_facts"], sources["time_dimension"])
    return money_as_double(
        sales_by_year.daily_sales(sources["time_dimension"], 2024, "Q4")
    )


def facts_stored_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales and customers clustered by customer, then summarize purchases per customer."""
    sources = read_sources(spark, data_dir)
    location = create_scratch_folder(spark, "by-customer")
    sales_by_customer = SalesByCustomer.store(
        sources["sales_facts"], sources["customers"], location
    )
    return money_as_double(
        sales_by_customer.purchase_summary(sources["time_dimension"])
    )
