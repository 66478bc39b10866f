"""Run the loading jobs on a folder of Parquet source tables, writing to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesmart.functions.money import money_as_double
from salesmart.generation.tables import DatasetSpec
from salesmart.loading import layouts, reshape, validated
from salesmart.loading.cycle import run_pipeline
from salesmart.model import CUSTOMER, SNOWFLAKE, STAR, Layout
from salesmart.operators.frames import row_counts
from salesmart.sources.catalog import save_warehouse
from salesmart.sources.csv import write_csv_sources
from salesmart.sources.parquet import (
    read_sources,
    snowflake_views,
    star_views,
    store,
    write_sources,
)
from salesmart.sources.scratch import create_scratch_folder
from salesmart.warehouse import build_snowflake


def star_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with subcategory and category names."""
    return star_views(spark, data_dir)["dim_product"]


def star_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with city, region and country names."""
    return star_views(spark, data_dir)["dim_customer"]


def star_dim_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salesperson dimension with region and country names."""
    return star_views(spark, data_dir)["dim_salesperson"]


def load_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sources as CSV, load them into the star schema and report on its five tables."""
    return _export_and_load(spark, data_dir, STAR).drop("source_name", "column_names")


def load_snowflake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sources as CSV, load them into the snowflake schema and report on its ten tables."""
    return _export_and_load(spark, data_dir, SNOWFLAKE).drop("dropped_rows")


def load_snowflake_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only rows that satisfy the snowflake schema's constraints; count rows per outcome."""
    sources = read_sources(spark, data_dir)
    target = create_scratch_folder(spark, "validated")
    return validated.load_snowflake_validated(spark, sources, target)


def star_from_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snowflake schema, derive a star schema, and count rows and matched sales per table."""
    folder = create_scratch_folder(spark, "layouts")
    save_warehouse(snowflake_views(spark, data_dir), f"{folder}/snowflake")
    star = layouts.load_star_from_snowflake(
        spark, f"{folder}/snowflake", f"{folder}/star"
    )
    return row_counts(star.tables).join(layouts.count_matched_sales(star), "table_name")


def snowflake_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and write the customer dimension, then join it to the new location tables."""
    normalized = reshape.normalize_customers(
        star_views(spark, data_dir)["dim_customer"]
    )
    saved_tables = write_sources(
        spark, normalized, create_scratch_folder(spark, "normalized")
    )
    return build_snowflake(spark, saved_tables).members(
        CUSTOMER,
        "city_id",
        "city_name",
        "region_id",
        "region_name",
        "country_id",
        "country_name",
    )


def sales_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalized sales table."""
    wide_sales = reshape.denormalize_sales(snowflake_views(spark, data_dir))
    return store(wide_sales, create_scratch_folder(spark, "wide"), "wide_sales")


def sample_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of sales and the dimension rows they reference; return those sales."""
    sources = read_sources(spark, data_dir)
    folder = create_scratch_folder(spark, "sample")
    return reshape.write_sample(spark, sources, folder, fraction=0.1, seed=42)[
        "sales_facts"
    ]


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the row count and revenue per report and layout."""
    result = run_pipeline(
        spark, read_sources(spark, data_dir), create_scratch_folder(spark, "cycle")
    )
    return money_as_double(result.report_totals())


def generated_warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on synthetic data sized like the sources, and compare the layouts."""
    spec = DatasetSpec.sized_like(read_sources(spark, data_dir))
    result = run_pipeline(spark, spec, create_scratch_folder(spark, "cycle"))
    return result.comparison.select(
        "query_name",
        lit(result.warehouses["star"].facts.count()).cast("long").alias("source_sales"),
        col("star_rows").alias("result_count"),
        (col("only_star") + col("only_snowflake")).alias("differing_rows"),
    )


def _export_and_load(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    folder = create_scratch_folder(spark, layout.name)
    csv_sources = write_csv_sources(
        spark, read_sources(spark, data_dir), f"{folder}/sources"
    )
    warehouse = layouts.load_from_csv(
        spark, layout, f"{folder}/sources", f"{folder}/warehouse"
    )
    return layouts.build_load_report(warehouse, csv_sources)
