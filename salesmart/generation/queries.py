"""Generate synthetic tables that match the source tables' row counts and reference their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.generation import tables
from salesmart.operators.frames import empty_frame
from salesmart.operators.sampling import Population
from salesmart.quality.profile import table_statistics
from salesmart.session import run_concurrently
from salesmart.sources.parquet import read_sources, read_table
from salesmart.sources.scratch import create_scratch_folder


def gen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate products matching the source row count, assigned to existing subcategories."""
    sources = read_sources(spark, data_dir)
    subcategories = Population.of(sources["subcategories"], "subcategory_id")
    return tables.generate_products(spark, sources["products"].count(), subcategories)


def gen_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate customers matching the source row count, assigned to existing cities."""
    sources = read_sources(spark, data_dir)
    cities = Population.of(sources["cities"], "city_id")
    return tables.generate_customers(spark, sources["customers"].count(), cities)


def gen_sales_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate salespeople matching the source row count, assigned to existing regions."""
    sources = read_sources(spark, data_dir)
    regions = Population.of(sources["regions"], "region_id")
    return tables.generate_sales_people(spark, sources["sales_people"].count(), regions)


def gen_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a contiguous calendar covering the source calendar's date range."""
    calendar = read_table(spark, data_dir, model.CALENDAR)
    start_date, end_date = calendar.agg(F.min("date"), F.max("date")).first()
    if start_date is None:
        return empty_frame(spark, model.CALENDAR.schema)
    return tables.generate_calendar(spark, start_date, end_date)


def gen_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sales matching the source row count, sampling the four dimensions uniformly."""
    sources = read_sources(spark, data_dir)

    def build_population(table: model.Table) -> Population:
        extra_cols = ["unit_price"] if table is model.PRODUCTS else []
        return Population.of(sources[table.name], table.key, *extra_cols)

    parent_tables = model.SOURCES.foreign_keys(model.SALES).values()
    dimensions = run_concurrently(spark, build_population, parent_tables)
    return tables.generate_sales(spark, sources["sales_facts"].count(), dimensions)


def generate_source_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic CSV dataset the same size as the source and profile the written tables."""
    spec = tables.DatasetSpec.sized_like(read_sources(spark, data_dir))
    csv_tables = tables.generate_csv_sources(
        spark, spec, create_scratch_folder(spark, "generated")
    )
    return table_statistics(model.SOURCES, csv_tables, count_orphans=True).select(
        "table_name", "row_count", "distinct_ids", "max_id", "null_cells", "orphan_rows"
    )
