"""Predefined queries that compare the two layouts over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.comparison import benchmark, timings
from salesmart.comparison.equivalence import compare_layouts
from salesmart.comparison.footprint import stored_sizes, text_footprint
from salesmart.loading.cycle import load_layouts
from salesmart.model import QUERY_TIMINGS
from salesmart.sources.parquet import layout_views, read_sources, read_table
from salesmart.sources.scratch import create_scratch_folder
from salesmart.warehouse import union_across_layouts


def benchmark_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layouts and return each report's result size, run times and faster layout."""
    scratch_dir = create_scratch_folder(spark, "benchmark")
    warehouses = load_layouts(spark, read_sources(spark, data_dir), scratch_dir)
    runs = benchmark.benchmark_layouts(
        warehouses["star"], warehouses["snowflake"], scratch_dir
    ).runs
    return runs.drop("run_at", "star_preview", "snowflake_preview", "speedup")


def layout_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each report for rows that differ between the star and snowflake layouts."""
    return compare_layouts(*layout_views(spark, data_dir))


def layout_text_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hierarchy text size between the denormalized star and the normalized snowflake."""
    return text_footprint(*layout_views(spark, data_dir))


def layout_storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layouts and return each table's row count and size on disk in bytes."""
    warehouses = load_layouts(
        spark, read_sources(spark, data_dir), create_scratch_folder(spark, "layouts")
    )
    return union_across_layouts(warehouses.values(), stored_sizes)


def layout_speed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the faster layout and its speedup for each logged run."""
    comparison_df = timings.with_speed_comparison(
        read_table(spark, data_dir, QUERY_TIMINGS)
    )
    return comparison_df.select("timing_id", "query_name", "ratio", "winner", "speedup")


def layout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layout's mean time, median time and win count over the whole timing log."""
    return timings.timing_summary(read_table(spark, data_dir, QUERY_TIMINGS))


def layout_summary_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the timing log by query to show where denormalization helps most."""
    return timings.timing_summary_by_query(read_table(spark, data_dir, QUERY_TIMINGS))
