"""Predefined data quality checks over a directory of Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.money import money_as_double
from salesmart.quality import constraints, dependencies, members, profile, sales
from salesmart.sources.parquet import (
    layout_views,
    read_sources,
    snowflake_views,
    star_views,
)
from salesmart.warehouse import union_across_layouts


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null or duplicate primary key, per table in both layouts."""
    return union_across_layouts(
        layout_views(spark, data_dir), constraints.check_primary_keys
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per required column in both layouts."""
    return union_across_layouts(
        layout_views(spark, data_dir), constraints.check_not_null
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries and categories that violate the snowflake's unique name constraints."""
    return constraints.check_unique(snowflake_views(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a missing parent, per foreign key in both layouts."""
    return union_across_layouts(
        layout_views(spark, data_dir), constraints.check_foreign_keys
    )


def check_net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose recorded total differs from quantity times price less discount."""
    return sales.find_net_amount_mismatches(
        read_sources(spark, data_dir)["sales_facts"]
    )


def check_sale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales that violate each quantity, discount or price rule."""
    sources = read_sources(spark, data_dir)
    return money_as_double(
        sales.check_sale_values(sources["sales_facts"], sources["products"])
    )


def star_dropped_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products, customers and salespeople dropped by denormalization, with the cause."""
    return money_as_double(
        members.members_dropped_from_star(snowflake_views(spark, data_dir))
    )


def members_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products, customers and salespeople with no sales in 2024."""
    return members.members_without_sales(snowflake_views(spark, data_dir), year=2024)


def shared_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate member names, which reports merge or show as ambiguous rows."""
    return members.find_duplicate_names(read_sources(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, distinct and most frequent value counts for every source column."""
    return profile.column_profile(read_sources(spark, data_dir))


def star_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return functional dependencies in the star's dimensions, with violating row counts."""
    return dependencies.dimension_dependencies(star_views(spark, data_dir))
