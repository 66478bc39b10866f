"""Predefined reports over a directory of Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull

from salesmart.functions.money import money_as_double, revenue
from salesmart.model import SALES
from salesmart.operators.frames import preview
from salesmart.plans import reports
from salesmart.plans.summarize import summarize
from salesmart.sources.parquet import (
    layout_views,
    read_table,
    snowflake_views,
    star_views,
)
from salesmart.warehouse import Warehouse, union_across_layouts

# Pre-aggregate by customer so that high-volume customers do not skew the join to dim_customer.
SALES_BY_WEEKDAY_SQL = """
WITH per_customer AS (
    SELECT year, weekday_name, customer_id, count(*) AS sales, sum(total_amount) AS amount
    FROM sales_facts
    JOIN dim_time USING (time_id)
    GROUP BY year, weekday_name, customer_id
)
SELECT year, weekday_name,
       sum(sales) AS transaction_count,
       count(*) AS unique_customers,
       sum(amount) AS total_sales
FROM per_customer
JOIN dim_customer USING (customer_id)
GROUP BY year, weekday_name
"""


def sales_by_region_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer region, for customers with a matching city, region and country."""
    return money_as_double(reports.sales_by_region(star_views(spark, data_dir)))


def sales_by_region_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer region, including regions with no matching country."""
    return money_as_double(reports.sales_by_region(snowflake_views(spark, data_dir)))


def top_products_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue, using the denormalized product dimension."""
    return money_as_double(reports.top_products(star_views(spark, data_dir)))


def top_products_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue, joining to subcategories and categories."""
    return money_as_double(reports.top_products(snowflake_views(spark, data_dir)))


def monthly_trend_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for 2023 from the star layout."""
    return money_as_double(reports.monthly_trend(star_views(spark, data_dir)))


def monthly_trend_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for 2023 from the snowflake layout."""
    return money_as_double(reports.monthly_trend(snowflake_views(spark, data_dir)))


def salesperson_performance_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 salespeople by revenue, among those with a matching region and country."""
    return money_as_double(reports.salesperson_performance(star_views(spark, data_dir)))


def salesperson_performance_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 salespeople by revenue, among those with a matching region."""
    return money_as_double(
        reports.salesperson_performance(snowflake_views(spark, data_dir))
    )


def category_region_quarter_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2023-2024 category/region/quarter groups with revenue above 10,000 (star)."""
    return money_as_double(reports.category_region_quarter(star_views(spark, data_dir)))


def category_region_quarter_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2023-2024 category/region/quarter groups with revenue above 10,000 (snowflake)."""
    return money_as_double(
        reports.category_region_quarter(snowflake_views(spark, data_dir))
    )


def summarize_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2024 weekend totals above 1,000 by subcategory and sales region, for both layouts."""

    def summarize_weekend_sales(warehouse: Warehouse) -> DataFrame:
        return summarize(
            warehouse,
            by=["subcategory_name", "salesperson.region_name"],
            measures=[
                "total_sales",
                "transaction_count",
                "avg_discount",
                "unique_customers",
            ],
            where={"year": 2024, "weekday": [6, 7]},
            above={"total_sales": 1000},
        )

    return money_as_double(
        union_across_layouts(layout_views(spark, data_dir), summarize_weekend_sales)
    )


def sql_query_on_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year and weekday, running the same SQL query on both layouts."""
    layouts = layout_views(spark, data_dir)
    return money_as_double(
        union_across_layouts(
            layouts, lambda warehouse: warehouse.sql(SALES_BY_WEEKDAY_SQL)
        )
    )


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 customer-product pairs by revenue, with the full result's row count."""
    group_keys = ["customer_id", "product_id"]
    totals = (
        read_table(spark, data_dir, SALES)
        .where(isnotnull("customer_id") & isnotnull("product_id"))
        .groupBy(*group_keys)
        .agg(revenue().alias("total_sales"))
    )
    return money_as_double(preview(totals, [desc("total_sales"), *group_keys]))
