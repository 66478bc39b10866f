"""Predefined analytics queries over a directory of Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import (
    baskets,
    bridge,
    estimates,
    identity,
    rankings,
    rollups,
    trends,
)
from salesmart.functions.money import money_as_double
from salesmart.model import CUSTOMERS, DIMENSIONS, SALES
from salesmart.sources.parquet import read_table, snowflake_views, star_views, store
from salesmart.sources.scratch import create_scratch_folder


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the category, customer region and year cube, built on the star schema."""
    cube = rollups.sales_cube(star_views(spark, data_dir))
    return money_as_double(
        store(cube, create_scratch_folder(spark, "cube"), "sales_cube")
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from city to grand total, with each location's share of its parent."""
    return money_as_double(rollups.geography_rollup(snowflake_views(spark, data_dir)))


def buyer_seller_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by salesperson region and customer region."""
    return money_as_double(
        rollups.buyer_seller_matrix(snowflake_views(spark, data_dir))
    )


def sale_amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and exact median amounts and discounted sale counts, per category and overall."""
    return rollups.sale_amount_statistics(snowflake_views(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each customer region and year."""
    return money_as_double(
        rankings.top_products_per_region(snowflake_views(spark, data_dir))
    )


def salesperson_region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople within their region and compare their revenue with the regional mean."""
    return money_as_double(
        rankings.salesperson_region_rank(snowflake_views(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) and C (the rest)."""
    return money_as_double(
        rankings.product_abc_classes(snowflake_views(spark, data_dir))
    )


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year ratios."""
    return money_as_double(
        trends.category_monthly_growth(snowflake_views(spark, data_dir))
    )


def daily_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per customer region, its 7-day average and YTD total."""
    return money_as_double(trends.daily_running_sales(snowflake_views(spark, data_dir)))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return money_as_double(
        trends.customer_cohort_retention(snowflake_views(spark, data_dir))
    )


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's 2023-2024 revenue change by volume, price, assortment and discount."""
    return bridge.revenue_change_bridge(snowflake_views(spark, data_dir), 2023, 2024)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with their lift."""
    return baskets.products_bought_together(snowflake_views(spark, data_dir))


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subcategory itemsets with a support of at least 0.001."""
    return baskets.frequent_subcategory_sets(snowflake_views(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts that are transitively linked by shared emails or phone numbers."""
    return identity.identity_clusters(read_table(spark, data_dir, CUSTOMERS))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category, customer region, quarter and year."""
    return estimates.approx_unique_customers(snowflake_views(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and estimate distinct customers per month, quarter and year."""
    sketches = estimates.daily_buyer_sketches(snowflake_views(spark, data_dir))
    stored_sketches = store(
        sketches, create_scratch_folder(spark, "sketches"), "daily_buyers"
    )
    return estimates.customer_reach(stored_sketches)


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts per customer region."""
    return estimates.approx_sale_quantiles(snowflake_views(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time, product, customer and salesperson keys in at least 1% of the sales rows."""
    keys = [dimension.key for dimension in DIMENSIONS]
    return estimates.find_heavy_hitters(read_table(spark, data_dir, SALES), keys)
