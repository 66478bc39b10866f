"""Predefined queries that run the models on a directory of Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.money import money_as_double
from salesmart.learning import discounts, forecast, recommend, repeat_purchase, segments
from salesmart.learning.subcategory import suggest_subcategories
from salesmart.sources.parquet import read_sources, snowflake_views


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return money_as_double(segments.customer_segments(snowflake_views(spark, data_dir)))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on quantity sold for each category."""
    return discounts.discount_response(snowflake_views(spark, data_dir))


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily sales counts per category for the last 90 days."""
    return forecast.forecast_daily_sales(snowflake_views(spark, data_dir))


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's purchase probability for the last 180 days from earlier sales."""
    return repeat_purchase.predict_repeat_purchase(snowflake_views(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 180 days."""
    return recommend.recommend_products(
        snowflake_views(spark, data_dir), held_out_days=180
    )


def suggest_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a subcategory for every product, to fill missing values and find misclassifications."""
    sources = read_sources(spark, data_dir)
    return suggest_subcategories(sources["products"], sources["subcategories"])
