"""Sales time series. Windows run over daily or monthly totals, so the calendar bounds their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    trunc,
    unix_date,
    year,
    zeroifnull,
)

from salesmart.functions.dates import month_number
from salesmart.functions.money import ratio, revenue
from salesmart.model import CUSTOMER, PRODUCT, TIME
from salesmart.plans.summarize import summarize
from salesmart.warehouse import Warehouse


def cross_join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cross join a small DataFrame with the calendar dates, as ``sale_date``, for gap filling."""
    dates = calendar.select(col("date").alias("sale_date"))
    date_range = dates.agg(sequence(F.min("sale_date"), F.max("sale_date"))).scalar()
    date_spine = df.withColumn("sale_date", date_range).withColumn(
        "sale_date", explode("sale_date")
    )
    return date_spine.join(dates, "sale_date", "left_semi")


def category_monthly_growth(snowflake: Warehouse) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year ratios."""
    total = col("total_sales")
    month_window = Window.partitionBy("category_id").orderBy(
        month_number(col("month_start"))
    )

    def growth_ratio(lag_months: int) -> Column:
        return ratio(
            total,
            F.sum(total).over(month_window.rangeBetween(-lag_months, -lag_months)),
        )

    return (
        snowflake.attach(
            _monthly_sales(snowflake, "product_id"), PRODUCT, "category_id"
        )
        .groupBy("category_id", "month_start")
        .agg(F.sum(total).alias("total_sales"))
        .withColumns({"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)})
    )


def daily_running_sales(snowflake: Warehouse) -> DataFrame:
    """Return gap-filled daily revenue per region, with a 7-day moving average and YTD total."""
    keys = {"region_id": "customer.region_id", "sale_date": "date"}
    sale_date = col("sale_date")
    amount = col("day_sales")
    rolling_window = (
        Window.partitionBy("region_id")
        .orderBy(unix_date(sale_date))
        .rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("region_id", year(sale_date)).orderBy(sale_date)
    return (
        cross_join_calendar(
            snowflake["dim_region"].select("region_id"), snowflake[TIME.table]
        )
        .join(summarize(snowflake, keys, ["total_sales"]), list(keys), "left")
        .select(*keys, zeroifnull("total_sales").alias("day_sales"))
        .withColumn(
            "mean_7_days",
            ratio(F.sum(amount).over(rolling_window), count("*").over(rolling_window)),
        )
        .withColumn("year_to_date", F.sum(amount).over(ytd_window))
    )


def customer_cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first purchase month."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = month_number(col("month_start")) - month_number(col("cohort_month"))
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        warehouse.attach(_monthly_sales(warehouse, "customer_id"), CUSTOMER)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
        .withColumn("retention", ratio(col("active_customers"), cohort_size))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "retention",
            "total_sales",
        )
    )


def _monthly_sales(warehouse: Warehouse, key: str) -> DataFrame:
    months = warehouse[TIME.table].select(
        "time_id", trunc("date", "month").alias("month_start")
    )
    return (
        warehouse.facts.join(months, "time_id")
        .groupBy(key, "month_start")
        .agg(revenue().alias("total_sales"))
    )
