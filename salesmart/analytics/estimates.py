"""Approximate aggregations using sketches: bounded-size, mergeable summaries built per task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from salesmart.model import CUSTOMER, PRODUCT, TIME
from salesmart.warehouse import Warehouse

# A daily sketch keeps up to 2**14 hashes (128 KB): exact below that, and within about 0.8% above.
_BUYER_SKETCH_LOG_SIZE = 14


def approx_unique_customers(
    warehouse: Warehouse, relative_error: float = 0.013
) -> DataFrame:
    """Count sales and estimate distinct customers per category, customer region and quarter.

    ``relative_error`` is the relative standard deviation of the HyperLogLog++ estimate.
    """
    sales = warehouse.attach(warehouse.facts, TIME, "quarter", "year")
    sales = warehouse.attach(sales, PRODUCT, "category_name")
    sales = warehouse.attach(sales, CUSTOMER, "region_name")
    return sales.groupBy("category_name", "region_name", "quarter", "year").agg(
        count("*").alias("transaction_count"),
        approx_count_distinct("customer_id", relative_error).alias("unique_customers"),
    )


def daily_buyer_sketches(warehouse: Warehouse) -> DataFrame:
    """Build a theta sketch of each day's ``buyers``, to store and pass to ``customer_reach``."""
    sales = warehouse.attach(
        warehouse.facts.where(isnotnull("customer_id")), TIME, "date"
    )
    buyer_sketch = theta_sketch_agg("customer_id", _BUYER_SKETCH_LOG_SIZE)
    return sales.groupBy(col("date").alias("sale_date")).agg(
        buyer_sketch.alias("buyers")
    )


def customer_reach(
    sketches: DataFrame, periods: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate distinct customers per period from daily sketches, without scanning sales."""
    exploded = sketches.withColumn("period_kind", explode(lit(list(periods))))
    period_start = expr("trunc(sale_date, period_kind)").alias("period_start")
    merged_sketch = theta_union_agg("buyers", _BUYER_SKETCH_LOG_SIZE)
    return exploded.groupBy("period_kind", period_start).agg(
        count("*").alias("sales_days"),
        theta_sketch_estimate(merged_sketch).alias("unique_customers"),
    )


def approx_sale_quantiles(
    snowflake: Warehouse,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate sale amount percentiles per customer region, with rank error <= 1/``accuracy``."""
    sales = snowflake.facts.where(isnotnull("total_amount"))
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("total_amount").cast("double"), probabilities, accuracy
    )
    return (
        snowflake.attach(sales, CUSTOMER, "region_id")
        .groupBy("region_id")
        .agg(
            count("*").alias("transaction_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values of each id column that occur in at least ``min_share`` of the rows.

    The first pass uses 2/``min_share`` counters per column to find all candidates, and the second
    counts only those. The long tail of rare keys is never shuffled.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    min_rows = ceil(Fraction(str(min_share)) * df.count())
    candidate_columns = [
        when(col(column).isin(values), col(column)).alias(column)
        for column, values in zip(columns, candidates)
    ]
    return (
        df.unpivot([], candidate_columns, "column_name", "key_value")
        .where(isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_estimate"))
        .where(col("row_estimate") >= min_rows)
    )
