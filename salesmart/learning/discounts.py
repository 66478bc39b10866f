"""Estimate the effect of discounts on quantity sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salesmart.functions.money import ratio
from salesmart.model import DISCOUNT_RANGE, FRACTION, PRODUCT, QUANTITY_RANGE
from salesmart.warehouse import Warehouse

_DISCOUNT_SCALE_FACTOR = 10**FRACTION.scale
_WIDE_DECIMAL = "decimal(38)"


def discount_response(snowflake: Warehouse) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, using in-range sales.

    The discount is scaled to an integer, so all sums are exact. This makes the fit independent of
    partitioning and reliably detects categories with zero variance, which get nulls.
    """
    valid_sales = snowflake.facts.where(
        col("quantity").between(*QUANTITY_RANGE)
        & col("discount").between(*DISCOUNT_RANGE)
    )
    x = (col("discount") * _DISCOUNT_SCALE_FACTOR).cast("long")
    y = col("quantity")
    moments = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    product_moments = valid_sales.groupBy("product_id").agg(
        *(F.sum(moment).alias(name) for name, moment in moments.items())
    )

    def scaled_cov(a: str, b: str) -> Column:
        """Return the covariance multiplied by the squared number of sales."""
        return F.sum("n") * F.sum(a + b).cast(_WIDE_DECIMAL) - F.sum(a) * F.sum(b).cast(
            _WIDE_DECIMAL
        )

    slope_per_step = ratio(scaled_cov("x", "y"), scaled_cov("x", "x"))
    return (
        snowflake.attach(product_moments, PRODUCT, "category_id")
        .groupBy("category_id")
        .agg(
            F.sum("n").alias("transaction_count"),
            (slope_per_step * _DISCOUNT_SCALE_FACTOR).alias("slope"),
            ((F.sum("y") - slope_per_step * F.sum("x")) / F.sum("n")).alias(
                "intercept"
            ),
            (slope_per_step * ratio(scaled_cov("x", "y"), scaled_cov("y", "y"))).alias(
                "r_squared"
            ),
        )
    )
