"""Row-level business rule checks for sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from salesmart.functions.money import NET_AMOUNT, net_amount, revenue
from salesmart.model import DISCOUNT_RANGE, PRICE_RANGE, QUANTITY_RANGE


def find_net_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Return deduplicated sales whose recorded total is null or differs from the net amount."""
    actual = col("total_amount")
    expected = col("net_amount")
    return (
        sales.select("sale_id", actual, net_amount().alias("net_amount"))
        .where(expected.isNotNull() & ~actual.eqNullSafe(expected))
        .distinct()
        .withColumn("difference", (actual - expected).cast(NET_AMOUNT))
    )


def check_sale_values(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the checked row count, violation count and affected revenue for each rule.

    The range rules need only a scan. For the list price rule, sales are pre-aggregated by product
    and price, so that the join to products does not shuffle individual sales.
    """
    price = col("unit_price")
    range_rules = {
        "quantity_range": col("quantity").between(*QUANTITY_RANGE),
        "discount_range": col("discount").between(*DISCOUNT_RANGE),
        "price_range": price.between(*PRICE_RANGE),
    }
    prices_charged = (
        sales.groupBy("product_id", "unit_price")
        .agg(count("*").alias("rows"), revenue().alias("total_amount"))
        .join(products.select("product_id", price.alias("list_price")), "product_id")
    )
    return _count_rule_violations(sales, lit(1), range_rules).unionByName(
        _count_rule_violations(
            prices_charged, col("rows"), {"list_price": price == col("list_price")}
        )
    )


def _count_rule_violations(
    sales: DataFrame, row_count: Column, rules: dict[str, Column]
) -> DataFrame:
    """Count violations per rule. Rules evaluate to true (pass), false (fail) or null (skip)."""

    def sum_if(condition: Column, amount: Column) -> Column:
        return zeroifnull(F.sum(when(condition, amount)))

    rule_metrics = [
        struct(
            lit(name).alias("check_name"),
            sum_if(is_valid.isNotNull(), row_count).alias("checked_rows"),
            sum_if(~is_valid, row_count).alias("violations"),
            sum_if(~is_valid, col("total_amount")).alias("affected_sales"),
        )
        for name, is_valid in rules.items()
    ]
    return sales.agg(array(*rule_metrics).alias("tallies")).select(inline("tallies"))
