"""Revenue bridge: variance analysis between two years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, sign, when, zeroifnull

from salesmart.model import PRODUCT, TIME, TOTAL
from salesmart.operators.joins import broadcast_if_small, prune_by_key_range
from salesmart.warehouse import Warehouse


def revenue_change_bridge(
    snowflake: Warehouse, old_year: int, new_year: int
) -> DataFrame:
    """Decompose each category's revenue change into four effects that sum to it exactly.

    For a product with a positive quantity in both years, ``volume_effect`` is the quantity change
    at the old average price, and ``price_effect`` is the rest of the gross revenue change. For any
    other product, the entire gross change is ``assortment_effect``. ``discount_effect`` is the
    change in net minus gross revenue. Sales with a null quantity, price or amount are excluded.
    """
    days = snowflake.members(TIME, "year").where(col("year").isin(old_year, new_year))
    sales = snowflake.facts.dropna(subset=["quantity", "unit_price", "total_amount"])
    sales = prune_by_key_range(sales, days, TIME.key).join(
        broadcast_if_small(days), TIME.key
    )
    measures = {
        "quantity": col("quantity"),
        "gross": col("quantity") * col("unit_price"),
        "sales": col("total_amount"),
    }
    products = sales.groupBy(PRODUCT.key).agg(
        *(
            zeroifnull(F.sum(when(col("year") == year, measure))).alias(
                f"{prefix}_{name}"
            )
            for prefix, year in (("old", old_year), ("new", new_year))
            for name, measure in measures.items()
        )
    )

    def delta(name: str) -> Column:
        return col(f"new_{name}") - col(f"old_{name}")

    sold_in_both_years = least("old_quantity", "new_quantity") > 0
    volume_effect = _scale_amount(
        col("old_gross"), delta("quantity"), col("old_quantity")
    )
    components = {
        "old_sales": col("old_sales"),
        "new_sales": col("new_sales"),
        "volume_effect": when(sold_in_both_years, volume_effect),
        "price_effect": when(sold_in_both_years, delta("gross") - volume_effect),
        "assortment_effect": when(~sold_in_both_years, delta("gross")),
        "discount_effect": delta("sales") - delta("gross"),
    }
    totals = (
        zeroifnull(F.sum(expr)).cast(TOTAL).alias(name)
        for name, expr in components.items()
    )
    return (
        snowflake.attach(products, PRODUCT, "category_id")
        .groupBy("category_id")
        .agg(*totals)
    )


def _scale_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator``, rounded to cents with ties away from zero.

    The denominator must be positive. Decimal division rounds to six places first, so this uses
    integer arithmetic to avoid double rounding.
    """
    cents = (amount * 100).cast("decimal(38, 0)") * numerator
    remainder = cents % denominator
    adjustment = when(
        2 * F.abs(remainder) >= denominator, sign(remainder).cast("int")
    ).otherwise(0)
    rounded_cents = ((cents - remainder) / denominator).cast(
        "decimal(32, 0)"
    ) + adjustment
    return (rounded_cents / 100).cast(TOTAL)
