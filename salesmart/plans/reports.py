"""The five standard reports. Each takes either layout and returns exact decimal totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from salesmart.plans.measures import Count, Mean, Sum
from salesmart.plans.summarize import summarize
from salesmart.warehouse import Warehouse


def sales_by_region(warehouse: Warehouse) -> DataFrame:
    """Return revenue, sale count and mean sale per customer region, merging same-named regions."""
    return summarize(
        warehouse,
        by=["customer.region_name"],
        measures=["total_sales", "transaction_count", "avg_transaction"],
        order_by=[desc("total_sales"), "region_name"],
    )


def top_products(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue. Products with the same name are not merged."""
    return summarize(
        warehouse,
        by=["product_id", "product_name", "category_name"],
        measures=["total_sales", "total_quantity"],
        order_by=[desc("total_sales"), "product_id"],
        limit=n,
    ).drop("product_id")


def monthly_trend(warehouse: Warehouse, year: int = 2023) -> DataFrame:
    """Return revenue and transaction count for each month of ``year`` that had sales."""
    return summarize(
        warehouse,
        by=["month", "month_name"],
        measures=["total_sales", "transaction_count"],
        where={"year": year},
        order_by=["month", "month_name"],
    )


def salesperson_performance(warehouse: Warehouse, n: int = 20) -> DataFrame:
    """Return the top ``n`` salespeople by revenue, with their region and deal metrics."""
    return summarize(
        warehouse,
        by=["salesperson_id", "salesperson_name", "salesperson.region_name"],
        measures={
            "total_sales": Sum("total_amount"),
            "deals_count": Count(),
            "avg_deal_size": Mean("total_amount"),
        },
        order_by=[desc("total_sales"), "salesperson_id"],
        limit=n,
    ).drop("salesperson_id")


def category_region_quarter(
    warehouse: Warehouse,
    years: Sequence[int] = (2023, 2024),
    min_sales: Decimal | float = 10_000,
) -> DataFrame:
    """Return sales by category, customer region and quarter where revenue exceeds ``min_sales``."""
    return summarize(
        warehouse,
        by=["category_name", "customer.region_name", "quarter", "year"],
        measures=["total_sales", "total_quantity", "avg_discount", "unique_customers"],
        where={"year": years},
        above={"total_sales": min_sales},
        order_by=[
            desc("total_sales"),
            "category_name",
            "region_name",
            "quarter",
            "year",
        ],
    )


REPORTS: dict[str, Callable[..., DataFrame]] = {
    "sales_by_region": sales_by_region,
    "top_products": top_products,
    "monthly_trend": monthly_trend,
    "salesperson_performance": salesperson_performance,
    "category_region_quarter": category_region_quarter,
}
