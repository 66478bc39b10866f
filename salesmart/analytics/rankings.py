"""Rankings of products and salespeople by exact revenue."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when, zeroifnull

from salesmart.functions.money import ratio, revenue
from salesmart.model import SALESPERSON
from salesmart.operators.ordered import with_running_totals
from salesmart.plans.summarize import summarize
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Warehouse


def top_products_per_region(snowflake: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue for each customer region and year.

    Spark applies the rank limit in every task before the shuffle, so a region's full product list
    is never shuffled to a single partition.
    """
    measures = ["total_sales", "total_quantity"]
    rank_window = Window.partitionBy("region_id", "year").orderBy(
        desc("total_sales"), "product_id"
    )
    return (
        summarize(
            snowflake,
            ["customer.region_id", "year", "product_id", "product_name"],
            measures,
        )
        .withColumn("sales_rank", row_number().over(rank_window))
        .where(col("sales_rank") <= n)
        .select(
            "region_id", "year", "sales_rank", "product_id", "product_name", *measures
        )
    )


def salesperson_region_rank(snowflake: Warehouse) -> DataFrame:
    """Rank salespeople by revenue per region, including those with no sales. Ties share a rank."""
    sales_totals = snowflake.facts.groupBy("salesperson_id").agg(
        count("*").alias("deals_count"), revenue().alias("total_sales")
    )
    salespeople = materialize(
        snowflake.members(SALESPERSON, "region_id")
        .join(sales_totals, "salesperson_id", "left")
        .withColumns(
            {name: zeroifnull(name) for name in ("deals_count", "total_sales")}
        )
    )

    total = col("total_sales")
    tie_groups = salespeople.groupBy("region_id", "total_sales").agg(
        count("*").alias("tied"), F.sum(total).alias("tied_sales")
    )
    ratio_to_mean = ratio(total * col("people_overall"), col("sales_overall"))
    ranks = with_running_totals(
        tie_groups.withColumn("best_first", -total),
        order_by=["best_first"],
        group_by=["region_id"],
        people=col("tied"),
        sales=col("tied_sales"),
    ).select(
        "region_id",
        "total_sales",
        (col("people") - col("tied") + 1).cast("int").alias("region_rank"),
        ratio_to_mean.alias("ratio_to_region_mean"),
    )
    return salespeople.join(ranks, ["region_id", "total_sales"]).select(
        *salespeople.columns, "region_rank", "ratio_to_region_mean"
    )


def product_abc_classes(
    warehouse: Warehouse, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is class A if higher-ranked products account for less than ``a_share`` of revenue,
    class B if they account for less than ``b_share``, and class C otherwise.
    """
    total = col("total_sales")
    running_total = col("sales")
    grand_total = col("sales_overall")

    def is_prior_share_below(share: float) -> Column:
        threshold = Fraction(str(share))
        return (
            running_total - total
        ) * threshold.denominator < grand_total * threshold.numerator

    product_sales = summarize(
        warehouse, ["product_id"], ["total_sales"], above={"total_sales": 0}
    )
    abc_class = (
        when(is_prior_share_below(a_share), "A")
        .when(is_prior_share_below(b_share), "B")
        .otherwise("C")
    )
    return with_running_totals(
        product_sales.withColumn("best_first", -total),
        order_by=["best_first", "product_id"],
        sales_rank=lit(1),
        sales=total,
    ).select(
        "product_id",
        "total_sales",
        "sales_rank",
        ratio(running_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
