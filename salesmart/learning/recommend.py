"""Recommend products from each customer's preferred subcategories.

The model combines a customer's subcategory affinity, smoothed with a global popularity prior, and
product popularity within the subcategory. The best unpurchased products rank near the top of a
product group (``shelf``): one of the customer's subcategories, or the group of all products.
Taking the top k + n of each group, for k products purchased from it and n recommendations, gives
exact results without a cross join between customers and the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
    zeroifnull,
)

from salesmart.learning.common import days_before_end
from salesmart.model import CUSTOMER, PRODUCT, TIME
from salesmart.operators.ordered import with_running_totals
from salesmart.operators.spread import replicate_rows
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Warehouse

# Weight of the global popularity prior, as an equivalent number of the customer's own purchases.
_POPULARITY_PRIOR_WEIGHT = 10
_ALL_PRODUCTS = "all"


def recommend_products(
    snowflake: Warehouse, n: int = 10, held_out_days: int = 0
) -> DataFrame:
    """Return the top ``n`` unpurchased products for each buyer, ranked by ``pick_rank``.

    Sales in the calendar's last ``held_out_days`` are excluded so that they can be used to evaluate
    the recommendations.
    """
    purchases = materialize(
        _get_purchases(snowflake, days_before_end(snowflake, held_out_days))
    )
    candidates = _generate_candidates(purchases, n).withColumn("owned", lit(False))

    # One aggregation both deduplicates candidates across groups and flags purchased products.
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.union(
            purchases.select("customer_id", "product_id", lit(None), lit(True))
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or("owned").alias("owned"))
        .where(~col("owned"))
        .select(
            "customer_id",
            row_number().over(rank_window).alias("pick_rank"),
            "product_id",
        )
        .where(col("pick_rank") <= n)
    )


def _get_purchases(snowflake: Warehouse, cutoff: Column) -> DataFrame:
    """Return distinct known customer-product pairs sold up to ``cutoff``, with subcategory IDs."""
    sales = snowflake.attach(snowflake.facts, TIME, "date").where(col("date") <= cutoff)
    pairs = snowflake.attach(
        sales.select("customer_id", "product_id").distinct(), CUSTOMER
    )
    return pairs.join(
        snowflake[PRODUCT.table].select("product_id", "subcategory_id"), "product_id"
    )


def _generate_candidates(purchases: DataFrame, n: int) -> DataFrame:
    """Return a scored superset of each customer's top ``n``, possibly with purchased products."""
    rankings = _rank_products_by_popularity(purchases)
    affinity = when(
        col("shelf") != _ALL_PRODUCTS, col("count") / col("purchases_overall")
    )
    score = col("buyers") * (
        zeroifnull(affinity) + _POPULARITY_PRIOR_WEIGHT / max(purchases.count(), 1)
    )
    max_rank = col("count") + n

    # The score at max_rank is a lower bound: that group alone has n unpurchased products reaching it.
    customer_groups = (
        _explode_product_groups(purchases)
        .groupBy("customer_id", "shelf")
        .count()
        .withColumn("place", max_rank)
        .join(rankings, ["shelf", "place"], "left")
        .withColumn("floor", F.max(score).over(Window.partitionBy("customer_id")))
        .select("customer_id", "shelf", "count", "floor")
    )
    return (
        replicate_rows(customer_groups, max_rank, "place")
        .join(rankings, ["shelf", "place"])
        .where(score >= zeroifnull("floor"))
        .select("customer_id", "product_id", score.alias("score"))
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) by ``buyers``, within its subcategory and overall."""
    popularity = purchases.groupBy("product_id", "subcategory_id").agg(
        count("*").alias("buyers")
    )
    ranked_df = with_running_totals(
        _explode_product_groups(popularity).withColumn("best_first", -col("buyers")),
        order_by=["best_first", "product_id"],
        group_by=["shelf"],
        place=lit(1),
        purchases=col("buyers"),
    )
    return materialize(
        ranked_df.select("shelf", "place", "product_id", "buyers", "purchases_overall")
    )


def _explode_product_groups(df: DataFrame) -> DataFrame:
    subcategory_group = coalesce(col("subcategory_id").cast("string"), lit("unfiled"))
    return df.withColumn("shelf", explode(array(subcategory_group, lit(_ALL_PRODUCTS))))
