"""Market basket analysis. A basket is a customer's purchases from one salesperson on one day."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from salesmart.model import PRODUCT
from salesmart.operators.pairs import frequent_pairs
from salesmart.session import shuffle_partitions
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Warehouse

_BASKET_KEY = ["customer_id", "time_id", "salesperson_id"]


def products_bought_together(warehouse: Warehouse, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent purchases.
    """
    sales = warehouse.facts.select(*_BASKET_KEY, "product_id").dropna()
    # Sales are scanned several times. Orphan product ids are usually few enough to broadcast, so
    # an anti join against them is cheaper than joining the full product dimension on each scan.
    product_ids = sales.select("product_id").distinct()
    orphan_ids = materialize(warehouse.attach(product_ids, PRODUCT, how="left_anti"))
    items = sales.join(orphan_ids, "product_id", "left_anti").withColumnRenamed(
        "product_id", "item"
    )
    pairs = frequent_pairs(items, min_baskets)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def frequent_subcategory_sets(
    snowflake: Warehouse, min_support: float = 0.001
) -> DataFrame:
    """Return subcategory itemsets of any size with a support of at least ``min_support``.

    Subcategories are deduplicated per basket, so baskets stay small regardless of their sales count.
    """
    baskets = materialize(
        snowflake.attach(
            snowflake.facts.dropna(subset=_BASKET_KEY), PRODUCT, "subcategory_id"
        )
        .groupBy(*_BASKET_KEY)
        .agg(collect_set("subcategory_id").alias("items"))
        .select("items")
    )
    total_baskets = max(baskets.count(), 1)
    min_baskets = max(ceil(Fraction(str(min_support)) * total_baskets), 1)
    # FPGrowth computes ceil(minSupport * count) in floating point; subtracting 0.5 makes it exact.
    fp_growth = FPGrowth(
        minSupport=(min_baskets - 0.5) / total_baskets,
        numPartitions=shuffle_partitions(snowflake.spark),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias(
            "subcategory_ids"
        ),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / total_baskets).alias("support"),
    )
