"""Cubes, rollups and other multi-level aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from salesmart.functions.money import ratio
from salesmart.model import PRODUCT
from salesmart.operators.ordered import aggregate_with_median
from salesmart.plans.summarize import summarize
from salesmart.warehouse import Warehouse

_CUBE_DIMENSIONS = ("category_name", "region_name", "year")


def sales_cube(warehouse: Warehouse) -> DataFrame:
    """Build a cube over category, customer region and year, with exact distinct customer counts.

    Null is a valid dimension value, so the ``rolled_up`` bitmask marks the aggregated columns:
    4 for category, 2 for region and 1 for year.

    Each customer has one region, so distinct counts are additive across regions. Only the four
    category and year grouping sets need a distinct count; regions are rolled up afterwards.
    """
    additive_measures = ["total_sales", "total_quantity", "transaction_count"]
    grouping_sets = [["category_name", "year"], ["category_name"], ["year"], []]
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    region_totals = (
        summarize(
            warehouse,
            ["category_name", "customer.region_name", "year", "customer_id"],
            additive_measures,
        )
        .groupingSets(
            [[*keys, "region_name"] for keys in grouping_sets], *_CUBE_DIMENSIONS
        )
        .agg(
            grouping_id,
            *_sum_columns(additive_measures),
            count_distinct("customer_id").alias("unique_customers"),
        )
    )
    stack_expr = "stack(2, rolled_up, region_name, rolled_up + 2, NULL) AS (rolled_up, region_name)"
    measures = [*additive_measures, "unique_customers"]
    return (
        region_totals.selectExpr(stack_expr, "category_name", "year", *measures)
        .groupBy("rolled_up", *_CUBE_DIMENSIONS)
        .agg(*_sum_columns(measures))
    )


def geography_rollup(snowflake: Warehouse) -> DataFrame:
    """Roll up revenue by city, region, country and overall, with each row's share of its parent."""
    levels = ["country", "region", "city"]
    measures = ["total_sales", "transaction_count"]
    location_structs = {
        level: struct(
            lit(level).alias("level"),
            col(f"{level}_id").alias("id"),
            col(f"{level}_name").alias("name"),
        )
        for level in levels
    }
    attributes = [
        f"customer.{level}_{suffix}" for level in levels for suffix in ("id", "name")
    ]
    totals = (
        summarize(snowflake, attributes, measures)
        .withColumns(location_structs)
        .rollup(*levels)
        .agg(*_sum_columns(measures))
    )

    location = coalesce("city", "region", "country")
    # The parent's total is the sum over a location and its siblings.
    parent = expr(
        "CASE WHEN isnotnull(city) THEN region WHEN isnotnull(region) THEN country END"
    )
    parent_window = Window.partitionBy(location["level"], parent)
    share = ratio(col("total_sales"), F.sum("total_sales").over(parent_window))
    return _ensure_grand_total(totals, levels, ["transaction_count"]).select(
        coalesce(location["level"], lit("all")).alias("geo_level"),
        location["id"].alias("place_id"),
        location["name"].alias("place_name"),
        *measures,
        when(location.isNotNull(), share).alias("share_of_parent"),
    )


def buyer_seller_matrix(snowflake: Warehouse) -> DataFrame:
    """Aggregate sales by salesperson region and customer region."""
    keys = {
        "seller_region_id": "salesperson.region_id",
        "buyer_region_id": "customer.region_id",
    }
    matrix = summarize(
        snowflake, keys, ["total_sales", "transaction_count", "unique_customers"]
    )
    transaction_count = col("transaction_count")
    seller_region_total = F.sum(transaction_count).over(
        Window.partitionBy("seller_region_id")
    )
    return matrix.withColumn(
        "share_of_seller_deals", ratio(transaction_count, seller_region_total)
    )


def sale_amount_statistics(snowflake: Warehouse) -> DataFrame:
    """Return the mean and exact median sale amount and the discounted sale count per category.

    The row with a null ``category_id`` covers all categories.
    """
    amount = col("total_amount")
    row_count = col("rows")
    amount_counts = (
        snowflake.attach(
            snowflake.facts.where(amount.isNotNull()), PRODUCT, "category_id"
        )
        .groupBy("category_id", "total_amount")
        .agg(
            count("*").alias("rows"), count_if(col("discount") > 0).alias("discounted")
        )
    )
    statistics = aggregate_with_median(
        amount_counts.withColumn(
            "category_id", explode(array("category_id", lit(None)))
        ),
        group_by=["category_id"],
        value="total_amount",
        weight="rows",
        transaction_count=F.sum(row_count),
        avg_transaction=ratio(F.sum(amount * row_count), F.sum(row_count)),
        discounted_count=F.sum("discounted"),
    ).selectExpr(
        "category_id",
        "transaction_count",
        "avg_transaction",
        "median AS median_transaction",
        "discounted_count",
    )
    return _ensure_grand_total(
        statistics, ["category_id"], ["transaction_count", "discounted_count"]
    )


def _ensure_grand_total(
    df: DataFrame, keys: list[str], count_columns: list[str]
) -> DataFrame:
    """Add the grand total row (all keys null) if missing, with zero counts and nulls elsewhere."""
    default_row = df.sparkSession.range(1).select(
        *(col("id").alias(name) for name in count_columns)
    )
    agg_exprs = (F.max(name).alias(name) for name in df.columns if name not in keys)
    return (
        df.unionByName(default_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _sum_columns(columns: list[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
