"""Derived datasets: a denormalized sales table, a normalized customer dimension, and a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from salesmart.functions.draws import RowRandom
from salesmart.model import (
    CITIES,
    COUNTRIES,
    CUSTOMER,
    CUSTOMERS,
    PRODUCT,
    REGIONS,
    SALES,
    SALESPERSON,
    SOURCES,
    TIME,
    Dimension,
    Table,
)
from salesmart.operators.frames import union_all
from salesmart.operators.joins import fits_broadcast, hint_hash_join
from salesmart.operators.ordered import with_row_number
from salesmart.operators.spread import with_group_minimum
from salesmart.session import run_concurrently
from salesmart.sources.parquet import store
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Tables, Warehouse

# Name columns each dimension adds to the wide table: (member name, ancestor names).
_WIDE_NAME_COLUMNS = {
    PRODUCT: ("product_name", ["subcategory_name", "category_name"]),
    SALESPERSON: ("salesperson_name", ["region_name"]),
    CUSTOMER: ("customer_name", ["city_name", "region_name"]),
}


def denormalize_sales(warehouse: Warehouse) -> DataFrame:
    """Build a wide table of sales with dates and dimension names, for tools that cannot join.

    Shuffle joins run before broadcast joins to minimize the string data shuffled with the sales.
    """
    hierarchies = [
        _build_name_lookups(warehouse, dimension) for dimension in _WIDE_NAME_COLUMNS
    ]
    member_lookups = sorted((lookups[0] for lookups in hierarchies), key=fits_broadcast)
    sales = warehouse.facts
    for lookup in [
        *member_lookups,
        *(ancestors for lookups in hierarchies for ancestors in lookups[1:]),
    ]:
        sales = sales.join(hint_hash_join(lookup), lookup.columns[0])
    sales = warehouse.attach(sales, TIME, "date")
    return sales.selectExpr(
        "sale_id",
        "date AS sale_date",
        "product_name",
        "subcategory_name",
        "category_name",
        "customer_name",
        "city_name",
        "customer_region",
        "salesperson_name",
        "salesperson_region",
        "quantity",
        "unit_price",
        "discount",
        "total_amount",
    )


def _build_name_lookups(warehouse: Warehouse, dimension: Dimension) -> list[DataFrame]:
    """Build a lookup of member names and, in a snowflake schema, another of ancestor names.

    The first column of each lookup is its join key.
    """
    name_column, ancestor_columns = _WIDE_NAME_COLUMNS[dimension]
    depth = max(warehouse.attributes(dimension)[name] for name in ancestor_columns)
    parents = warehouse.layout.hierarchy(dimension)[1 : depth + 1]
    if parents:
        join_key = parents[0].key
        ancestors = warehouse[parents[0].name]
        for parent in parents[1:]:
            ancestors = ancestors.join(warehouse[parent.name], parent.key)
        members = warehouse[dimension.table].select(
            dimension.key, name_column, join_key
        )
        lookups = [members, ancestors.select(join_key, *ancestor_columns)]
    else:
        lookups = [warehouse.members(dimension, name_column, *ancestor_columns)]
    return [
        df.withColumnRenamed("region_name", f"{dimension.name}_region")
        for df in lookups
    ]


def normalize_customers(flat_customers: DataFrame) -> Tables:
    """Normalize the star schema's customer dimension into countries, regions, cities and customers.

    The star schema has no location ids, so a location's natural key is its name plus its ancestors'
    names, with null treated as a value. Cities get surrogate keys in natural key order, and each
    region or country uses its lowest city id.
    """
    region_path = struct("country_name", "region_name")
    city_path = struct("country_name", "region_name", "city_name")
    customers = flat_customers.withColumn("path", city_path)

    locations = with_row_number(
        customers.select("path").distinct(), "city_id", order_by=["path"]
    )
    locations = locations.select("*", "path.*").withColumn("region_path", region_path)
    locations = with_group_minimum(locations, "region_path", "city_id", "region_id")
    locations = materialize(
        with_group_minimum(locations, "country_name", "city_id", "country_id")
    )

    tables = {
        t.name: t.conform(locations).distinct() for t in (COUNTRIES, REGIONS, CITIES)
    }
    customers_with_city_id = customers.join(locations.select("path", "city_id"), "path")
    return tables | {CUSTOMERS.name: CUSTOMERS.conform(customers_with_city_id)}


def write_sample(
    spark: SparkSession, sources: Tables, folder: str, fraction: float, seed: int
) -> Tables:
    """Write a deduplicated random sample of sales and only the dimension rows they reference.

    Whether a sale is sampled depends only on the seed and its id.
    """
    is_sampled = RowRandom(seed, col(SALES.key)).chance("sample", fraction)
    sales = sources[SALES.name].where(is_sampled).distinct()
    sample = {SALES.name: store(sales, folder, SALES.name)}

    def write_referenced_rows(table: Table) -> DataFrame:
        children = [
            child for child in SOURCES if table.key in SOURCES.foreign_keys(child)
        ]
        referenced_keys = union_all(
            sample[child.name].select(table.key) for child in children
        ).distinct()
        referenced_rows = sources[table.name].join(
            referenced_keys, table.key, "left_semi"
        )
        return store(referenced_rows, folder, table.name)

    for level in reversed(SOURCES.levels()[:-1]):
        saved_tables = run_concurrently(spark, write_referenced_rows, level)
        sample.update(zip((table.name for table in level), saved_tables))
    return sample
