"""Generators for the ten source tables.

Every value is a function of the seed and the row ID. Generating a full dataset therefore needs no
joins or shuffles, and is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    concat_ws,
    date_add,
    expr,
    floor,
    format_string,
    get,
    lit,
    when,
)

from salesmart import model
from salesmart.functions.dates import calendar_attributes, date_literal
from salesmart.functions.draws import RowRandom
from salesmart.functions.money import net_amount
from salesmart.generation import names
from salesmart.operators.sampling import Population
from salesmart.sources.csv import write_csv_sources
from salesmart.warehouse import Tables

SEED = 42
AS_OF = date(2024, 12, 31)

_MIN_ROWS_PER_PARTITION = 10_000
_MAX_ROWS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class DatasetSpec:
    """Dataset seed, row counts and dates. Registration and hire dates are relative to ``as_of``."""

    seed: int = SEED
    countries: int = 3
    regions: int = 5
    cities: int = 20
    categories: int = 8
    subcategories: int = 24
    products: int = 500
    customers: int = 2_000
    sales_people: int = 50
    sales: int = 50_000
    first_day: date = date(2022, 1, 1)
    last_day: date = date(2024, 12, 31)
    as_of: date = AS_OF

    @classmethod
    def sized_like(cls, sources: Tables) -> DatasetSpec:
        """Return the default spec with row counts from ``sources`` for the four growing tables."""
        return cls(
            products=sources["products"].count(),
            customers=sources["customers"].count(),
            sales_people=sources["sales_people"].count(),
            sales=sources["sales_facts"].count(),
        )


def generate_csv_sources(
    spark: SparkSession, spec: DatasetSpec, output_dir: str
) -> Tables:
    """Write a dataset as ten CSV tables, overwriting existing ones, and read them back."""
    return write_csv_sources(spark, generate_sources(spark, spec), output_dir)


def generate_sources(spark: SparkSession, spec: DatasetSpec) -> Tables:
    """Generate all ten tables with IDs starting at 1, no nulls and no orphaned foreign keys."""
    seed = spec.seed
    regions = Population("region_id", spec.regions)
    cities = Population("city_id", spec.cities)
    subcategories = Population("subcategory_id", spec.subcategories)
    dimensions = [
        Population("time_id", _day_count(spec.first_day, spec.last_day)),
        Population("product_id", spec.products),
        Population("customer_id", spec.customers),
        Population("salesperson_id", spec.sales_people),
    ]
    return {
        **generate_geography(spark, spec),
        **generate_product_hierarchy(spark, spec),
        "products": generate_products(spark, spec.products, subcategories, seed),
        "customers": generate_customers(
            spark, spec.customers, cities, seed, spec.as_of
        ),
        "sales_people": generate_sales_people(
            spark, spec.sales_people, regions, seed, spec.as_of
        ),
        "time_dimension": generate_calendar(spark, spec.first_day, spec.last_day),
        "sales_facts": generate_sales(spark, spec.sales, dimensions, seed),
    }


def generate_geography(spark: SparkSession, spec: DatasetSpec) -> Tables:
    """Generate countries, regions (all in the first country) and cities in random regions."""
    regions = _generate_named_members(spark, model.REGIONS, spec.regions, names.REGIONS)
    cities = _generate_named_members(spark, model.CITIES, spec.cities, names.CITIES)
    city_rng = RowRandom(spec.seed, col("city_id"))
    return {
        "countries": _generate_named_members(
            spark, model.COUNTRIES, spec.countries, names.COUNTRIES
        ),
        "regions": regions.withColumn("country_id", lit(1).cast(model.ID)),
        "cities": Population("region_id", spec.regions).draw(
            cities, city_rng, "city region"
        ),
    }


def generate_product_hierarchy(spark: SparkSession, spec: DatasetSpec) -> Tables:
    """Generate categories and split subcategories evenly among them in contiguous ID ranges."""
    hierarchy = names.SUBCATEGORIES_BY_CATEGORY
    leaf_names = list(chain.from_iterable(hierarchy.values()))
    subcategories = _generate_named_members(
        spark, model.SUBCATEGORIES, spec.subcategories, leaf_names
    )
    category_id = expr(
        f"(subcategory_id - 1) * {spec.categories} DIV {spec.subcategories} + 1"
    )
    return {
        "categories": _generate_named_members(
            spark, model.CATEGORIES, spec.categories, list(hierarchy)
        ),
        "subcategories": subcategories.withColumn("category_id", category_id),
    }


def generate_products(
    spark: SparkSession, num_rows: int, subcategories: Population, seed: int = SEED
) -> DataFrame:
    """Generate products with a two-word name, a code, and a random subcategory and list price."""
    rng = RowRandom(seed, col("product_id"))
    vocabulary = [word.capitalize() for word in names.PRODUCT_WORDS]
    words = [rng.choice(f"product word {n}", vocabulary) for n in (1, 2)]
    products = _ids(spark, model.PRODUCTS, num_rows).withColumns(
        {
            "product_name": concat_ws(" ", *words),
            "product_code": format_string("PRD%05d", "product_id"),
            "unit_price": _list_price(seed),
        }
    )
    return model.PRODUCTS.conform(
        subcategories.draw(products, rng, "product subcategory")
    )


def generate_customers(
    spark: SparkSession,
    num_rows: int,
    cities: Population,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate customers in random cities, registered in the three years up to ``as_of``."""
    rng = RowRandom(seed, col("customer_id"))
    mailbox = rng.choice("mailbox", names.MAILBOX_WORDS)
    domain = rng.choice("mail domain", names.MAIL_DOMAINS)
    customers = _ids(spark, model.CUSTOMERS, num_rows).withColumns(
        {
            "customer_name": _random_person_name(rng, "customer"),
            "email": concat(mailbox, "customer_id", lit("@"), domain),
            # Country code 999 is unassigned, so these cannot be real phone numbers.
            "phone": concat(lit("+999 "), rng.integer("phone", 10**8, 10**9 - 1)),
            "registration_date": _random_past_date(
                rng, "registration", as_of, at_most=3, at_least=0
            ),
        }
    )
    return model.CUSTOMERS.conform(cities.draw(customers, rng, "customer city"))


def generate_sales_people(
    spark: SparkSession,
    num_rows: int,
    regions: Population,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate salespeople in random regions, hired one to five years before ``as_of``."""
    rng = RowRandom(seed, col("salesperson_id"))
    sales_people = _ids(spark, model.SALES_PEOPLE, num_rows).withColumns(
        {
            "salesperson_name": _random_person_name(rng, "salesperson"),
            "hire_date": _random_past_date(rng, "hiring", as_of, at_most=5, at_least=1),
        }
    )
    return model.SALES_PEOPLE.conform(
        regions.draw(sales_people, rng, "salesperson region")
    )


def generate_calendar(
    spark: SparkSession, start_date: date, end_date: date, first_id: int = 1
) -> DataFrame:
    """Generate one row per day in the inclusive range, with sequential IDs from ``first_id``."""
    offset = col("time_id") - 1
    date_col = date_add(date_literal(start_date), offset.cast("int"))
    days = _ids(spark, model.CALENDAR, _day_count(start_date, end_date))
    return days.withColumns(
        {"time_id": offset + first_id, **calendar_attributes(date_col)}
    )


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    dimensions: Sequence[Population],
    seed: int = SEED,
) -> DataFrame:
    """Generate sales with an independently sampled date, product, customer and salesperson.

    Each sale uses the ``unit_price`` of its sampled product. If the product population only has
    IDs, it falls back to the list price that ``generate_products`` assigns for that ID and seed.
    """
    rng = RowRandom(seed, col("sale_id"))
    sales = _ids(spark, model.SALES, num_rows)
    for dimension in dimensions:
        sales = dimension.draw(sales, rng, f"sale {dimension.key}")
    if "unit_price" not in sales.columns:
        sales = sales.withColumn("unit_price", _list_price(seed))
    sales = sales.withColumns(
        {
            "quantity": rng.integer("quantity", *model.QUANTITY_RANGE).cast(model.INT),
            "discount": rng.decimal("discount", *model.DISCOUNT_RANGE, model.FRACTION),
        }
    )
    return model.SALES.conform(sales.withColumn("total_amount", net_amount()))


def _ids(spark: SparkSession, table: model.Table, num_rows: int) -> DataFrame:
    """Generate IDs 1 to ``num_rows``, partitioned to balance task overhead against retry cost."""
    if num_rows < 0:
        raise ValueError(f"{table.name} cannot have {num_rows} rows")
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_PARTITION
    )
    num_partitions = max(1, parallelism, ceil(num_rows / _MAX_ROWS_PER_PARTITION))
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(table.key)


def _generate_named_members(
    spark: SparkSession, table: model.Table, num_rows: int, base_names: Sequence[str]
) -> DataFrame:
    """Generate uniquely named members by cycling through ``base_names`` and numbering repeats."""
    index = col(table.key) - 1
    name = get(lit(list(base_names)), (index % len(base_names)).cast("int"))
    suffix = floor(index / len(base_names)) + 1
    distinct_name = concat_ws(" ", name, when(suffix > 1, suffix))
    return _ids(spark, table, num_rows).withColumn(table.name_column, distinct_name)


def _day_count(start_date: date, end_date: date) -> int:
    return (end_date - start_date).days + 1


def _list_price(seed: int) -> Column:
    return RowRandom(seed, col("product_id")).decimal(
        "list price", *model.PRICE_RANGE, model.PRICE
    )


def _random_person_name(rng: RowRandom, role: str) -> Column:
    given_name = rng.choice(f"{role} given name", names.GIVEN_NAMES)
    return concat_ws(" ", given_name, rng.choice(f"{role} surname", names.SURNAMES))


def _random_past_date(
    rng: RowRandom, tag: str, as_of: date, at_most: int, at_least: int
) -> Column:
    as_of_col = date_literal(as_of)
    return rng.date(
        tag, add_months(as_of_col, -12 * at_most), add_months(as_of_col, -12 * at_least)
    )
