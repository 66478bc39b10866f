"""Tests that generated tables are consistent, uniformly distributed and reproducible."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest

from salesmart.generation import queries, tables
from salesmart.generation.tables import DatasetSpec, generate_sources
from salesmart.model import SALES, SOURCES
from salesmart.operators.sampling import Population
from salesmart.quality.constraints import check_constraints
from salesmart.warehouse import build_snowflake
from tests.datasets import make_edge_case_tables, make_calendar_row, make_sale_row
from tests.support import assert_rows_equal, get_final_plan, collect_rows

SPEC = DatasetSpec(sales=20_000, sales_people=2_000, products=3_000)


@pytest.fixture(scope="module")
def sources(spark):
    return generate_sources(spark, SPEC)


def assert_uniform(values, domain):
    counts = Counter(values)
    expected = counts.total() / len(domain)
    assert set(counts) <= set(domain)
    assert all(
        abs(counts[value] - expected) <= 6 * expected**0.5 + 6 for value in domain
    )


def test_tables_have_declared_schema_and_sequential_ids_from_one(sources):
    row_counts = [3, 5, 20, 8, 24, 3_000, 2_000, 2_000, 1_096, 20_000]
    for table, row_count in zip(SOURCES, row_counts, strict=True):
        assert sources[table.name].schema.simpleString() == table.schema.simpleString()
        assert [row[0] for row in sources[table.name].collect()] == list(
            range(1, row_count + 1)
        )


def test_custom_hierarchy_sizes_satisfy_constraints(spark):
    spec = DatasetSpec(
        countries=7, regions=11, cities=45, categories=17, subcategories=50
    )
    sources = generate_sources(spark, spec)
    assert (
        collect_rows(
            check_constraints(build_snowflake(spark, sources)).where("violations > 0")
        )
        == []
    )
    for name in ("countries", "regions", "cities", "categories", "subcategories"):
        assert len({row[1] for row in sources[name].collect()}) == getattr(spec, name)


def test_default_hierarchies(sources):
    assert {row.country_id for row in sources["regions"].collect()} == {1}
    subcategories = collect_rows(sources["subcategories"])
    assert [row[2] for row in subcategories] == sorted([*range(1, 9)] * 3)
    assert subcategories[21] == (22, "Potter's clay", 8)


def test_time_dimension_covers_every_date(sources):
    expected = [
        make_calendar_row(n + 1, date(2022, 1, 1) + timedelta(n)) for n in range(1096)
    ]
    assert collect_rows(sources["time_dimension"]) == expected
    assert expected[789] == (
        790,
        date(2024, 2, 29),
        2024,
        "Q1",
        2,
        "February",
        29,
        4,
        "Thursday",
    )


def test_product_formats_and_distributions(spark, sources):
    products = sources["products"].collect()
    for row in products:
        first_word, second_word = row.product_name.split(" ")
        assert (first_word, second_word) == (
            first_word.capitalize(),
            second_word.capitalize(),
        )
    assert_uniform((row.subcategory_id for row in products), range(1, 25))
    assert_uniform(
        ((row.unit_price - 10) // Decimal("499.001") for row in products), range(10)
    )

    large_df = tables.generate_products(spark, 100_000, Population("subcategory_id", 1))
    assert (products[0].product_code, large_df.tail(1)[0].product_code) == (
        "PRD00001",
        "PRD100000",
    )


def test_customer_and_salesperson_attributes(sources):
    customers = sources["customers"].collect()
    sales_people = sources["sales_people"].collect()
    for row in customers:
        assert re.fullmatch(r"\w+ \w+", row.customer_name)
        assert re.fullmatch(r"\w+@example\.\w+", row.email)
        assert re.fullmatch(r"\+999 \d{9}", row.phone)
    assert len({row.customer_name for row in customers}) > 500
    assert_uniform((row.city_id for row in customers), range(1, 21))
    assert_uniform((row.region_id for row in sales_people), range(1, 6))


def test_registration_and_hire_dates_include_range_bounds(spark):
    customers_df = tables.generate_customers(spark, 50_000, Population("city_id", 1))
    sales_people_df = tables.generate_sales_people(
        spark, 50_000, Population("region_id", 1)
    )
    registration_range_df = customers_df.selectExpr(
        "min(registration_date)", "max(registration_date)"
    )
    hire_range_df = sales_people_df.selectExpr("min(hire_date)", "max(hire_date)")
    assert collect_rows(registration_range_df) == [
        (date(2021, 12, 31), date(2024, 12, 31))
    ]
    assert collect_rows(hire_range_df) == [(date(2019, 12, 31), date(2023, 12, 31))]


def test_sales_use_product_prices_and_independently_sampled_columns(sources):
    sales = sources["sales_facts"].collect()
    prices = {row.product_id: row.unit_price for row in sources["products"].collect()}
    for row in sales:
        assert tuple(row) == make_sale_row(
            *row[:6], prices[row.product_id], row.discount
        )
    assert {row.discount * 1000 for row in sales} == set(range(201))
    pairs = ((row.quantity - 1, row.customer_id % 10) for row in sales)
    assert_uniform(pairs, list(product(range(10), repeat=2)))
    assert_uniform(
        ((row.customer_id - row.salesperson_id) % 10 for row in sales), range(10)
    )


def test_generation_requires_no_shuffle(sources):
    assert not any("Exchange" in get_final_plan(df) for df in sources.values())


def test_rows_depend_on_seed_not_execution_plan(spark, sources, as_if_large):
    dimensions = [
        Population.of(sources[parent.name].repartition(5), key)
        for key, parent in SOURCES.foreign_keys(SALES).items()
    ]
    expected = collect_rows(sources["sales_facts"])[:3_000]
    assert_rows_equal(tables.generate_sales(spark, 3_000, dimensions), expected)
    reseeded_df = generate_sources(spark, replace(SPEC, seed=43, sales=3_000))[
        "sales_facts"
    ]
    assert not set(collect_rows(reseeded_df)) & set(expected)


def test_sales_generation_handles_dimension_id_gaps_and_null_prices(spark, awkward_dir):
    input_tables = make_edge_case_tables()
    sales = queries.gen_sales_facts(spark, awkward_dir).collect()
    assert sorted(row.sale_id for row in sales) == list(
        range(1, len(input_tables["sales_facts"]) + 1)
    )
    for key, parent in SOURCES.foreign_keys(SALES).items():
        assert_uniform(
            (row[key] for row in sales), [row[0] for row in input_tables[parent.name]]
        )
    prices = {row[0]: row[-1] for row in input_tables["products"]}
    assert all(row.unit_price == prices[row.product_id] for row in sales)
    assert {row.total_amount for row in sales if row.unit_price is None} == {None}


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.gen_products, "products"),
        (queries.gen_customers, "customers"),
        (queries.gen_sales_people, "sales_people"),
    ],
)
def test_foreign_keys_are_sampled_uniformly_from_parent_table(
    spark, awkward_dir, empty_dir, query, table
):
    ((key, parent),) = SOURCES.foreign_keys(SOURCES.table(table)).items()
    rows = query(spark, awkward_dir).collect()
    assert len(rows) == len(make_edge_case_tables()[table])
    assert_uniform(
        (row[key] for row in rows),
        [row[0] for row in make_edge_case_tables()[parent.name]],
    )
    assert collect_rows(query(spark, empty_dir)) == []


@pytest.mark.parametrize(
    "change", [{"products": 0}, {"sales": -1}, {"last_day": date(2000, 1, 1)}]
)
def test_rejects_invalid_dataset_spec(spark, change):
    with pytest.raises(ValueError):
        generate_sources(spark, DatasetSpec(**change))
