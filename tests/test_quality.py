"""Each data quality check reports exactly the violations injected into a clean warehouse."""

from decimal import Decimal

import pytest

from salesmart.model import SALES
from salesmart.quality.constraints import check_constraints
from salesmart.quality.members import members_dropped_from_star
from salesmart.quality.profile import column_profile
from salesmart.quality.sales import check_sale_values, find_net_amount_mismatches
from salesmart.warehouse import build_snowflake, build_star
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import assert_rows_equal, make_df, make_table_dfs, collect_rows


@pytest.mark.parametrize(
    ("build", "constraints"), [(build_star, 37), (build_snowflake, 54)]
)
def test_clean_warehouse_has_no_constraint_violations(spark, build, constraints):
    results = check_constraints(
        build(spark, make_table_dfs(spark, make_sample_tables()))
    ).collect()
    assert [row.violations for row in results] == [0] * constraints


def test_violations_are_counted_per_constraint(spark):
    tables = make_sample_tables()
    tables["sales_facts"] += [
        tables["sales_facts"][0],
        make_sale_row(7, customer=99),
        make_sale_row(8, seller=None),
    ]
    tables["products"][2] = (3, None, "", 2, Decimal("10.05"))
    tables["categories"] += [(3, "Tools"), (4, "Tools ")]
    tables["countries"] += [(None, "Keyless")]
    tables["regions"][1] = (2, "South", 99)
    results = check_constraints(build_snowflake(spark, make_table_dfs(spark, tables)))
    expected = [
        ("sales_facts", "primary_key", "sale_id", 2),
        ("dim_country", "primary_key", "country_id", 1),
        ("dim_product", "not_null", "product_name", 1),
        ("sales_facts", "not_null", "salesperson_id", 1),
        ("dim_category", "unique", "category_name", 2),
        ("sales_facts", "foreign_key", "customer_id", 1),
        ("dim_region", "foreign_key", "country_id", 1),
    ]
    assert_rows_equal(results.where("violations > 0"), expected)


def test_dropped_members_report_first_unresolved_foreign_key(spark):
    tables = make_sample_tables()
    tables["regions"][1] = (2, "South", 99)
    tables["subcategories"][1] = (2, None, None)
    expected = [
        ("dim_customer", 2, "country_id", 99, 2, Decimal("10009.05")),
        ("dim_salesperson", 1, "country_id", 99, 3, Decimal("16000.00")),
        ("dim_product", 3, "category_id", None, 1, Decimal("9.05")),
    ]
    assert_rows_equal(
        members_dropped_from_star(
            build_snowflake(spark, make_table_dfs(spark, tables))
        ),
        expected,
    )


def test_net_amounts_round_half_away_from_zero_without_overflow(spark):
    def make_sale_with_total(sale_id, quantity, price, discount, total):
        return (sale_id, 1, 1, 1, 1, quantity, Decimal(price), Decimal(discount), total)

    sales = [
        make_sale_with_total(1, 1, "10.05", "0.1", Decimal("9.05")),
        make_sale_with_total(2, -1, "10.05", "0.1", Decimal("-9.04")),
        make_sale_with_total(3, None, "10.05", "0.1", Decimal("1.00")),
        make_sale_with_total(4, 2**31 - 1, "9999999999.99", "-9.999", None),
    ]
    expected = [
        (2, Decimal("-9.04"), Decimal("-9.05"), Decimal("0.01")),
        (4, None, Decimal("236201726333293798273.67"), None),
    ]
    assert_rows_equal(
        find_net_amount_mismatches(make_df(spark, SALES, sales * 2)), expected
    )


def test_value_range_bounds_are_inclusive(spark):
    sales = [
        make_sale_row(1, quantity=10, price="1000", discount="0.2"),
        make_sale_row(2, quantity=11, price="10", product=99),
        make_sale_row(3, price="5000.01", discount="0.5"),
    ]
    result = check_sale_values(
        make_df(spark, SALES, sales),
        make_table_dfs(spark, make_sample_tables())["products"],
    )
    assert collect_rows(result) == [
        ("quantity_range", 3, 1, Decimal("110.00")),
        ("discount_range", 3, 1, Decimal("2500.01")),
        ("price_range", 3, 1, Decimal("2500.01")),
        ("list_price", 2, 1, Decimal("2500.01")),
    ]


def test_column_profile_distinguishes_null_from_empty_string(spark):
    names_df = make_df(
        spark, "name string", [(None,), (None,), (None,), ("",), ("",), (" ",)]
    )
    assert collect_rows(column_profile({"names": names_df})) == [
        ("names", "name", 6, 3, 2, 2)
    ]
