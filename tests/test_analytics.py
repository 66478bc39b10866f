"""Tests for sales analytics on small datasets with hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from salesmart.analytics import baskets, identity, rankings, rollups, trends
from salesmart.analytics.bridge import revenue_change_bridge
from salesmart.comparison.footprint import text_footprint
from salesmart.comparison.timings import timing_summary_by_query
from salesmart.loading.reshape import denormalize_sales
from salesmart.model import CUSTOMERS, QUERY_TIMINGS
from salesmart.quality import members
from salesmart.quality.dependencies import column_dependencies
from salesmart.warehouse import build_snowflake, flatten
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import assert_rows_equal, make_df, make_table_dfs

IN_2023, IN_2024 = 400, 800


@pytest.fixture(scope="module")
def shop(spark):
    """Return a snowflake schema factory for ``make_sample_tables`` that accepts table overrides."""
    sources = make_table_dfs(spark, make_sample_tables())
    return lambda **overrides: build_snowflake(
        spark, sources | make_table_dfs(spark, overrides)
    )


def test_cube_distinguishes_null_names_from_subtotals_and_counts_distinct_customers(
    shop,
):
    sales = [
        make_sale_row(1, product=1),
        make_sale_row(2, product=3, price="5"),
        make_sale_row(3, product=3, customer=2),
    ]
    cube_df = rollups.sales_cube(
        shop(sales_facts=sales, categories=[(1, "Tools"), (2, None)])
    )
    columns = [
        "rolled_up",
        "category_name",
        "region_name",
        "total_sales",
        "unique_customers",
    ]
    expected = [
        (3, "Tools", None, 10, 1),
        (3, None, None, 15, 2),
        (5, None, "North", 15, 1),
        (5, None, "South", 10, 1),
        (7, None, None, 25, 2),
    ]
    assert_rows_equal(cube_df.where("rolled_up IN (3, 5, 7)").select(columns), expected)


def test_geography_rollup_separates_regions_with_same_name(shop):
    sales = [
        make_sale_row(1, price="60"),
        make_sale_row(2, customer=3, price="50"),
        make_sale_row(3, customer=2, quantity=-1),
    ]
    expected = [
        ("all", None, None, 100, 3, None),
        ("country", 1, "Aland", 100, 3, 1.0),
        ("region", 1, "North", 60, 1, 0.6),
        ("region", 2, "South", -10, 1, -0.1),
        ("region", 3, "North", 50, 1, 0.5),
        ("city", 1, "Ash", 60, 1, 1.0),
        ("city", 2, "Birch", -10, 1, None),
        ("city", 3, "Cedar", 50, 1, 1.0),
    ]
    assert_rows_equal(rollups.geography_rollup(shop(sales_facts=sales)), expected)


@pytest.mark.parametrize("sales", [[], [make_sale_row(1, product=99, customer=99)]])
def test_grand_total_is_returned_for_empty_or_unmatched_sales(shop, sales):
    snowflake = shop(sales_facts=sales)
    assert_rows_equal(
        rollups.geography_rollup(snowflake), [("all", None, None, None, 0, None)]
    )
    assert_rows_equal(
        rollups.sale_amount_statistics(snowflake), [(None, 0, None, None, 0)]
    )


def test_median_for_odd_and_even_row_counts(shop):
    overall = (None, 6, 22509.05 / 6, 3250.0, 3)
    expected = [(1, 5, 4500.0, 4500.0, 2), (2, 1, 9.05, 9.05, 1), overall]
    assert_rows_equal(rollups.sale_amount_statistics(shop()), expected)


def test_buyer_seller_matrix_aggregates_sales(shop):
    expected = [
        (1, 1, 4500, 1, 1, 1 / 3),
        (1, 2, Decimal("9.05"), 1, 1, 1 / 3),
        (1, 3, 2000, 1, 1, 1 / 3),
        (2, 1, 6000, 2, 1, 2 / 3),
        (2, 2, 10000, 1, 1, 1 / 3),
    ]
    assert_rows_equal(rollups.buyer_seller_matrix(shop()), expected)


def test_top_products_breaks_ties_by_lowest_id(shop):
    sales = [
        make_sale_row(1, product=2),
        make_sale_row(2, product=1),
        make_sale_row(3, product=3, quantity=2),
    ]
    top_products_df = rankings.top_products_per_region(shop(sales_facts=sales), n=2)
    assert_rows_equal(
        top_products_df,
        [(1, 2022, 1, 3, "Solo", 20, 2), (1, 2022, 2, 1, "Twin", 10, 1)],
    )


def test_salesperson_rank_is_shared_on_ties_and_includes_people_without_sales(shop):
    people = [(n, f"S{n}", None, 1) for n in (1, 2, 3)] + [(4, "Alone", None, 2)]
    snowflake = shop(
        sales_people=people,
        sales_facts=[make_sale_row(1, seller=1), make_sale_row(2, seller=2)],
    )
    ranks_df = rankings.salesperson_region_rank(snowflake)
    expected = [(1, 1, 1.5), (2, 1, 1.5), (3, 3, 0.0), (4, 1, None)]
    assert_rows_equal(
        ranks_df.select("salesperson_id", "region_rank", "ratio_to_region_mean"),
        expected,
    )


@pytest.mark.parametrize(
    ("prices", "classes"),
    [
        (["80", "15", "5"], "ABC"),
        (["79.99", "15", "5.01"], "AAB"),
        (["80", "20", "0"], "AB"),
    ],
)
def test_abc_class_boundaries_are_80_and_95_percent(shop, prices, classes):
    sales = [
        make_sale_row(n, product=n, price=price) for n, price in enumerate(prices, 1)
    ]
    result = rankings.product_abc_classes(shop(sales_facts=sales))
    assert_rows_equal(result.select("product_id", "abc_class"), enumerate(classes, 1))


def test_growth_is_null_after_month_without_sales(shop):
    sales = [
        make_sale_row(n, day, quantity=n) for n, day in enumerate([1, 32, 91, 366], 1)
    ]
    expected = [
        (1, date(2022, 1, 1), 10, None, None),
        (1, date(2022, 2, 1), 20, 2.0, None),
        (1, date(2022, 4, 1), 30, None, None),
        (1, date(2023, 1, 1), 40, None, 4.0),
    ]
    assert_rows_equal(trends.category_monthly_growth(shop(sales_facts=sales)), expected)


def test_moving_average_spans_year_boundary_while_running_total_resets(shop):
    daily_df = trends.daily_running_sales(
        shop(sales_facts=[make_sale_row(1, 2), make_sale_row(2, 365, quantity=7)])
    )
    date_filter = (
        "sale_date IN ('2022-01-02', '2022-12-31', '2023-01-06', '2023-01-07')"
    )
    expected = [
        (1, date(2022, 1, 2), 10, 5.0, 10),
        (1, date(2022, 12, 31), 70, 10.0, 80),
        (1, date(2023, 1, 6), 0, 10.0, 0),
        (1, date(2023, 1, 7), 0, 0.0, 0),
    ]
    assert_rows_equal(daily_df.where(f"region_id = 1 AND {date_filter}"), expected)


def test_cohort_retention_counts_distinct_customers_per_month(shop):
    visits = [(1, 1), (2, 31), (1, 60), (1, 61), (3, 60)]
    sales = [
        make_sale_row(n, day, customer=customer)
        for n, (customer, day) in enumerate(visits)
    ]
    january = date(2022, 1, 1)
    march = date(2022, 3, 1)
    expected = [
        (january, 0, 2, 1.0, 20),
        (january, 2, 1, 0.5, 20),
        (march, 0, 1, 1.0, 10),
    ]
    assert_rows_equal(
        trends.customer_cohort_retention(shop(sales_facts=sales)), expected
    )


@pytest.mark.parametrize(
    ("support", "expected"),
    [(0.25, [("1", 3), ("2", 2), ("1,2", 1)]), (0.26, [("1", 3), ("2", 2)])],
)
def test_frequent_itemset_min_support_is_inclusive(shop, support, expected):
    purchases = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 2), (4, 3)]
    sales = [
        make_sale_row(n, day, product) for n, (day, product) in enumerate(purchases)
    ]
    itemsets_df = baskets.frequent_subcategory_sets(shop(sales_facts=sales), support)
    assert_rows_equal(itemsets_df.select("subcategory_ids", "basket_count"), expected)


def test_identity_clusters_link_only_on_valid_contact_details(spark):
    # These email addresses and phone numbers are synthetic test data.
    contacts = [
        (" Ann@Example.com ", "-"),
        ("ann@example.com", "555-0100"),
        (None, "(555) 0100"),
        ("n/a", "55-0100"),
        ("n/a", "55-0100"),
        ("É@example.com", None),
        ("é@example.com", "-"),
    ]
    rows = [
        (n, "C", email, phone, 1, None) for n, (email, phone) in enumerate(contacts, 1)
    ]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in (4, 5, 6, 7))]
    assert_rows_equal(
        identity.identity_clusters(make_df(spark, CUSTOMERS, rows)), expected
    )


def test_revenue_bridge_rounds_half_cents_away_from_zero_and_reconciles(shop):
    sales = [
        make_sale_row(1, IN_2023, product=1, price="10.00"),
        make_sale_row(2, IN_2023, product=1, price="10.01"),
        make_sale_row(3, IN_2024, product=1, price="12", discount="0.25"),
        make_sale_row(4, IN_2023, product=3, quantity=2),
        make_sale_row(5, IN_2024, product=3, quantity=-1),
        make_sale_row(6, time_id=1, product=2),
    ]
    expected = [
        (1, Decimal("20.01"), 9, Decimal("-10.01"), 2, 0, -3),
        (2, 20, -10, 0, 0, -30, 0),
    ]
    assert_rows_equal(
        revenue_change_bridge(shop(sales_facts=sales), 2023, 2024), expected
    )


def test_dependencies_treat_null_and_empty_string_as_values(spark):
    rows = [
        ("Ash", "N"),
        ("Ash", "N"),
        ("Ash", None),
        ("Ash", ""),
        (None, "S"),
        ("", "W"),
    ]
    expected = [
        ("city", "region", 6, 3, 1, 2, False),
        ("region", "city", 6, 5, 0, 0, True),
    ]
    assert_rows_equal(
        column_dependencies(make_df(spark, "city string, region string", rows)),
        expected,
    )


def test_members_without_sales_report_latest_sale_across_all_years(shop):
    people = [*make_sample_tables()["sales_people"], (3, "New", None, None)]
    expected = [
        ("products", 3, date(2024, 12, 31)),
        ("customers", 2, date(2024, 12, 31)),
        ("sales_people", 3, None),
    ]
    assert_rows_equal(
        members.members_without_sales(shop(sales_people=people), 2023), expected
    )


def test_duplicate_names_require_exact_non_null_match(spark):
    cities = [(1, "Ash", 1), (2, "ash", 1), (3, "Ash ", 1), (4, None, 1), (5, None, 1)]
    duplicates_df = members.find_duplicate_names(
        make_table_dfs(spark, make_sample_tables() | {"cities": cities})
    )
    assert_rows_equal(
        duplicates_df, [("regions", "North", 2, 1, 3), ("products", "Twin", 2, 1, 2)]
    )


def test_text_footprint_counts_utf8_bytes_and_star_schema_duplication(shop):
    expected = [
        ("country_name", 2, 12, 5, 25),
        ("region_name", 3, 15, 5, 25),
        ("city_name", 3, 13, 3, 13),
        ("category_name", 2, 11, 3, 16),
        ("subcategory_name", 2, 13, 3, 17),
    ]
    assert_rows_equal(text_footprint(flatten(shop()), shop()), expected)


def test_timing_summary_excludes_failed_runs(spark):
    runs = [("q", 10.0, 30.0), ("q", 20.0, 20.0), ("q", None, 1.0), ("Q", 0.0, 4.0)]
    timings_df = make_df(
        spark,
        QUERY_TIMINGS,
        [(n, datetime(2023, 1, 1), *r) for n, r in enumerate(runs)],
    )
    expected = [("q", 2, 15.0, 25.0, 1, 25 / 15), ("Q", 1, 0.0, 4.0, 0, None)]
    assert_rows_equal(timing_summary_by_query(timings_df), expected)


def test_denormalize_sales_includes_both_regions_and_drops_unmatched_sales(shop):
    sales = [
        make_sale_row(1, 32, product=3, quantity=2),
        make_sale_row(2, seller=99),
        make_sale_row(3, time_id=None),
    ]
    names = ("Solo", "М'ясо", "Їжа", "C1", "Ash", "North", "S1", "South")
    expected = [(1, date(2022, 2, 1), *names, 2, 10, 0, 20)]
    assert_rows_equal(denormalize_sales(shop(sales_facts=sales)), expected)
