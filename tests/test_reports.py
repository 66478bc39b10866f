"""Test the standard reports and ad hoc summaries against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import desc

from salesmart.operators.frames import preview
from salesmart.plans import reports
from salesmart.plans.measures import Count, Distinct, Mean
from salesmart.plans.summarize import summarize
from salesmart.warehouse import build_snowflake, build_star
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import assert_rows_equal, make_table_dfs, collect_rows

EXPECTED_REPORTS = {
    "sales_by_region": [
        ("North", Decimal("12500.00"), 4, 3125.0),
        ("South", Decimal("10009.05"), 2, 5004.525),
    ],
    "top_products": [
        ("Twin", "Tools", Decimal("16500.00"), 7),
        ("Twin", "Tools", Decimal("6000.00"), 6),
        ("Solo", "Їжа", Decimal("9.05"), 1),
    ],
    "monthly_trend": [
        (1, "January", Decimal("5000.00"), 1),
        (2, "February", Decimal("4500.00"), 1),
        (3, "March", Decimal("2000.00"), 1),
    ],
    "salesperson_performance": [
        ("S1", "South", Decimal("16000.00"), 3, 16000 / 3),
        ("S2", "North", Decimal("6509.05"), 3, 6509.05 / 3),
    ],
    # Sale 5 totals exactly 10,000 and the min_sales threshold is exclusive, so its group is dropped.
    "category_region_quarter": [
        ("Tools", "North", "Q1", 2023, Decimal("11500.00"), 8, 0.1, 2)
    ],
}


@pytest.fixture(
    scope="module", params=[build_star, build_snowflake], ids=["star", "snowflake"]
)
def build(request, spark):
    return lambda **overrides: request.param(
        spark, make_table_dfs(spark, make_sample_tables() | overrides)
    )


@pytest.fixture(scope="module")
def warehouse(build):
    return build()


@pytest.mark.parametrize("name", reports.REPORTS)
def test_report_returns_expected_rows_in_order(warehouse, name):
    assert_rows_equal(
        reports.REPORTS[name](warehouse), EXPECTED_REPORTS[name], ordered=True
    )


def test_report_parameters(warehouse):
    assert collect_rows(reports.monthly_trend(warehouse, year=2022)) == [
        (12, "December", 1000, 1)
    ]
    assert len(collect_rows(reports.salesperson_performance(warehouse, n=1))) == 1
    lower_threshold_df = reports.category_region_quarter(
        warehouse, years=[2024], min_sales=9999.99
    )
    assert collect_rows(lower_threshold_df) == [
        ("Tools", "South", "Q1", 2024, 10000, 4, 0.0, 1)
    ]


def test_top_products_breaks_ties_by_lowest_id(build):
    tied_sales = [
        make_sale_row(1, product=2, quantity=2, price="2500"),
        make_sale_row(2, quantity=5, price="1000"),
    ]
    top_product_df = reports.top_products(build(sales_facts=tied_sales), n=1)
    assert collect_rows(top_product_df) == [("Twin", "Tools", 5000, 5)]


def test_sale_with_unknown_customer_is_excluded_only_from_customer_reports(build):
    warehouse = build(sales_facts=[make_sale_row(1, customer=99)])
    assert collect_rows(reports.sales_by_region(warehouse)) == []
    assert collect_rows(reports.top_products(warehouse)) == [("Twin", "Tools", 10, 1)]


def test_region_with_unknown_country_is_included_only_in_snowflake(spark):
    regions = [(1, "North", 1), (2, "South", 99), (3, "North", 1)]
    sources = make_table_dfs(spark, make_sample_tables() | {"regions": regions})
    expected = EXPECTED_REPORTS["sales_by_region"]
    assert_rows_equal(
        reports.sales_by_region(build_snowflake(spark, sources)), expected
    )
    assert_rows_equal(reports.sales_by_region(build_star(spark, sources)), expected[:1])


def test_summarize_groups_by_customer_and_salesperson_region(warehouse):
    result = summarize(
        warehouse,
        by=["customer.region_name", "salesperson.region_name"],
        measures=["transaction_count", "unique_customers", "unique_products"],
    )
    assert result.columns[:2] == ["customer_region_name", "salesperson_region_name"]
    expected = [
        ("North", "South", 2, 1, 1),
        ("North", "North", 2, 2, 1),
        ("South", "South", 1, 1, 1),
        ("South", "North", 1, 1, 1),
    ]
    assert_rows_equal(result, expected)


def test_summarize_filters_on_non_grouping_columns(warehouse):
    result = summarize(
        warehouse,
        by=[],
        measures={
            "sales": Count(),
            "buyers": Distinct("customer_id"),
            "size": Mean("quantity"),
        },
        where={
            "category_name": "Tools",
            "city_name": ["Ash", "Cedar"],
            "year": range(2023, 2025),
        },
    )
    assert_rows_equal(result, [(3, 2, 8 / 3)])


def test_summarize_handles_distinct_only_measure_and_empty_input(warehouse):
    unique_customers_df = summarize(
        warehouse, ["customer.region_name"], ["unique_customers"]
    )
    assert_rows_equal(unique_customers_df, [("North", 2), ("South", 1)])
    empty_year_df = summarize(
        warehouse, [], ["transaction_count", "total_sales"], where={"year": 1999}
    )
    assert collect_rows(empty_year_df) == [(0, None)]


def test_summarize_filters_on_null_value(build):
    warehouse = build(categories=[(1, "Tools"), (2, None)])
    result = summarize(
        warehouse, ["product_id"], ["total_sales"], where={"category_name": None}
    )
    assert collect_rows(result) == [(3, Decimal("9.05"))]


def test_summarize_distinguishes_list_price_from_charged_price(build):
    warehouse = build(sales_facts=[make_sale_row(1, product=1, price="900")])
    result = summarize(
        warehouse, ["product.unit_price"], {"charged": Mean("unit_price")}
    )
    assert collect_rows(result) == [(1000, 900.0)]


@pytest.mark.parametrize(
    ("by", "measures", "complaint"),
    [
        (["colour"], ["total_sales"], "no attribute colour"),
        (["product.region_name"], ["total_sales"], "no attribute product.region_name"),
        (
            ["region_name"],
            ["total_sales"],
            "salesperson.region_name or customer.region_name",
        ),
        (["year"], ["profit"], "unknown measure profit"),
        (["year"], [], "at least one measure"),
    ],
)
def test_summarize_rejects_invalid_or_ambiguous_arguments(
    warehouse, by, measures, complaint
):
    with pytest.raises(ValueError, match=complaint):
        summarize(warehouse, by, measures)


def test_sql_resolves_warehouse_tables_without_modifying_temp_views(spark, warehouse):
    spark.range(100).createTempView("sales_facts")
    try:
        query = """
            WITH big AS (SELECT * FROM sales_facts WHERE total_amount > 4500)
            SELECT sale_id, '{x}' FROM big ORDER BY sale_id DESC -- newest first
        """
        assert collect_rows(warehouse.sql(query)) == [(5, "{x}"), (2, "{x}")]
        assert spark.table("sales_facts").count() == 100
    finally:
        spark.catalog.dropTempView("sales_facts")
    expected_columns = warehouse.layout.table("dim_customer").columns
    assert warehouse.sql("SELECT * FROM dim_customer;").columns == expected_columns


def test_sql_cannot_modify_tables(warehouse):
    with pytest.raises(ParseException):
        warehouse.sql("DROP TABLE sales_facts")


def test_preview_includes_total_row_count(warehouse):
    amounts_df = warehouse.facts.select("sale_id", "total_amount")
    preview_df = preview(amounts_df, [desc("total_amount")], n=2)
    assert collect_rows(preview_df) == [(1, 5, 10000, 6), (2, 2, 5000, 6)]
