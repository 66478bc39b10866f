"""Tests that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from salesmart.analytics import estimates, queries
from salesmart.warehouse import build_snowflake
from tests.datasets import make_sample_tables
from tests.support import (
    assert_rows_equal,
    make_table_dfs,
    collect_rows,
    run_duckdb_sql,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_leading_columns(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_approx_unique_customers_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT category_name, region_name, quarter, year, count(*), count(DISTINCT customer_id)
        FROM sales_facts JOIN time_dimension USING (time_id) JOIN products USING (product_id)
        JOIN subcategories USING (subcategory_id) JOIN categories USING (category_id)
        JOIN customers USING (customer_id) JOIN cities USING (city_id)
        JOIN regions USING (region_id) GROUP BY ALL
    """
    exact = index_by_leading_columns(run_duckdb_sql(exact_sql, data_dir)[1])
    estimated = index_by_leading_columns(
        queries.approx_unique_customers(spark, data_dir).collect()
    )
    assert estimated == pytest.approx(exact, rel=0.15, abs=3)
    within_tolerance = [
        estimated[group] == pytest.approx(exact[group], rel=0.05, abs=2)
        for group in exact
    ]
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)


def test_approx_customer_reach_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT kind, date_trunc(kind, date)::DATE, count(DISTINCT date), count(DISTINCT customer_id)
        FROM sales_facts JOIN time_dimension USING (time_id),
             (VALUES ('month'), ('quarter'), ('year')) kinds(kind)
        WHERE customer_id IS NOT NULL GROUP BY ALL
    """
    exact = index_by_leading_columns(run_duckdb_sql(exact_sql, data_dir)[1])
    estimated = index_by_leading_columns(
        queries.approx_customer_reach(spark, data_dir).collect()
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketch_size_is_bounded_for_a_million_buyers(spark):
    sales_df = spark.range(2_000_000).selectExpr(
        "id % 3 + 1 AS time_id", "id DIV 2 AS customer_id"
    )
    warehouse = build_snowflake(
        spark, make_table_dfs(spark, make_sample_tables())
    ).with_facts(sales_df)
    sketches_df = estimates.daily_buyer_sketches(warehouse)
    assert max(collect_rows(sketches_df.selectExpr("length(buyers)")))[0] < 140_000
    reach = collect_rows(estimates.customer_reach(sketches_df, ["year"]))
    assert reach == [("year", date(2022, 1, 1), 3, pytest.approx(1_000_000, rel=0.03))]


def test_approx_sale_quantiles_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT region_id, list(total_amount::DOUBLE ORDER BY total_amount)
        FROM sales_facts JOIN customers USING (customer_id) JOIN cities USING (city_id)
        JOIN regions USING (region_id) WHERE total_amount IS NOT NULL GROUP BY ALL
    """
    amounts = dict(run_duckdb_sql(exact_sql, data_dir)[1])
    estimated = collect_rows(queries.approx_sale_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (region, len(amounts[region])) for region in amounts
    }
    for region, count, *quantiles in estimated:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts[region], amount) + 1
            max_rank = bisect_right(amounts[region], amount)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT sales_facts ON time_id, product_id, customer_id, salesperson_id)
        GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM sales_facts)
    """
    assert_rows_equal(
        queries.approx_heavy_keys(spark, data_dir),
        run_duckdb_sql(exact_sql, data_dir)[1],
    )


def test_finds_heavy_hitter_at_exact_threshold_among_unique_keys(spark):
    keys_df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 1010 THEN -2 ELSE id END AS key"
    )
    assert collect_rows(estimates.find_heavy_hitters(keys_df, ["key"])) == [
        ("key", -1, 1000)
    ]
