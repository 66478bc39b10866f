"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re

import pytest

from salesmart.analytics import queries as analytics
from salesmart.generation.tables import DatasetSpec, generate_sources
from salesmart.learning import queries as learning
from salesmart.loading import queries as loading
from salesmart.loading.layouts import count_matched_sales
from salesmart.plans import queries as reports
from salesmart.plans.reports import monthly_trend
from salesmart.sources.catalog import save_warehouse
from salesmart.sources.parquet import read_sources, snowflake_views, write_sources
from salesmart.sources.scratch import create_scratch_folder
from salesmart.streaming.ingest import FactIngest
from salesmart.warehouse import build_star
from tests.support import (
    assert_skew_join_applied,
    get_final_plan,
    overridden,
    capture_executed_plans,
    count_scanned_rows,
)


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    """Return a directory of sample tables with sales skewed to one customer and one product."""
    sources = dict(read_sources(spark, sample_dir))
    sales_df = sources["sales_facts"]
    hot_key_row = sales_df.first()
    skewed_columns = ["customer_id", "product_id"]
    sources["sales_facts"] = sales_df.repartition(8).selectExpr(
        *(column for column in sales_df.columns if column not in skewed_columns),
        *(
            f"if(hash(sale_id, '{key}') % 3 = 0, {key}, {hot_key_row[key]}) AS {key}"
            for key in skewed_columns
        ),
    )
    sources["products"] = sources["products"].repartition(8)
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    write_sources(spark, sources, output_dir)
    return output_dir


def get_scanned_columns(plan):
    return sorted(
        re.sub(r"#\d+L?", "", c) for c in re.findall(r"FileScan parquet \[(.*?)]", plan)
    )


def test_report_scans_only_required_tables_and_columns(spark, sample_dir):
    assert get_scanned_columns(
        get_final_plan(reports.sales_by_region_snowflake(spark, sample_dir))
    ) == [
        "city_id,region_id",
        "customer_id,city_id",
        "customer_id,total_amount",
        "region_id,region_name",
    ]


def test_small_flattened_dimensions_are_broadcast_without_aqe(spark, sample_dir):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_final_plan(reports.category_region_quarter_star(spark, sample_dir))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_nothing_is_broadcast_above_the_threshold(spark, sample_dir, as_if_large):
    assert "Broadcast" not in get_final_plan(
        reports.category_region_quarter_star(spark, sample_dir)
    )


def count_linked_sales(spark, data_dir):
    return count_matched_sales(snowflake_views(spark, data_dir))


def ingest_as_one_batch(spark, data_dir):
    snowflake = snowflake_views(spark, data_dir)
    job = FactIngest(snowflake, create_scratch_folder(spark, "stream"))
    job.write_batch(snowflake.facts, 0)
    return job.read()


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (reports.category_region_quarter_snowflake, ["product_id"]),
        (analytics.top_products_per_region, ["customer_id"]),
        (analytics.approx_sale_quantiles, ["customer_id"]),
        (analytics.approx_unique_customers, ["customer_id|product_id"]),
        (analytics.products_bought_together, ["item"]),
        (loading.sales_wide_table, ["customer_id", "product_id"]),
        (loading.load_snowflake_validated, ["customer_id", "product_id"]),
        (count_linked_sales, ["customer_id", "product_id"]),
        (ingest_as_one_batch, ["customer_id", "product_id"]),
        (learning.recommend_products, ["shelf"]),
        (learning.suggest_subcategory, ["token"]),
    ],
)
def test_row_level_joins_use_skew_join_optimization(spark, skewed_dir, query, hot_keys):
    assert_skew_join_applied(spark, lambda: query(spark, skewed_dir), hot_keys)


def test_sales_are_aggregated_by_customer_before_join(spark, sample_dir, as_if_large):
    plan = get_final_plan(reports.sales_by_region_star(spark, sample_dir))
    join_to_scan_plan = re.search(r"Join \[customer_id.*?FileScan", plan, re.DOTALL)[0]
    assert "partial_sum" in join_to_scan_plan
    assert join_to_scan_plan.count("Exchange") == 1


def test_year_filter_is_pushed_down_to_sales_scan(spark, sample_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_final_plan(reports.monthly_trend_star(spark, sample_dir))
    assert "GreaterThanOrEqual(time_id,366), LessThanOrEqual(time_id,730)" in plan


def test_single_year_report_skips_other_years_even_if_source_is_unsorted(
    spark, tmp_path, as_if_large
):
    unsorted_star = build_star(
        spark, generate_sources(spark, DatasetSpec(sales=24_000))
    )
    trend_df = monthly_trend(save_warehouse(unsorted_star, str(tmp_path)), 2022)
    assert 7_500 < count_scanned_rows(trend_df, "sales_facts") < 12_500


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        reports.top_products_star(spark, sample_dir)
    )
    per_region_plan = get_final_plan(
        analytics.top_products_per_region(spark, sample_dir)
    )
    assert re.search(r"WindowGroupLimit .*Partial", per_region_plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.daily_running_sales,
        analytics.product_abc_classes,
        loading.star_dim_customer,
    ],
)
def test_no_cross_join_python_udf_or_unpartitioned_window(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    # Only an ungrouped partial aggregate (one row per task) may be shuffled to a single partition.
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        "HashAggregate(keys=[], functions=[partial_" in child
        for child in single_partition_inputs
    )


def test_ingest_avoids_shuffle_join_when_dimension_exceeds_broadcast_threshold(
    spark, sample_dir
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        plans = capture_executed_plans(
            spark, lambda: ingest_as_one_batch(spark, sample_dir)
        )
    assert re.findall(r"(\w+Join) \[customer_id.*LeftOuter", plans) == [
        "BroadcastHashJoin"
    ]
