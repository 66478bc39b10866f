"""Loads and reports avoid unnecessary shuffles of sales and shuffle only required columns."""

import re

from salesmart.loading import cycle
from salesmart.loading.layouts import load_star_from_snowflake
from salesmart.maintenance.star import refresh_star
from salesmart.model import FACTS, SNOWFLAKE
from salesmart.plans.summarize import summarize
from salesmart.queries import QUERIES
from salesmart.sources.catalog import replace_table
from salesmart.sources.parquet import read_table
from salesmart.warehouse import build_star
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    make_table_dfs,
    overridden,
    capture_executed_plans,
    collect_rows,
)

DAY_SHUFFLE = "Exchange rangepartitioning(time_id"


def test_derived_star_load_and_refresh_do_not_shuffle_full_sales_rows(spark, tmp_path):
    snowflake_dir = f"{tmp_path}/snowflake"
    star_dir = f"{tmp_path}/star"
    sources = make_sample_tables()
    cycle.load_layout(spark, SNOWFLAKE, make_table_dfs(spark, sources), str(tmp_path))
    plans = capture_executed_plans(
        spark, lambda: load_star_from_snowflake(spark, snowflake_dir, star_dir).facts
    )
    updated_sales = [
        *sources["sales_facts"][2:],
        make_sale_row(1, customer=None),
        make_sale_row(9),
        make_sale_row(9),
    ]
    replace_table(make_df(spark, FACTS, updated_sales), snowflake_dir, FACTS)

    def refresh_and_check():
        report_df = refresh_star(spark, snowflake_dir, star_dir, [FACTS])
        assert collect_rows(report_df) == [("sales_facts", 7, 3, 2, True)]
        return report_df

    plans += capture_executed_plans(spark, refresh_and_check)
    assert DAY_SHUFFLE not in plans and not re.search(
        r"keys=\[[^]]*total_amount", plans
    )
    assert_rows_equal(read_table(spark, star_dir, FACTS), updated_sales)


def test_dimensions_too_large_to_broadcast_use_shuffled_hash_join(spark, sample_dir):
    no_aqe_hash_join_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"
    }
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **no_aqe_hash_join_conf}
    ):
        plans = capture_executed_plans(
            spark, lambda: QUERIES["approx_unique_customers"](spark, sample_dir)
        )
    assert (
        re.findall(r"(\w+Join) \[(?:customer|product)_id", plans)
        == ["ShuffledHashJoin"] * 2
    )


def test_wide_table_adds_hierarchy_attributes_after_large_joins(spark, sample_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}):
        plans = capture_executed_plans(
            spark, lambda: QUERIES["sales_wide_table"](spark, sample_dir)
        )
    customer_join_subplan = re.split(r"Join \[customer_id", plans, maxsplit=1)[1]
    sales_projection = re.search(
        r"Project \[[^\n]*sale_id[^\n]*", customer_join_subplan
    )[0]
    assert not re.search("category_name|region|date", sales_projection)


def test_distinct_customer_count_shuffles_once_and_is_exact_when_salted(
    spark, sample_dir, monkeypatch
):
    query = QUERIES["category_region_quarter_star"]
    expected = collect_rows(query(spark, sample_dir))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(query(spark, sample_dir))
        # One shuffle for sales and one for customers.
        assert plan.count("Exchange hashpartitioning(customer_id") == 2
        monkeypatch.setattr("salesmart.operators.sizing._HOT_ROWS", 200)
        assert "_salt" in capture_executed_plans(
            spark, lambda: query(spark, sample_dir)
        )
        assert_rows_equal(query(spark, sample_dir), expected, ordered=True)


def test_customer_skew_detection_is_limited_to_filtered_period(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("salesmart.operators.sizing._HOT_ROWS", 100)
    skewed_time_id, normal_time_id = (
        row[0] for row in make_sample_tables()["time_dimension"][:2]
    )
    sales = [make_sale_row(n, time_id=skewed_time_id) for n in range(150)] + [
        make_sale_row(150, time_id=None)
    ]
    sales += [make_sale_row(151, time_id=normal_time_id)] * 2 + [
        make_sale_row(152, time_id=normal_time_id, customer=None)
    ]
    star = build_star(
        spark, make_table_dfs(spark, make_sample_tables() | {"sales_facts": sales})
    )
    group_by = ["time_id", "customer.region_name"]
    measures = ["transaction_count", "unique_customers"]
    for time_id, expected_count, is_salted in (
        (skewed_time_id, 150, True),
        (normal_time_id, 2, False),
    ):
        report_df = summarize(star, group_by, measures, where={"time_id": time_id})
        assert ("_salt" in get_final_plan(report_df)) == is_salted
        assert collect_rows(report_df.select(measures)) == [(expected_count, 1)]


def test_pipeline_sorts_sales_within_source_files_without_shuffle(spark, tmp_path):
    sales = [make_sale_row(n, time_id=n * 37 % 100 + 1) for n in range(100)]
    sources = make_table_dfs(spark, make_sample_tables() | {"sales_facts": sales})
    plans = capture_executed_plans(
        spark, lambda: cycle.run_pipeline(spark, sources, str(tmp_path)).comparison
    )
    assert DAY_SHUFFLE not in plans
    for layout in ("star", "snowflake"):
        stored_df = read_table(spark, f"{tmp_path}/{layout}", FACTS)
        assert_rows_equal(stored_df, sales)
        time_ids = collect_rows(
            spark.read.parquet(stored_df.inputFiles()[0]).select("time_id")
        )
        assert time_ids == sorted(time_ids)


def test_both_layouts_share_one_sales_shuffle(spark, tmp_path):
    sources = make_table_dfs(spark, make_sample_tables())
    output_dir = str(tmp_path)
    plans = capture_executed_plans(
        spark, lambda: cycle.load_layouts(spark, sources, output_dir)["star"].facts
    )
    assert plans.count(DAY_SHUFFLE) == 1
    for layout in ("star", "snowflake"):
        assert_rows_equal(
            read_table(spark, f"{output_dir}/{layout}", FACTS),
            make_sample_tables()["sales_facts"],
        )
