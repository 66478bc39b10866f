"""Tests for comparing query results and timings between the star and snowflake layouts."""

import json

import pytest

from salesmart.comparison import queries
from salesmart.comparison.benchmark import TIMING_LOG, benchmark_layouts
from salesmart.comparison.equivalence import compare_layouts
from salesmart.comparison.footprint import stored_sizes
from salesmart.comparison.timings import timing_summary, with_speed_comparison
from salesmart.sources.catalog import save_warehouse
from salesmart.sources.parquet import read_table
from salesmart.warehouse import build_snowflake, build_star
from tests.datasets import make_sample_tables
from tests.support import (
    assert_rows_equal,
    make_df,
    make_table_dfs,
    overridden,
    collect_rows,
    write_tables,
)

QUERY_TIMINGS_SCHEMA = (
    "query_name string, star_time_ms double, snowflake_time_ms double"
)


def build_layouts(spark, tables):
    sources = make_table_dfs(spark, tables)
    return build_star(spark, sources), build_snowflake(spark, sources)


def test_layouts_differ_when_region_has_null_country(spark):
    tables = make_sample_tables()
    tables["regions"][1] = (2, "South", None)
    assert collect_rows(compare_layouts(*build_layouts(spark, tables))) == [
        ("sales_by_region", 1, 2, 0, 1),
        ("top_products", 3, 3, 0, 0),
        ("monthly_trend", 3, 3, 0, 0),
        ("salesperson_performance", 1, 2, 0, 1),
        ("category_region_quarter", 1, 1, 0, 0),
    ]


def test_stored_sizes_match_file_sizes(spark, tmp_path):
    warehouse = save_warehouse(
        build_layouts(spark, make_sample_tables())[0], str(tmp_path)
    )
    expected = [
        (
            name,
            row_count,
            sum(
                file.stat().st_size for file in tmp_path.glob(f"{name}.parquet/part-*")
            ),
        )
        for name, row_count in zip(warehouse.tables, [3, 3, 2, 1096, 6], strict=True)
    ]
    with overridden(spark, {"spark.sql.sources.fileCompressionFactor": "3"}):
        assert_rows_equal(stored_sizes(warehouse), expected)


def test_fact_table_size_is_equal_in_both_layouts(spark, awkward_dir):
    footprint = collect_rows(queries.layout_storage_footprint(spark, awkward_dir))
    sizes = {row[:2]: row[2:] for row in footprint}
    assert len(sizes) == 15
    assert sizes["star", "sales_facts"] == sizes["snowflake", "sales_facts"]


def test_winner_defaults_to_snowflake_for_ties_and_invalid_ratios(spark):
    runs = [
        ("fast", 10.0, 25.0),
        ("tie", 10.0, 10.0),
        ("slow", 20.0, 10.0),
        ("zero", 0.0, 5.0),
        ("clock step", 10.0, -5.0),
        ("failed", None, 5.0),
        ("hung", 5.0, float("inf")),
        ("garbled", float("nan"), 5.0),
    ]
    comparison_df = with_speed_comparison(
        make_df(spark, QUERY_TIMINGS_SCHEMA, runs)
    ).drop("star_time_ms", "snowflake_time_ms")
    assert collect_rows(comparison_df) == [
        ("fast", 2.5, "star", 2.5),
        ("tie", 1.0, "snowflake", 1.0),
        ("slow", 0.5, "snowflake", 2.0),
        ("zero", None, "snowflake", None),
        ("clock step", -0.5, "snowflake", None),
    ]


def test_summary_distinguishes_mean_ratio_from_ratio_of_means(spark):
    runs = [("a", 10.0, 30.0), ("b", 20.0, 20.0), ("c", 40.0, 60.0), ("d", 130.0, 65.0)]
    expected = (4, 50.0, 43.75, 30.0, 45.0, 2, 2, 1.5, 50.0, 0.875)
    assert_rows_equal(
        timing_summary(make_df(spark, QUERY_TIMINGS_SCHEMA, runs)), [expected]
    )


def test_benchmarks_append_to_log_with_result_previews(spark, tmp_path):
    for _ in range(2):
        benchmark = benchmark_layouts(
            *build_layouts(spark, make_sample_tables()), str(tmp_path), warm_ups=0
        )
    assert benchmark.summary.first().query_count == 10
    log_df = read_table(spark, str(tmp_path), TIMING_LOG)
    log_entry = log_df.where("query_name = 'top_products'").first()
    assert json.loads(log_entry.star_preview)[0]["total_sales"] == "16500.00"
    assert log_entry.star_preview == log_entry.snowflake_preview


def test_stored_layout_benchmark_reports_row_counts_timings_and_winners(
    spark, tmp_path
):
    runs = queries.benchmark_layouts(
        spark, write_tables(tmp_path, make_sample_tables())
    ).collect()
    assert [run.star_rows for run in runs] == [2, 3, 3, 2, 1]
    assert [run.snowflake_rows for run in runs] == [2, 3, 3, 2, 1]
    for run in runs:
        assert run.ratio == pytest.approx(run.snowflake_time_ms / run.star_time_ms)
        assert run.winner == ("star" if run.ratio > 1 else "snowflake")
