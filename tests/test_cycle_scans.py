"""Tests that the pipeline scans the sales CSV once and loads all rows unchanged into both layouts."""

import pytest

from salesmart.loading.cycle import load_layouts
from salesmart.model import FACTS
from salesmart.sources.catalog import sort_each_file
from salesmart.sources.csv import write_csv_sources
from salesmart.sources.parquet import read_table
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import (
    assert_rows_equal,
    make_table_dfs,
    capture_executed_plans,
    count_scans,
)

EDGE_CASE_SALES = [
    make_sale_row(1),
    make_sale_row(1),
    make_sale_row(2, customer=None),
    make_sale_row(3, time_id=None),
    (None,) * 9,
]


@pytest.mark.parametrize("sales", [EDGE_CASE_SALES, []])
def test_loading_both_layouts_scans_sales_csv_once(spark, tmp_path, sales):
    input_dfs = make_table_dfs(spark, make_sample_tables() | {"sales_facts": sales})
    base_dir = str(tmp_path)
    sources = write_csv_sources(spark, input_dfs, f"{base_dir}/sources")
    plans = capture_executed_plans(
        spark,
        lambda: load_layouts(spark, sources, base_dir, sort_each_file)["star"].facts,
    )
    assert count_scans(plans, "sales_facts.csv") == 1
    for layout in ("star", "snowflake"):
        assert_rows_equal(read_table(spark, f"{base_dir}/{layout}", FACTS), sales)
