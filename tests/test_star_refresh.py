"""A star schema refresh diffs each table by bucket and avoids redundant scans."""

import pytest

from salesmart.loading.cycle import load_layouts
from salesmart.maintenance.star import refresh_star
from salesmart.model import FACTS
from salesmart.operators import sizing
from salesmart.sources.catalog import replace_table
from salesmart.sources.parquet import read_table
from tests.datasets import make_sale_row, make_sample_tables
from tests.support import (
    assert_rows_equal,
    make_df,
    make_table_dfs,
    capture_executed_plans,
    collect_rows,
    count_scans,
)


@pytest.fixture(scope="module")
def refresh(spark, tmp_path_factory):
    """Provide a helper that refreshes the star, checks the result and returns the executed plans.

    The helper seeds the star with ``old_sales`` and the source snowflake with ``new_sales``.
    """
    output_dir = str(tmp_path_factory.mktemp("layouts"))
    snowflake_dir = f"{output_dir}/snowflake"
    star_dir = f"{output_dir}/star"
    load_layouts(spark, make_table_dfs(spark, make_sample_tables()), output_dir)

    def run_refresh(old_sales, new_sales, added, removed):
        def refresh_and_check():
            report_df = refresh_star(spark, snowflake_dir, star_dir, [FACTS])
            assert collect_rows(report_df) == [
                (FACTS.name, len(new_sales), added, removed, added + removed > 0)
            ]
            return report_df

        replace_table(make_df(spark, FACTS, old_sales), star_dir, FACTS)
        replace_table(make_df(spark, FACTS, new_sales), snowflake_dir, FACTS)
        plans = capture_executed_plans(spark, refresh_and_check)
        assert_rows_equal(read_table(spark, star_dir, FACTS), new_sales)
        return plans

    return run_refresh


def test_changed_table_is_scanned_only_for_checksum_diff_and_copy(refresh):
    plans = refresh(
        [make_sale_row(1), make_sale_row(2)],
        [make_sale_row(1), make_sale_row(2, customer=None)],
        added=1,
        removed=1,
    )
    assert count_scans(plans, "snowflake/sales_facts.parquet") == 3


def test_diff_handles_null_ids_duplicates_and_empty_tables(refresh):
    null_id_sale = (None, *make_sale_row(1)[1:])
    refresh(
        [null_id_sale, make_sale_row(1), make_sale_row(1)],
        [make_sale_row(1), null_id_sale, make_sale_row(1)],
        added=0,
        removed=0,
    )
    refresh(
        [null_id_sale, make_sale_row(1), make_sale_row(1)],
        [null_id_sale] * 3,
        added=2,
        removed=2,
    )
    refresh([null_id_sale, null_id_sale], [], added=0, removed=2)
    refresh([], [], added=0, removed=0)


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(refresh, monkeypatch):
    monkeypatch.setattr(sizing, "_HOT_ROWS", 100)
    plans = refresh(
        [make_sale_row(1)] * 150 + [make_sale_row(2)],
        [make_sale_row(1), make_sale_row(2)],
        added=0,
        removed=149,
    )
    assert "REPARTITION_BY_NUM" not in plans
