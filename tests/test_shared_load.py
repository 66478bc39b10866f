"""Test loading one batch of sales into multiple fact tables."""

from unittest import mock

import pytest

from salesmart.maintenance.facts import load_new_sales
from salesmart.model import SALES
from salesmart.operators import sizing
from salesmart.sources import ledger
from salesmart.sources.ledger import SaleIdIndex
from salesmart.sources.parquet import read_table
from tests.datasets import make_sale_row
from tests.support import (
    assert_rows_equal,
    make_df,
    capture_executed_plans,
    count_scans,
    write_tables,
)


def test_new_sales_lookup_is_shared_only_by_tables_with_same_ids(spark, tmp_path):
    target_dirs = [
        write_tables(tmp_path / str(n), {"sales_facts": [make_sale_row(n)]})
        for n in (1, 2)
    ]
    for sale_ids, expected_lookups in (([1, 2], 2), ([1, 2, 3], 1), ([1, 2, 3], 1)):
        sales = [make_sale_row(n) for n in sale_ids]
        target_dirs.reverse()
        patcher = mock.patch.object(
            SaleIdIndex, "unseen", autospec=True, side_effect=SaleIdIndex.unseen
        )
        with patcher as unseen_spy:
            load_new_sales(make_df(spark, SALES, sales * 2), *target_dirs)
        assert unseen_spy.call_count == expected_lookups
        for target_dir in target_dirs:
            assert_rows_equal(read_table(spark, target_dir, SALES), sales)


def test_load_computes_batch_and_table_stats_in_one_scan_each(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "_IDS_PER_BUCKET", 10)
    target_dirs = [f"{tmp_path}/first", f"{tmp_path}/second"]
    sales = [make_sale_row(n) for n in range(40)]
    load_new_sales(make_df(spark, SALES, sales[:30]), *target_dirs)
    batch_df = read_table(
        spark, write_tables(tmp_path / "batch", {"sales_facts": sales[20:]}), SALES
    )

    def run_load():
        load_new_sales(batch_df, *target_dirs)
        return spark.range(1)

    # After the stats scan, one scan reads IDs for the index and another reads full rows
    # (skipped if every sale is a duplicate).
    for expected_batch_scans in (3, 2):
        plans = capture_executed_plans(spark, run_load)
        assert count_scans(plans, "batch/sales_facts.parquet") == expected_batch_scans
        for target_dir in target_dirs:
            assert count_scans(plans, f"{target_dir}/sales_facts.parquet") == 1
            assert_rows_equal(read_table(spark, target_dir, SALES), sales)


def test_null_boundary_and_duplicate_ids_load_identically_into_both_tables(
    spark, tmp_path
):
    target_dirs = [f"{tmp_path}/first", f"{tmp_path}/second"]
    null_id_sale, min_id_sale, max_id_sale = (
        (n, *make_sale_row(1)[1:]) for n in (None, -(2**63), 2**63 - 1)
    )
    for batch in (
        [null_id_sale, null_id_sale],
        [],
        [max_id_sale, make_sale_row(5)],
        [min_id_sale, max_id_sale],
        [make_sale_row(5), null_id_sale],
    ):
        load_new_sales(make_df(spark, SALES, batch), *target_dirs)
    for target_dir in target_dirs:
        # Sales with a null ID are not deduplicated across batches.
        assert_rows_equal(
            read_table(spark, target_dir, SALES),
            [null_id_sale, null_id_sale, min_id_sale, max_id_sale, make_sale_row(5)],
        )


@pytest.mark.parametrize("flooding", [1, 99])
def test_hot_sale_id_is_deduplicated_whether_existing_or_new(
    spark, tmp_path, monkeypatch, flooding
):
    load_new_sales(
        make_df(spark, SALES, [make_sale_row(1), make_sale_row(2)]), str(tmp_path)
    )
    monkeypatch.setattr(ledger, "_IDS_PER_BUCKET", 50)
    monkeypatch.setattr(sizing, "_HOT_ROWS", 100)
    batch_df = make_df(
        spark, SALES, [make_sale_row(3), *[make_sale_row(flooding)] * 150]
    )
    new_sales_df = SaleIdIndex(spark, str(tmp_path)).unseen(batch_df)
    assert "Deduplicate" in new_sales_df._jdf.queryExecution().analyzed().toString()
    assert_rows_equal(new_sales_df, [make_sale_row(n) for n in {3, flooding} - {1}])
