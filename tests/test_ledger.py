"""Tests that the ledger spreads large batches across tasks and detects replayed batches by sale ID."""

from salesmart.maintenance.facts import load_new_sales
from salesmart.model import SALES
from salesmart.operators import sizing
from salesmart.sources import ledger
from salesmart.sources.parquet import read_table
from tests.datasets import make_sale_row
from tests.support import assert_rows_equal, get_final_plan, make_df


def test_bucket_count_scales_with_batch_and_stored_sales(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "_IDS_PER_BUCKET", 10)
    monkeypatch.setattr(sizing, "_HOT_ROWS", 100)
    sales = [make_sale_row(n) for n in range(250)]
    for batch, expected_buckets in (
        (sales[:55], 6),
        (sales[50:] + [sales[60]] * 100, 36),
        (sales[:1], 36),
    ):
        load_new_sales(make_df(spark, SALES, batch), str(tmp_path))
        assert (
            (tmp_path / "_ledger" / "covers")
            .read_text()
            .endswith(f" in {expected_buckets} buckets")
        )
    assert_rows_equal(read_table(spark, str(tmp_path), SALES), sales)


def test_replayed_batch_does_not_shuffle_full_rows(spark, tmp_path, as_if_large):
    batch_df = make_df(
        spark, SALES, [make_sale_row(1), make_sale_row(2), make_sale_row(2)]
    )
    load_new_sales(batch_df, str(tmp_path))
    unseen_df = ledger.SaleIdIndex(spark, str(tmp_path)).unseen(batch_df)
    assert unseen_df.isEmpty() and "Exchange" not in get_final_plan(unseen_df)
