"""Append new sales to a stored fact table and restate existing ones."""

from __future__ import annotations

from collections import defaultdict
from contextlib import nullcontext

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, count, count_distinct

from salesmart.functions.money import net_amount, revenue
from salesmart.model import AMOUNT, SALES
from salesmart.session import run_concurrently
from salesmart.sources.catalog import refresh_catalog
from salesmart.sources.clustered import SalesByYear
from salesmart.sources.ledger import SaleIdIndex
from salesmart.sources.parquet import append_rows


def load_new_sales(batch: DataFrame, folder: str, *other_folders: str) -> None:
    """Append the sales that each ``<folder>/sales_facts.parquet`` lacks, creating it if need be.

    A batch can be offered again at any time, also after a load that stopped halfway. For folders
    that hold the same sales, as two layouts normally do, the new ones are worked out only once.
    """
    folders_by_checksum = defaultdict(list)
    for target_folder in dict.fromkeys([folder, *other_folders]):
        checksum = (
            SaleIdIndex(batch.sparkSession, target_folder).checksum()
            if other_folders
            else None
        )
        folders_by_checksum[checksum].append(target_folder)
    for checksum, folders in folders_by_checksum.items():
        _append_new_sales(SALES.conform(batch), folders, checksum)


def _append_new_sales(
    batch: DataFrame, folders: list[str], checksum: Row | None
) -> None:
    spark = batch.sparkSession
    primary_folder = folders[0]
    id_index = SaleIdIndex(spark, primary_folder)

    def append_to_folder(folder: str) -> None:
        with (
            nullcontext()
            if folder == primary_folder
            else SaleIdIndex(spark, folder).record(new_sales, id_index)
        ):
            append_rows(new_sales, folder, SALES)
        refresh_catalog(spark, folder, SALES)

    with id_index.admit(batch, checksum=checksum) as new_sales:
        run_concurrently(spark, append_to_folder, folders)


def restate_year(sales: SalesByYear, year: int) -> None:
    """Deduplicate a year's sales and recompute their totals. Other years are not read or written.

    The existing total is kept where the net amount is null or overflows the column type.
    """
    corrected_amount = coalesce(net_amount().try_cast(AMOUNT), col("total_amount"))
    sales.rewrite_year(
        year,
        lambda df: df.dropDuplicates(["sale_id"]).withColumn(
            "total_amount", corrected_amount
        ),
    )


def yearly_control_totals(sales: SalesByYear) -> DataFrame:
    """Return row count, distinct sales and exact revenue per year, to reconcile a restatement."""
    return (
        sales.read()
        .groupBy("sale_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sale_id").alias("distinct_sales"),
            revenue().alias("total_sales"),
        )
    )
