"""Aggregate tables that are updated incrementally, without reprocessing earlier batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from salesmart.functions.money import revenue
from salesmart.model import COUNT, ID, INT, TOTAL, Table
from salesmart.sources.versioned import VersionedTable

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        "year": INT,
        "month": INT,
        "product_id": ID,
        "transaction_count": COUNT,
        "total_quantity": COUNT,
        "total_sales": TOTAL,
    },
)


def merge_totals(
    target: VersionedTable, batch: DataFrame, keys: Sequence[str], batch_id: str
) -> None:
    """Add a batch's totals to the stored totals by key, applying each ``batch_id`` only once."""
    if not batch_id:
        raise ValueError("a batch needs an id, or it could be counted twice")
    sums = [
        F.sum(column).alias(column)
        for column in target.table.columns
        if column not in keys
    ]
    target.merge(
        batch, lambda old, new: old.unionByName(new).groupBy(*keys).agg(*sums), batch_id
    )


class MonthlySummary:
    """Sales per product and month, stored at ``path`` with one partition per month."""

    def __init__(self, calendar: DataFrame, path: str):
        self._months = calendar.select("time_id", "year", "month")
        self._stored = VersionedTable(
            calendar.sparkSession,
            path,
            MONTHLY_SUMMARY,
            partition_by="year * 100 + month",
        )

    def add(self, sales: DataFrame, batch_id: str) -> None:
        """Merge a batch into the affected monthly partitions, unless its id was already applied.

        Late-arriving sales count toward the month of the sale. Sales with no matching calendar day
        are excluded.
        """
        keys = ["year", "month", "product_id"]
        totals = (
            sales.join(self._months, "time_id")
            .groupBy(*keys)
            .agg(
                count("*").alias("transaction_count"),
                F.sum("quantity").alias("total_quantity"),
                revenue().alias("total_sales"),
            )
        )
        merge_totals(self._stored, totals, keys, batch_id)

    def read(self) -> DataFrame:
        return self._stored.read()
