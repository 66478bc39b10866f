"""Ingest a stream of sales into the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from salesmart.loading.validated import LOADED
from salesmart.model import FACTS, SALES, TEXT, TIME, Table
from salesmart.operators.frames import with_labels
from salesmart.operators.joins import hint_hash_join
from salesmart.sources.ledger import SaleIdIndex
from salesmart.sources.parquet import append_rows, read_table_or_empty
from salesmart.sources.scratch import temporary_table
from salesmart.streaming.job import StreamJob
from salesmart.warehouse import Warehouse

QUARANTINE = Table(
    "rejected_sales", {**SALES.types, "outcome": TEXT, "bad_column": TEXT}
)


class FactIngest(StreamJob):
    """Append each sale once to ``sales_facts.parquet`` or to ``rejected_sales.parquet``.

    A sale is set aside if it has a null or points to a member that ``warehouse`` lacks. A ledger of
    the ids in the two tables recognizes a repeat however late it comes, so the stream itself keeps
    no state.
    """

    feed = SALES

    def __init__(self, warehouse: Warehouse, target: str):
        super().__init__(warehouse.spark, target)
        self._warehouse = warehouse

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        index = SaleIdIndex(batch_df.sparkSession, self.target, [SALES, QUARANTINE])
        with ExitStack() as stack:
            orphan_ids = {
                key: stack.enter_context(
                    temporary_table(self._unknown_ids(batch_df, parent))
                )
                for key, parent in self._warehouse.layout.foreign_keys(FACTS).items()
            }
            validated_df = stack.enter_context(
                index.admit(batch_df, lambda df: self._judge(df, orphan_ids))
            )
            append_rows(
                validated_df.where(col("outcome") == LOADED), self.target, SALES
            )
            append_rows(
                validated_df.where(col("outcome") != LOADED), self.target, QUARANTINE
            )

    def read(self) -> DataFrame:
        """Return every processed sale with its ``outcome``, ``bad_column`` and ``sale_date``."""
        enriched_df = self._warehouse.attach(self._stored(), TIME, "date", how="left")
        return enriched_df.select(*QUARANTINE.columns, col("date").alias("sale_date"))

    def _stored(self) -> DataFrame:
        loaded_df = read_table_or_empty(self.spark, self.target, SALES)
        rejected_df = read_table_or_empty(self.spark, self.target, QUARANTINE)
        return rejected_df.unionByName(
            with_labels(loaded_df, outcome=LOADED), allowMissingColumns=True
        )

    def _unknown_ids(self, sales: DataFrame, parent: Table) -> DataFrame:
        """Return foreign keys not in ``parent``, usually few enough to avoid shuffling sales."""
        parent_keys_df = hint_hash_join(self._warehouse[parent.name].select(parent.key))
        return (
            sales.select(parent.key)
            .dropna()
            .distinct()
            .join(parent_keys_df, parent.key, "left_anti")
        )

    @staticmethod
    def _judge(sales: DataFrame, orphan_ids: Mapping[str, DataFrame]) -> DataFrame:
        for key, ids_df in orphan_ids.items():
            flagged_ids_df = hint_hash_join(
                ids_df.withColumn(f"_unknown_{key}", lit(key))
            )
            sales = sales.join(flagged_ids_df, key, "left")
        first_null = coalesce(
            *(when(isnull(column), column) for column in SALES.columns)
        )
        first_orphan = coalesce(*(f"_unknown_{key}" for key in orphan_ids))
        outcome = (
            when(first_null.isNotNull(), "null_value")
            .when(first_orphan.isNotNull(), "orphan")
            .otherwise(LOADED)
        )
        bad_column = coalesce(first_null, first_orphan)
        return QUARANTINE.conform(
            sales.withColumns({"outcome": outcome, "bad_column": bad_column})
        )
