"""Maintain the star schema's customer dimension from a stream of customer updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.maintenance.customers import FlatCustomerDimension
from salesmart.model import CUSTOMER, CUSTOMER_UPDATES
from salesmart.streaming.job import StreamJob
from salesmart.warehouse import Warehouse


class CustomerDimensionStream(StreamJob):
    """Initialize the customer dimension from ``snowflake`` and merge each micro-batch into it.

    The dimension handles late and duplicate updates itself, so the stream is stateless.
    """

    feed = CUSTOMER_UPDATES

    def __init__(self, snowflake: Warehouse, target: str):
        super().__init__(snowflake.spark, target)
        self._dimension = FlatCustomerDimension(snowflake, f"{target}/{CUSTOMER.table}")
        if not self._dimension.is_loaded():
            self._dimension.load(snowflake[CUSTOMER.table])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._dimension.merge(batch_df)

    def read(self) -> DataFrame:
        return self._dimension.read().drop("last_update_id")
