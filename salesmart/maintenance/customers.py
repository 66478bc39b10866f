"""Customer dimensions that merge inserts, updates and deletes regardless of order or batching.

Each stored row records the update that produced it, and deleted customers are kept as tombstones.
A late-arriving older update therefore cannot overwrite a newer one or undo a delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesmart.model import (
    CUSTOMER,
    CUSTOMERS,
    FLAG,
    ID,
    TIMESTAMP,
    SNOWFLAKE,
    STAR,
    Table,
)
from salesmart.operators.frames import get_changed_rows, get_latest_records
from salesmart.operators.joins import has_parent, left_join_parent
from salesmart.sources.layered import LayeredTable
from salesmart.warehouse import Warehouse

_CDC_METADATA_TYPES = {"present": FLAG, "changed_at": TIMESTAMP, "update_id": ID}


def is_delete() -> Column:
    """Return a predicate matching deletes. All other operations contain the full new row."""
    return col("op") == "delete"


def winning_updates(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest update per customer and ``keys``; ties go to the highest ``update_id``."""
    return get_latest_records(
        updates, ["customer_id", *keys], order_by=["changed_at", "update_id"]
    )


class CustomerDimension:
    """The snowflake schema's customer dimension, stored at ``path``.

    A merge writes only the affected customers, as a delta layer over the existing data. A failed
    merge leaves the table unchanged.
    """

    table = CUSTOMERS

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        cdc_table = Table(self.table.name, {**self.table.types, **_CDC_METADATA_TYPES})
        self._stored = LayeredTable(spark, path, cdc_table, winning_updates)

    def is_loaded(self) -> bool:
        return self._stored.exists()

    def load(self, customers: DataFrame) -> None:
        """Overwrite the table with source customers. Any update takes precedence over them."""
        initial_metadata = {
            "present": lit(True),
            "changed_at": lit(None),
            "update_id": lit(None),
        }
        self._stored.overwrite(self._shape(customers.withColumns(initial_metadata)))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch from the customer updates feed."""
        changes = winning_updates(updates).withColumn("present", ~is_delete())
        self._loaded().add(self._shape(changes))

    def read(self) -> DataFrame:
        """Return the current customers with their ``last_update_id`` (null if never updated)."""
        current_df = self._loaded().read().where("present")
        return current_df.select(
            *self.table.columns, col("update_id").alias("last_update_id")
        )

    def _shape(self, customers: DataFrame) -> DataFrame:
        return customers

    def _loaded(self) -> LayeredTable:
        if not self.is_loaded():
            raise FileNotFoundError(f"no customers have been loaded into {self._path}")
        return self._stored


class FlatCustomerDimension(CustomerDimension):
    """The star schema's denormalized customer dimension, with the same storage and merge logic.

    Only changed customers are denormalized again. The table always matches a full rebuild, provided
    the geography in ``snowflake`` is unchanged. For geography updates, see the ``changes`` module.
    """

    table = STAR.table(CUSTOMER.table)

    def __init__(self, snowflake: Warehouse, path: str):
        super().__init__(snowflake.spark, path)
        self._snowflake = snowflake

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Merge the updates and return the rows that were inserted, updated or deleted."""
        affected_ids = updates.select("customer_id").distinct()

        def read_snapshot() -> DataFrame:
            return (
                self.read()
                .join(affected_ids, "customer_id", "left_semi")
                .select(*self.table.columns)
            )

        before_df = read_snapshot()
        self.merge(updates)
        return get_changed_rows(before_df, read_snapshot(), "customer_id").selectExpr(
            "customer_id",
            "change_type",
            "old.region_name AS old_region_name",
            "new.region_name AS new_region_name",
        )

    def _shape(self, customers: DataFrame) -> DataFrame:
        """Join the geography names, and soft-delete customers whose hierarchy is incomplete."""
        geography_levels = SNOWFLAKE.hierarchy(CUSTOMER)[1:]
        for level in geography_levels:
            customers = left_join_parent(
                customers, self._snowflake[level.name], level.key
            )
        return customers.withColumn(
            "present", col("present") & has_parent(geography_levels[-1].key)
        )
