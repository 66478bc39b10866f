"""Partitioned and bucketed sales tables for date and customer lookups without a full scan.

Both writes shuffle with the ``rebalance`` hint, which lets adaptive execution split a skewed date
or customer across several tasks and files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
)

from salesmart.functions.money import revenue
from salesmart.model import CUSTOMERS, DATE, INT, SALES, Table
from salesmart.operators.joins import estimate_input_bytes
from salesmart.session import run_concurrently
from salesmart.sources import files, staging
from salesmart.sources.catalog import (
    IncompleteWarehouseError,
    create_database,
    database_name,
)
from salesmart.sources.parquet import read_table, table_path

_DATED_SALES = Table(
    "sales_by_year", {**SALES.types, "sale_date": DATE, "sale_year": INT}
)
_BYTES_PER_BUCKET = 2**30


@dataclass(frozen=True)
class SalesByYear:
    """``<folder>/sales_by_year.parquet``: partitioned by ``sale_year``, sorted by ``sale_date``.

    Sales with no matching calendar row are stored in the null year partition.
    """

    spark: SparkSession
    folder: str

    def store(self, sales: DataFrame, calendar: DataFrame) -> None:
        """Overwrite the whole table."""
        dates = calendar.selectExpr("time_id", "date AS sale_date", "year AS sale_year")
        staging.commit_pending_replacements(self.spark, self.folder)
        writer = self._by_day(sales.join(dates, "time_id", "left")).write.partitionBy(
            "sale_year"
        )
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(table_path(self.folder, _DATED_SALES), mode="overwrite")

    def rewrite_year(
        self, year: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to a year's partition and overwrite it. Rerun if interrupted."""
        staging.commit_pending_replacements(self.spark, self.folder)
        df = self._by_day(transform(self.read().where(col("sale_year") == year)))
        partition_path = f"{_DATED_SALES.name}.parquet/sale_year={year:d}"
        staging.replace_rows(df.drop("sale_year"), self.folder, partition_path)

    def read(self) -> DataFrame:
        if staging.list_pending_replacements(self.spark, self.folder):
            raise IncompleteWarehouseError(
                f"a year in {self.folder} is only partly rewritten"
            )
        return read_table(self.spark, self.folder, _DATED_SALES)

    def daily_sales(self, calendar: DataFrame, year: int, quarter: str) -> DataFrame:
        """Return daily totals for one quarter, using partition pruning and date filter pushdown."""
        dates = calendar.where((col("year") == year) & (col("quarter") == quarter))
        start_date, end_date = dates.agg(F.min("date"), F.max("date")).first()
        return (
            self.read()
            .where(
                (col("sale_year") == year)
                & col("sale_date").between(start_date, end_date)
            )
            .join(dates, "time_id", "left_semi")
            .groupBy("sale_date")
            .agg(
                count("*").alias("transaction_count"),
                F.sum("quantity").alias("total_quantity"),
                revenue().alias("total_sales"),
            )
        )

    @staticmethod
    def _by_day(dated_sales: DataFrame) -> DataFrame:
        rebalanced_df = _DATED_SALES.conform(dated_sales).hint("rebalance", "sale_date")
        return rebalanced_df.sortWithinPartitions("sale_year", "sale_date")


@dataclass(frozen=True)
class SalesByCustomer:
    """Sales and customers as catalog tables, identically bucketed and sorted by ``customer_id``.

    A lookup reads one bucket, and the two tables join without a shuffle.
    """

    spark: SparkSession
    location: str
    database: str
    buckets: int

    @classmethod
    def store(
        cls, sales: DataFrame, customers: DataFrame, location: str
    ) -> SalesByCustomer:
        """Overwrite both tables, scaling the bucket count with the size of the sales data."""
        spark = sales.sparkSession
        location = files.qualify_path(spark, location)
        database = create_database(
            spark, location, database_name("by_customer", location)
        )
        target_buckets = max(
            spark.sparkContext.defaultParallelism,
            estimate_input_bytes(sales) // _BYTES_PER_BUCKET,
        )
        n_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        inputs = {SALES: sales, CUSTOMERS: customers}

        def write(table: Table) -> None:
            # Shuffle by bucket so that each task writes few buckets, and therefore few files.
            df = table.conform(inputs[table]).withColumn(
                "_bucket", _bucket_id(n_buckets)
            )
            writer = df.hint("rebalance", "_bucket").drop("_bucket").write
            writer.bucketBy(n_buckets, "customer_id").sortBy("customer_id").saveAsTable(
                f"{database}.{table.name}",
                "parquet",
                "overwrite",
                path=table_path(location, table),
            )

        run_concurrently(spark, write, inputs)
        return cls(spark, location, database, n_buckets)

    def purchases(self, *customer_ids: int) -> DataFrame:
        """Return the given customers' sales and details, reading only their bucket files.

        Buckets are read as plain Parquet files, so that a skewed bucket is split across tasks.
        """
        ids = explode(lit(list(customer_ids)).cast("array<bigint>")).alias(
            "customer_id"
        )
        bucket_rows = (
            self.spark.range(1).select(ids).select(_bucket_id(self.buckets)).collect()
        )
        bucket_suffixes = ",".join(f"{bucket:05}" for (bucket,) in bucket_rows)

        def read_customer_rows(table: Table) -> DataFrame:
            reader = self.spark.read.option(
                "pathGlobFilter", f"*_{{{bucket_suffixes}}}.*"
            )
            df = reader.schema(table.schema).parquet(table_path(self.location, table))
            return df.where(col("customer_id").isin(*customer_ids))

        # Safe to broadcast: there is at most one customer row per requested ID.
        return read_customer_rows(SALES).join(
            broadcast(read_customer_rows(CUSTOMERS)), "customer_id"
        )

    def purchase_summary(self, calendar: DataFrame) -> DataFrame:
        """Return sale count, revenue, distinct products and date range per customer with sales.

        Sales are read as plain Parquet files, since a bucketed scan would send a skewed customer to
        a single task. The sort order still makes partial aggregation effective before the shuffle.
        """
        per_customer = (
            read_table(self.spark, self.location, SALES)
            .join(calendar.select("time_id", "date"), "time_id", "left")
            .groupBy("customer_id")
            .agg(
                count("*").alias("transaction_count"),
                revenue().alias("total_sales"),
                count_distinct("product_id").alias("distinct_products"),
                F.min("date").alias("first_sale_date"),
                F.max("date").alias("last_sale_date"),
            )
        )
        customers = read_table(self.spark, self.location, CUSTOMERS)
        return customers.select("customer_id", "customer_name").join(
            per_customer, "customer_id"
        )


def _bucket_id(n_buckets: int) -> Column:
    """Compute the bucket ID of ``customer_id`` with the same hash as ``bucketBy``."""
    return pmod(F.hash("customer_id"), lit(n_buckets))
