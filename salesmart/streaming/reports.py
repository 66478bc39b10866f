"""Streaming reports, updated incrementally from sales and query timing records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    get,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from salesmart.comparison.timings import (
    filter_complete_runs,
    mean_times,
    count_star_wins,
)
from salesmart.functions.dates import week_start
from salesmart.functions.money import ratio, revenue
from salesmart.maintenance.summaries import merge_totals
from salesmart.model import (
    COUNT,
    DATE,
    ID,
    INT,
    MILLISECONDS,
    QUERY_TIMINGS,
    SALES,
    TEXT,
    TIME,
    TOTAL,
    Table,
)
from salesmart.operators.frames import top_n_rows
from salesmart.plans.measures import Count, Sum
from salesmart.plans.summarize import summarize
from salesmart.sources import files
from salesmart.sources.layered import LayeredTable
from salesmart.sources.scratch import temporary_table
from salesmart.sources.versioned import VersionedTable
from salesmart.streaming.job import StreamJob
from salesmart.warehouse import Warehouse

_REGION_TOTALS = Table(
    "region_totals",
    {
        "region_name": TEXT,
        "total_sales": TOTAL,
        "transaction_count": COUNT,
        "amount_count": COUNT,
    },
)
_PRODUCT_TOTALS = Table(
    "product_totals",
    {
        "product_id": ID,
        "product_name": TEXT,
        "category_name": TEXT,
        "total_sales": TOTAL,
        "total_quantity": COUNT,
    },
)
_TOP_PRODUCTS = Table("top_products", {"sales_rank": INT, **_PRODUCT_TOTALS.types})
_DAILY_SALES = Table(
    "daily_sales",
    {
        "sale_date": DATE,
        "transaction_count": COUNT,
        "total_sales": TOTAL,
        "unique_customers": COUNT,
    },
)
_DAILY_SHARDS = Table("daily_shards", {**_DAILY_SALES.types, "shard": INT})
_WEEKLY_TIMINGS = Table(
    "weekly_timings",
    {
        "week_start": DATE,
        "query_name": TEXT,
        "run_count": COUNT,
        "star_mean_ms": MILLISECONDS,
        "snowflake_mean_ms": MILLISECONDS,
        "star_wins": COUNT,
    },
)


class _ReportStream(StreamJob):
    """Base class for streams that maintain one report table, committing each batch atomically."""

    def __init__(
        self, spark: SparkSession, target: str, table: Table, partition_by: str = "0"
    ):
        super().__init__(spark, target)
        self.stored = VersionedTable(
            spark, f"{target}/{table.name}", table, partition_by
        )

    def read(self) -> DataFrame:
        return self.stored.read()


class SalesByRegionStream(_ReportStream):
    """Maintain the sales by region report.

    Each micro-batch is aggregated as a batch query and merged into the stored totals. Joining the
    stream directly would send all sales of the busiest customer to one task, since Spark does not
    split skewed keys in a stateful query.
    """

    feed = SALES

    def __init__(self, warehouse: Warehouse, target: str):
        super().__init__(warehouse.spark, target, _REGION_TOTALS)
        self._warehouse = warehouse

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = {
            "total_sales": Sum("total_amount"),
            "transaction_count": Count(),
            "amount_count": Count("total_amount"),
        }
        totals = summarize(
            self._warehouse.with_facts(batch_df), ["customer.region_name"], measures
        )
        merge_totals(self.stored, totals, ["region_name"], f"batch-{batch_id}")

    def read(self) -> DataFrame:
        mean = ratio(col("total_sales"), col("amount_count"))
        return (
            self.stored.read().withColumn("avg_transaction", mean).drop("amount_count")
        )


class TopProductsStream(_ReportStream):
    """Publish the ``n`` best-selling products after each micro-batch.

    Product returns can change any rank, so running totals are stored for every product. Each batch
    looks up and writes only the products it contains, then scans the totals to compute the ranking.
    """

    feed = SALES

    def __init__(self, warehouse: Warehouse, target: str, n: int = 10):
        super().__init__(warehouse.spark, target, _TOP_PRODUCTS)
        self._warehouse = warehouse
        self._n = n
        path = f"{target}/{_PRODUCT_TOTALS.name}"
        self._totals = LayeredTable(self.spark, path, _PRODUCT_TOTALS, self._add_up)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        *attributes, amount, quantity = _PRODUCT_TOTALS.columns
        totals = summarize(
            self._warehouse.with_facts(batch_df), attributes, [amount, quantity]
        )
        self._totals.add(totals, f"batch-{batch_id}")
        sort_order = [desc("total_sales"), "product_id"]
        self.stored.overwrite(
            top_n_rows(self._totals.read(), sort_order, self._n, "sales_rank")
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        names = (F.max(name).alias(name) for name in ("product_name", "category_name"))
        sums = (F.sum(name).alias(name) for name in ("total_sales", "total_quantity"))
        return totals.groupBy("product_id").agg(*names, *sums)


class DailySalesStream(_ReportStream):
    """Maintain deduplicated sale counts, revenue and exact distinct customer counts by sale date.

    State is unbounded: every sale and customer is retained so that late duplicates are always
    detected. Each day's sales and customers are hashed by id into ``shards`` sets, so the state
    store is accessed once per set rather than once per sale. A batch rewrites every set it updates,
    so size ``shards`` for a few thousand sales per set. It cannot be changed after the first run.
    """

    feed = SALES
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, target: str, shards: int = 64):
        by_year = "year(sale_date)"
        super().__init__(warehouse.spark, target, _DAILY_SALES, partition_by=by_year)
        self._warehouse = warehouse
        self._shards = shards
        path = f"{target}/{_DAILY_SHARDS.name}"
        self._shard_totals = VersionedTable(self.spark, path, _DAILY_SHARDS, by_year)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Emit the cumulative ``sales`` and ``buyers`` sets for each shard updated by a batch."""
        sale = "if(sale_id IS NULL, NULL, struct(sale_id, total_amount))"
        sale_and_buyer = f"stack(2, {sale}, NULL, NULL, customer_id) AS (sale, buyer)"
        shard = pmod(F.hash(coalesce("sale.sale_id", "buyer")), self._fixed_shards())
        return (
            self._warehouse.attach(stream_df, TIME, "date")
            .selectExpr("date AS sale_date", sale_and_buyer)
            .where("sale IS NOT NULL OR buyer IS NOT NULL")
            .groupBy("sale_date", shard.alias("shard"))
            .agg(
                collect_set("sale").alias("sales"), collect_set("buyer").alias("buyers")
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["sale_date", "shard"]
        amounts = _amount_per_sale(col("sales"))
        totals = (
            batch_df.select(
                *keys, size("buyers").alias("unique_customers"), amounts.alias("each")
            )
            .select("*", posexplode_outer("each").alias("position", "total_amount"))
            .groupBy(*keys, "unique_customers")
            .agg(
                count("position").alias("transaction_count"),
                revenue().alias("total_sales"),
            )
        )
        sums = (F.sum(name).alias(name) for name in _DAILY_SALES.columns[1:])
        with temporary_table(totals) as updated_shards:
            _upsert(self._shard_totals, updated_shards, keys)
            updated_dates = updated_shards.select("sale_date").distinct()
            shard_totals = self._shard_totals.read().join(
                updated_dates, "sale_date", "left_semi"
            )
            _upsert(
                self.stored, shard_totals.groupBy("sale_date").agg(*sums), ["sale_date"]
            )

    def _fixed_shards(self) -> int:
        """Return the shard count, persisting it on the first run.

        A different count would hash late duplicates to other shards and break deduplication.
        """
        path = f"{self.target}/_shards"
        if saved_count := files.read_text(self.spark, path):
            return int(saved_count)
        files.write_note(self.spark, path, str(self._shards))
        return self._shards


class WeeklyTimingsStream(_ReportStream):
    """Maintain each query's weekly mean runtime per layout and its star schema win count.

    Weeks start on Monday.
    """

    feed = QUERY_TIMINGS
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(
            spark, target, _WEEKLY_TIMINGS, partition_by="year(week_start)"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_complete_runs(stream_df)
            .groupBy(week_start(col("run_at")).alias("week_start"), "query_name")
            .agg(count("*").alias("run_count"), *mean_times(), count_star_wins())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert(self.stored, batch_df, ["week_start", "query_name"])


def _upsert(table: VersionedTable, updates: DataFrame, keys: list[str]) -> None:
    table.merge(
        updates, lambda old, new: old.join(new, keys, "left_anti").unionByName(new)
    )


def _amount_per_sale(sales: Column) -> Column:
    """Return an array with one amount per sale id, taking the maximum if duplicates conflict."""

    def get_max_amounts(sorted_sales: Column) -> Column:
        def is_last_for_id(sale: Column, i: Column) -> Column:
            return ~sale["sale_id"].eqNullSafe(get(sorted_sales, i + 1)["sale_id"])

        return F.filter(sorted_sales, is_last_for_id)["total_amount"]

    has_unique_ids = size(array_distinct(sales["sale_id"])) == size(sales)
    max_amounts = F.transform(array(sort_array(sales)), get_max_amounts)[0]
    return when(has_unique_ids, sales["total_amount"]).otherwise(max_amounts)
