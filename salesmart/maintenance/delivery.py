"""Incremental load entry point: apply a batch to both stored layouts, then compare them."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesmart.comparison.equivalence import compare_results
from salesmart.loading.cycle import stage
from salesmart.maintenance.changes import (
    merge_customer_changes,
    merge_geography_changes,
)
from salesmart.maintenance.facts import load_new_sales
from salesmart.maintenance.star import refresh_star
from salesmart.model import (
    CUSTOMER,
    CUSTOMER_UPDATES,
    GEOGRAPHY_UPDATES,
    SALES,
    SALESPERSON,
    SNOWFLAKE,
    STAR,
    Layout,
)
from salesmart.operators.frames import union_all
from salesmart.plans.reports import REPORTS
from salesmart.sources.catalog import open_for_update, open_warehouse
from salesmart.sources.parquet import read_table_or_empty, store


@dataclass(frozen=True)
class IncrementalBatch:
    """New rows from the three feeds. Rows may be out of order or duplicate earlier ones."""

    sales: DataFrame
    customer_updates: DataFrame
    geography_updates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> IncrementalBatch:
        """Read the feeds from a folder of Parquet tables, treating missing tables as empty."""
        feeds = SALES, CUSTOMER_UPDATES, GEOGRAPHY_UPDATES
        return cls(*(read_table_or_empty(spark, folder, feed) for feed in feeds))


def apply_incremental_batch(
    batch: IncrementalBatch, snowflake_dir: str, star_dir: str, report_dir: str
) -> DataFrame:
    """Apply a batch to both layouts and compare their reports.

    Afterwards, both layouts match a full load of all batches so far. The reports and
    ``comparison.parquet`` are written to ``report_dir``. Returns the comparison: for each report,
    the ``compare_results`` metrics plus each layout's revenue and runtime in milliseconds.
    Every stage is idempotent, so an interrupted run can be completed by calling this again.

    Raises:
        StageError: At the first stage that fails.
    """
    spark = batch.sales.sparkSession
    layout_dirs = {STAR: star_dir, SNOWFLAKE: snowflake_dir}
    with stage("open layouts"):
        for layout, folder in layout_dirs.items():
            open_for_update(spark, folder, layout)
    with stage("merge geography changes"):
        merge_geography_changes(batch.geography_updates, snowflake_dir)
    with stage("merge customer changes"):
        merge_customer_changes(batch.customer_updates, snowflake_dir)
    with stage("refresh star"):
        star_tables = [
            STAR.table(dimension.table) for dimension in (CUSTOMER, SALESPERSON)
        ]
        refresh_star(spark, snowflake_dir, star_dir, star_tables)
    with stage("add sales"):
        load_new_sales(batch.sales, snowflake_dir, star_dir)
    with stage("compare layouts"):
        comparison = union_all(
            _compare_report(spark, name, layout_dirs, report_dir) for name in REPORTS
        )
        return store(comparison, report_dir, "comparison")


def _compare_report(
    spark: SparkSession,
    report_name: str,
    layout_dirs: dict[Layout, str],
    report_dir: str,
) -> DataFrame:
    """Run a report on each layout and compare the results. Timings include writing the output."""
    results, revenues, timings = [], {}, {}
    for layout, folder in layout_dirs.items():
        warehouse = open_warehouse(spark, folder)
        start_time = time.perf_counter()
        result = store(
            REPORTS[report_name](warehouse), f"{report_dir}/{layout.name}", report_name
        )
        timings[f"{layout.name}_time_ms"] = lit(
            (time.perf_counter() - start_time) * 1000
        )
        revenues[f"{layout.name}_sales"] = result.agg(F.sum("total_sales")).scalar()
        results.append({report_name: result})
    return compare_results(*results).withColumns(revenues | timings)
