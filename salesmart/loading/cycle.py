"""End-to-end pipeline: write the sources, load both layouts, run all reports and compare them."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from salesmart.comparison.equivalence import compare_results
from salesmart.generation.tables import DatasetSpec, generate_sources
from salesmart.model import SALES, SNOWFLAKE, STAR, Layout
from salesmart.operators.frames import with_labels, union_all
from salesmart.plans.reports import REPORTS
from salesmart.session import run_concurrently
from salesmart.sources.catalog import (
    WriteStrategy,
    arrange,
    arrange_derived,
    save_warehouse,
    sort_each_file,
)
from salesmart.sources.csv import write_csv_sources
from salesmart.sources.parquet import store
from salesmart.warehouse import Tables, Warehouse, build_layout

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. Later stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class PipelineResult:
    """The outputs of a pipeline run. ``warehouses`` and ``reports`` are keyed by layout name."""

    sources: Tables
    warehouses: dict[str, Warehouse]
    reports: dict[str, Tables]
    comparison: DataFrame

    def report_totals(self) -> DataFrame:
        """Return the row count and total revenue per report and layout."""
        totals = [
            count("*").alias("result_count"),
            F.sum("total_sales").alias("total_sales"),
        ]
        return union_all(
            with_labels(result.agg(*totals), layout=layout, query_name=name)
            for layout, results in self.reports.items()
            for name, result in results.items()
        )


def run_pipeline(
    spark: SparkSession, sources: Tables | DatasetSpec, output_dir: str
) -> PipelineResult:
    """Write ``sources``, ``star``, ``snowflake``, ``reports`` and the comparison to ``output_dir``.

    ``sources`` is either the ten source tables or a spec to generate them from. Every stage
    overwrites its previous output, so an interrupted run is recovered by rerunning the pipeline.

    Raises:
        StageError: At the first stage that fails.
    """
    if isinstance(sources, DatasetSpec):
        with stage("generate sources"):
            sources = generate_sources(spark, sources)
    with stage("write sources"):
        csv_sources = write_csv_sources(spark, sources, f"{output_dir}/sources")
    warehouses = load_layouts(spark, csv_sources, output_dir, sort_each_file)
    reports = {}
    for name, warehouse in warehouses.items():
        with stage(f"report on {name}"):
            reports[name] = write_reports(warehouse, f"{output_dir}/reports/{name}")
    with stage("compare layouts"):
        differences = compare_results(reports["star"], reports["snowflake"])
        comparison = store(differences, output_dir, "comparison")
    return PipelineResult(csv_sources, warehouses, reports, comparison)


def load_layout(
    spark: SparkSession,
    layout: Layout,
    sources: Tables,
    output_dir: str,
    write_strategy: WriteStrategy = arrange,
) -> Warehouse:
    """Run the stage that builds one layout and writes it to ``<output_dir>/<layout name>``."""
    with stage(f"load {layout.name}"):
        warehouse = build_layout(spark, layout, sources)
        return save_warehouse(
            warehouse, f"{output_dir}/{layout.name}", arrangement=write_strategy
        )


def load_layouts(
    spark: SparkSession,
    sources: Tables,
    output_dir: str,
    write_strategy: WriteStrategy = arrange,
) -> dict[str, Warehouse]:
    """Load the star schema, then the snowflake schema.

    Both have the same fact table, so it is read from the sources and sorted by ``write_strategy``
    once, then written twice.
    """
    star = load_layout(spark, STAR, sources, output_dir, write_strategy)
    sources = ChainMap({SALES.name: star.facts}, sources)
    snowflake = load_layout(spark, SNOWFLAKE, sources, output_dir, arrange_derived)
    return {STAR.name: star, SNOWFLAKE.name: snowflake}


def write_reports(warehouse: Warehouse, folder: str) -> Tables:
    """Run the standard reports and write each to ``<folder>/<report>.parquet``."""

    def write_report(name: str) -> DataFrame:
        return store(REPORTS[name](warehouse), folder, name)

    return dict(zip(REPORTS, run_concurrently(warehouse.spark, write_report, REPORTS)))


@contextmanager
def stage(name: str) -> Iterator[None]:
    log.info("starting stage '%s'", name)
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error
