"""Benchmark the standard reports on the star and snowflake layouts and log the runs."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import product

from pyspark.sql import DataFrame

from salesmart.comparison.timings import timing_summary, with_speed_comparison
from salesmart.model import COUNT, MILLISECONDS, TIMESTAMP, TEXT, Table
from salesmart.plans.reports import REPORTS
from salesmart.sources.parquet import append_rows, read_table, store
from salesmart.warehouse import Warehouse

TIMING_LOG = Table(
    "timing_log",
    {
        "run_at": TIMESTAMP,
        "query_name": TEXT,
        "star_rows": COUNT,
        "snowflake_rows": COUNT,
        "star_time_ms": MILLISECONDS,
        "snowflake_time_ms": MILLISECONDS,
        "star_preview": TEXT,
        "snowflake_preview": TEXT,
    },
)

_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class BenchmarkResult:
    """This benchmark's runs with their speed comparisons, and a summary of all logged runs."""

    runs: DataFrame
    summary: DataFrame


def benchmark_layouts(
    star: Warehouse,
    snowflake: Warehouse,
    log_dir: str,
    repeats: int = 1,
    warm_ups: int = 1,
) -> BenchmarkResult:
    """Time each report on the star and then the snowflake layout, for ``repeats`` iterations.

    Runs are appended to ``timing_log.parquet`` in ``log_dir``, each with a five-row JSON preview,
    and ``timing_summary.parquet`` is rebuilt from the full log.

    The star layout runs first, so without an untimed warm-up its timings would include compiling
    code that both layouts use. This overhead is significant unless the reports take minutes.
    """
    spark = star.spark
    for _, report, warehouse in product(
        range(warm_ups), REPORTS.values(), (star, snowflake)
    ):
        _time_report(report, warehouse)
    log_entries = [
        {
            "run_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "query_name": name,
            **_time_report(report, star),
            **_time_report(report, snowflake),
        }
        for _ in range(repeats)
        for name, report in REPORTS.items()
    ]
    runs = spark.createDataFrame(log_entries, TIMING_LOG.schema)
    append_rows(runs.repartition(1), log_dir, TIMING_LOG)
    timing_log = read_table(spark, log_dir, TIMING_LOG)
    summary = store(timing_summary(timing_log), log_dir, "timing_summary")
    return BenchmarkResult(with_speed_comparison(runs), summary)


def _time_report(
    report: Callable[[Warehouse], DataFrame], warehouse: Warehouse
) -> dict[str, object]:
    """Time a report, including collecting its result to the driver.

    Collecting is safe: standard reports are top-N queries or group only by calendar and hierarchy
    levels, so the result size does not grow with the fact table.
    """
    start_time = time.perf_counter()
    rows = report(warehouse).collect()
    elapsed = time.perf_counter() - start_time
    preview = [row.asDict() for row in rows[:_PREVIEW_ROWS]]
    layout = warehouse.layout.name
    return {
        f"{layout}_rows": len(rows),
        f"{layout}_time_ms": elapsed * 1000,
        f"{layout}_preview": json.dumps(preview, ensure_ascii=False, default=str),
    }
