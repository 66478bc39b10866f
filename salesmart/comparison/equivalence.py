"""Check whether the star and snowflake layouts return the same results.

Results match on clean data but differ when a region has no country: the star drops that region's
customers and salespeople, while the snowflake reports never join the country table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.operators.frames import compare_rows, with_labels, union_all
from salesmart.plans.reports import REPORTS
from salesmart.warehouse import Tables, Warehouse


def compare_results(star_results: Tables, snowflake_results: Tables) -> DataFrame:
    """Return each layout's total and unmatched row counts per query."""
    return union_all(
        with_labels(compare_rows(star_result, snowflake_results[name]), query_name=name)
        for name, star_result in star_results.items()
    ).toDF("query_name", "star_rows", "snowflake_rows", "only_star", "only_snowflake")


def compare_layouts(star: Warehouse, snowflake: Warehouse) -> DataFrame:
    """Run the standard reports on both layouts and compare the full results for exact equality."""
    return compare_results(
        {name: report(star) for name, report in REPORTS.items()},
        {name: report(snowflake) for name, report in REPORTS.items()},
    )
