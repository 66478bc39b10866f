"""Statistics over a log of runs with ``query_name``, ``star_time_ms`` and ``snowflake_time_ms``.

Runs that failed on either layout are excluded. Zero and negative times, which a clock adjustment
can cause, are included in means and medians but are never used as divisors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from salesmart.functions.money import ratio
from salesmart.model import LAYOUTS
from salesmart.operators.ordered import aggregate_with_median


def filter_complete_runs(timings_df: DataFrame) -> DataFrame:
    """Keep runs with a finite time on both layouts. Spark orders NaN above infinity."""
    infinity = float("inf")
    return timings_df.where(
        (F.abs("star_time_ms") < infinity) & (F.abs("snowflake_time_ms") < infinity)
    )


def speed_ratio() -> Column:
    """Return the ratio of snowflake run time to star run time."""
    return ratio(col("snowflake_time_ms"), col("star_time_ms"))


def count_star_wins() -> Column:
    """Count the runs where the star layout was faster. Ties count as snowflake wins."""
    return count_if(speed_ratio() > 1).alias("star_wins")


def mean_times() -> list[Column]:
    return [avg(f"{layout}_time_ms").alias(f"{layout}_mean_ms") for layout in LAYOUTS]


def with_speed_comparison(timings_df: DataFrame) -> DataFrame:
    """Add each complete run's ``ratio``, its ``winner``, and the winner's ``speedup``."""
    slowdown = col("ratio")
    return (
        filter_complete_runs(timings_df)
        .withColumn("ratio", speed_ratio())
        .withColumn("winner", when(slowdown > 1, "star").otherwise("snowflake"))
        .withColumn(
            "speedup", when(slowdown > 1, slowdown).otherwise(ratio(lit(1), slowdown))
        )
    )


def timing_summary(timings_df: DataFrame) -> DataFrame:
    """Return one row with each layout's mean time, exact median and wins, plus the star's speedup.

    ``improvement_pct`` is based on the mean of the ratios, which weights all runs equally;
    ``ratio_of_means`` gives more weight to long runs.
    """
    runs = filter_complete_runs(timings_df)
    medians = _median_times(runs, []).select(struct("*")).scalar()
    totals = runs.agg(
        count("*").alias("query_count"),
        *mean_times(),
        count_star_wins(),
        avg(speed_ratio()).alias("mean_ratio"),
    )
    return totals.withColumn("medians", medians).select(
        "query_count",
        "star_mean_ms",
        "snowflake_mean_ms",
        "medians.*",
        "star_wins",
        (col("query_count") - col("star_wins")).alias("snowflake_wins"),
        "mean_ratio",
        ((col("mean_ratio") - 1) * 100).alias("improvement_pct"),
        _ratio_of_means(),
    )


def timing_summary_by_query(timings_df: DataFrame) -> DataFrame:
    """Return the run count, exact median times, star wins and ratio of mean times per query."""
    runs = filter_complete_runs(timings_df)
    return (
        runs.groupBy("query_name")
        .agg(count("*").alias("run_count"), *mean_times(), count_star_wins())
        .join(_median_times(runs, ["query_name"]), "query_name")
        .select(
            "query_name",
            "run_count",
            "star_median_ms",
            "snowflake_median_ms",
            "star_wins",
            _ratio_of_means(),
        )
    )


def _ratio_of_means() -> Column:
    return ratio(col("snowflake_mean_ms"), col("star_mean_ms")).alias("ratio_of_means")


def _median_times(runs: DataFrame, group_by: Sequence[str]) -> DataFrame:
    time_cols = [col(f"{layout}_time_ms").alias(layout) for layout in LAYOUTS]
    unpivoted_df = runs.unpivot(list(group_by), time_cols, "layout", "time_ms")
    counts = unpivoted_df.groupBy(*group_by, "layout", "time_ms").count()
    medians = aggregate_with_median(counts, [*group_by, "layout"], "time_ms", "count")
    pivot_exprs = [
        F.max(when(col("layout") == layout, col("median"))).alias(f"{layout}_median_ms")
        for layout in LAYOUTS
    ]
    return medians.groupBy(*group_by).agg(*pivot_exprs)
