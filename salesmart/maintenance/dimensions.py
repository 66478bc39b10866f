"""Extend stored dimensions so that early-arriving facts have members to join to."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, zeroifnull

from salesmart.functions.money import revenue
from salesmart.generation.tables import generate_calendar
from salesmart.model import CALENDAR, CUSTOMERS, PRODUCTS, SALES_PEOPLE, Table
from salesmart.operators.frames import with_labels, union_all
from salesmart.session import run_concurrently
from salesmart.sources.parquet import append_rows, read_table
from salesmart.sources.scratch import materialize

MEMBER_TABLES = (PRODUCTS, CUSTOMERS, SALES_PEOPLE)


def add_inferred_members(
    sales: DataFrame, calendar: DataFrame, folder: str
) -> DataFrame:
    """Append a key-only placeholder row to the dimensions in ``folder`` for each missing id.

    Returns the inferred members for follow-up, with their sales totals and first sale date.
    """
    spark = sales.sparkSession
    dated_sales = sales.join(calendar.select("time_id", "date"), "time_id", "left")

    def add_missing_members(table: Table) -> DataFrame:
        missing_members = materialize(
            dated_sales.where(isnotnull(table.key))
            .groupBy(table.key)
            .agg(
                count("*").alias("transaction_count"),
                revenue().alias("total_sales"),
                F.min("date").alias("first_sale_date"),
            )
            .join(read_table(spark, folder, table), table.key, "left_anti")
        )
        placeholders = missing_members.withColumns(
            dict.fromkeys(table.columns[1:], lit(None))
        )
        append_rows(placeholders, folder, table)
        return with_labels(
            missing_members.withColumnRenamed(table.key, "member_id"),
            table_name=table.name,
        )

    return union_all(run_concurrently(spark, add_missing_members, MEMBER_TABLES))


def extend_calendar(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    """Append ``days`` more days to the calendar in ``folder`` and return them.

    New ids continue from the current maximum. Not idempotent: each call appends more days. An empty
    calendar has no last date to extend from and stays empty.
    """
    calendar = read_table(spark, folder, CALENDAR)
    max_date, max_id = calendar.agg(F.max("date"), F.max("time_id")).first()
    if max_date is None:
        return calendar
    start_date = max_date + timedelta(1)
    end_date = max_date + timedelta(days)
    new_days = generate_calendar(spark, start_date, end_date, first_id=max_id + 1)
    append_rows(new_days, folder, CALENDAR)
    return new_days


def with_early_arriving_sales_count(days: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the count of sales that already reference each new calendar day's ``time_id``."""
    sales_counts = sales.join(days, "time_id", "left_semi").groupBy("time_id").count()
    return days.join(sales_counts, "time_id", "left").select(
        *days.columns, zeroifnull("count").alias("waiting_sales")
    )
