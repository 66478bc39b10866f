"""Calendar attributes that are independent of the system locale and time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    year,
)


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the calendar dimension columns for a date, with English names and Monday as weekday 1."""
    return {
        "date": date_col,
        "year": year(date_col),
        "quarter": concat(lit("Q"), quarter(date_col)),
        "month": month(date_col),
        "month_name": date_format(date_col.cast("timestamp_ntz"), "MMMM"),
        "day": dayofmonth(date_col),
        "weekday": weekday(date_col) + 1,
        "weekday_name": date_format(date_col.cast("timestamp_ntz"), "EEEE"),
    }


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date or a timestamp without time zone."""
    return trunc(date_col.cast("date"), "week")


def month_number(date_col: Column) -> Column:
    """Return the number of months since year zero, for computing calendar month differences."""
    return year(date_col) * 12 + month(date_col) - 1
