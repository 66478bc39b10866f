"""Forecast the daily number of sales."""

from __future__ import annotations

from math import tau

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, datediff, exp, lit, sin, weekday, zeroifnull

from salesmart.analytics.trends import cross_join_calendar
from salesmart.learning.common import days_before_end
from salesmart.model import TIME
from salesmart.plans.measures import Count
from salesmart.plans.summarize import summarize
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Warehouse

_DAYS_PER_YEAR = 365.25

# Prior standard deviation of each effect, on a log scale.
_WEEKDAY_PRIOR_SCALE = 0.3
_YEARLY_TREND_PRIOR_SCALE = 0.3
_SEASONALITY_PRIOR_SCALE = 0.1
# Overdispersion: daily totals vary by about this fraction regardless of volume. This prevents
# overfitting yearly effects to a few weeks of high-volume data.
_DAILY_NOISE = 0.15
_NEWTON_ITERATIONS = 50


def forecast_daily_sales(snowflake: Warehouse, horizon_days: int = 90) -> DataFrame:
    """Return forecast and actual daily sales per category for the calendar's last ``horizon_days``.

    A Poisson regression fits weekday, seasonal and trend effects to the overall daily totals up to
    the cutoff, where the signal is strongest. The forecast is split by historical category share.
    """
    cutoff = days_before_end(snowflake, horizon_days)
    keys = {"category_id": "category_id", "sale_date": "date"}
    counts = materialize(summarize(snowflake, keys, {"sales": Count()}))
    history = counts.where(col("sale_date") <= cutoff)

    calendar = snowflake[TIME.table]
    first_sale_date, total_sales = history.agg(
        F.min("sale_date"), F.sum("sales")
    ).first()
    daily_totals = (
        calendar.select(col("date").alias("sale_date"))
        .where(col("sale_date").between(first_sale_date, cutoff))
        .join(history, "sale_date", "left")
        .groupBy("sale_date")
        .agg(zeroifnull(F.sum("sales")).alias("sales"))
    )
    shares = history.groupBy("category_id").agg(
        (F.sum("sales") / total_sales).alias("share")
    )
    return (
        cross_join_calendar(shares, calendar.where(col("date") > cutoff))
        .join(counts, list(keys), "left")
        .select(
            *keys,
            zeroifnull("sales").alias("actual_count"),
            (col("share") * _predict_daily_total(daily_totals, cutoff)).alias(
                "forecast_count"
            ),
        )
    )


def _predict_daily_total(daily_totals: DataFrame, cutoff: Column) -> Column:
    """Return the expected sales on ``sale_date``, using the same model for any history length.

    Features are multiplied by their prior scales and share one ridge penalty. Effects with little
    supporting data therefore shrink toward zero, and the shrinkage weakens as history grows.
    """
    years = datediff("sale_date", cutoff) / _DAYS_PER_YEAR
    features = [
        *(
            _WEEKDAY_PRIOR_SCALE * (weekday("sale_date") == day).cast("double")
            for day in range(7)
        ),
        _YEARLY_TREND_PRIOR_SCALE * years,
        _SEASONALITY_PRIOR_SCALE * sin(tau * years),
        _SEASONALITY_PRIOR_SCALE * cos(tau * years),
    ]
    # Safe to collect: one row per calendar day, regardless of sales volume.
    training_data = np.array(daily_totals.select("sales", *features).collect(), float)
    if not len(training_data):
        return lit(0.0)
    intercept, *weights = _fit_poisson(
        training_data[:, 1:], training_data[:, 0]
    ).tolist()
    return exp(
        intercept + sum(weight * feature for weight, feature in zip(weights, features))
    )


def _fit_poisson(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the unpenalized intercept and weights. Avoids MLlib, which would undo feature scaling."""
    design = np.column_stack([np.ones(len(counts)), features])
    penalty = np.full(design.shape[1], 1 + counts.mean() * _DAILY_NOISE**2)
    weights = np.zeros(design.shape[1])
    penalty[0], weights[0] = 0, np.log(counts.mean())
    for _ in range(_NEWTON_ITERATIONS):
        expected = np.exp(design @ weights)
        gradient = design.T @ (counts - expected) - penalty * weights
        step = np.linalg.solve(
            design.T * expected @ design + np.diag(penalty), gradient
        )
        weights += step / max(1, np.abs(design @ step).max())
    return weights
