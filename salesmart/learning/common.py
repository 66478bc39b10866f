"""Shared model utilities for time-based train/test splits and regression fitting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from salesmart.functions.dates import date_literal
from salesmart.model import DATE, TIME
from salesmart.sources.scratch import temporary_table
from salesmart.warehouse import Warehouse

# A small ridge penalty keeps the coefficients finite under perfect separation.
_REG_PARAM = 1e-3


def days_before_end(warehouse: Warehouse, days: int) -> Column:
    """Return the last calendar date minus ``days``, or null if the calendar is empty."""
    (end_date,) = warehouse[TIME.table].agg(F.max("date")).first()
    return (
        date_literal(end_date - timedelta(days)) if end_date else lit(None).cast(DATE)
    )


def fit_linear_predictor(
    df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a generalized linear model and return its linear predictor as a column expression."""
    regression = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-4
    )
    training_df = df.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
    )
    with temporary_table(training_df) as materialized_df:
        model = regression.fit(materialized_df)
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return sum(terms, lit(model.intercept))
