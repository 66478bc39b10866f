"""Predict which customers will make a repeat purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from salesmart.learning.common import days_before_end, fit_linear_predictor
from salesmart.model import CUSTOMER, TIME
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Warehouse


def predict_repeat_purchase(warehouse: Warehouse, horizon_days: int = 180) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last ``horizon_days``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are known
    by the cutoff. Sales after the cutoff are used only for ``bought_again``.
    """
    cutoff = days_before_end(warehouse, horizon_days)
    snapshots = (
        warehouse.attach(warehouse.facts, TIME, "date")
        .groupBy("customer_id")
        .agg(
            _build_features_and_label(
                date_sub(cutoff, horizon_days), horizon_days
            ).alias("earlier"),
            _build_features_and_label(cutoff, horizon_days).alias("current"),
        )
    )
    snapshots = materialize(warehouse.attach(snapshots, CUSTOMER))

    def get_buyers(snapshot: str) -> DataFrame:
        return snapshots.select("customer_id", f"{snapshot}.*").where(
            isnotnull("last_sale_date")
        )

    probability = _fit_purchase_probability(get_buyers("earlier")).alias("probability")
    return get_buyers("current").select(
        "customer_id", "last_sale_date", "bought_again", probability
    )


def _build_features_and_label(as_of: Column, horizon_days: int) -> Column:
    """Aggregate a customer's features up to ``as_of`` and the purchase label for the next horizon."""
    age_days = datediff(as_of, "date")
    past_age_days = when(age_days >= 0, age_days)
    return struct(
        date_sub(as_of, F.min(past_age_days)).alias("last_sale_date"),
        F.min(past_age_days).alias("days_since_last"),
        F.max(past_age_days).alias("days_since_first"),
        count(past_age_days).alias("sales"),
        count_if(past_age_days < horizon_days).alias("recent_sales"),
        bool_or(age_days.between(-horizon_days, -1)).alias("bought_again"),
    )


def _fit_purchase_probability(training_df: DataFrame) -> Column:
    num_customers, num_repeat_buyers = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if num_repeat_buyers in (0, num_customers):
        # With fewer than two classes to fit, fall back to the Laplace-smoothed base rate.
        return lit((num_repeat_buyers + 1) / (num_customers + 2))
    # Sales expected since the last purchase, at the customer's historical purchase rate.
    expected_sales = (
        col("days_since_last") * col("sales") / (col("days_since_first") + 1)
    )
    raw_features = [
        "days_since_last",
        "days_since_first",
        "sales",
        "recent_sales",
        expected_sales,
    ]
    features = [log1p(feature) for feature in raw_features]
    log_odds = fit_linear_predictor(
        training_df, features, col("bought_again"), "binomial"
    )
    return 1 / (1 + exp(-log_odds))
