"""Boundary-value tests for column expressions."""

import random
from decimal import Decimal

from pyspark.sql.functions import col, count_if, lit

from salesmart.functions.draws import RowRandom
from salesmart.functions.money import revenue
from tests.support import assert_rows_equal, make_df, collect_rows


def test_revenue_is_exact_across_magnitudes(spark):
    rng = random.Random(5)
    cents = [
        rng.randrange(-(10**digits) + 1, 10**digits) for digits in [*range(1, 19)] * 300
    ]
    cents += [sign * (10**digits - 1) for digits in range(19) for sign in (1, -1)]
    amounts = [
        (group, Decimal(amount).scaleb(-2)) for group, amount in enumerate(cents)
    ]
    sales_df = make_df(
        spark, "id long, total_amount decimal(18,2)", [*amounts, (-1, None)] * 3
    )
    expected = [(group, 3 * amount) for group, amount in amounts] + [(-1, None)]
    assert_rows_equal(sales_df.groupBy("id").agg(revenue()), expected)


def test_revenue_is_exact_when_total_cents_exceed_int64(spark):
    max_amount = Decimal("9999999999999999.99")
    sales_df = spark.range(100_000).select(lit(max_amount).alias("total_amount"))
    assert collect_rows(sales_df.agg(revenue())) == [(100_000 * max_amount,)]


def test_chance_with_probability_zero_and_one(spark):
    rng = RowRandom(1, col("id"))
    count_exprs = (count_if(rng.chance("keep", probability)) for probability in (0, 1))
    assert collect_rows(spark.range(1000).agg(*count_exprs)) == [(0, 1000)]
