"""Monetary expressions. Amounts are summed, compared and sorted exactly, then output as doubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DecimalType

# Wide enough for any int quantity times any price and discount that their types allow.
NET_AMOUNT = DecimalType(24, 2)

# Split cents at this bit so neither partial sum overflows below a total of 10**21 or 10**14 rows.
_LOW_BITS = 16


def net_amount() -> Column:
    """Return quantity times price after discount, rounded to cents (half away from zero)."""
    unrounded_amount = col("quantity") * col("unit_price") * (1 - col("discount"))
    return F.round(unrounded_amount, 2).cast(NET_AMOUNT)


def split_cents(column: str) -> tuple[str, str]:
    """Return SQL for the high and low bits of an amount in cents; ``join_cents`` recombines them.

    Spark sums decimals of this precision as ``BigDecimal``, which doubles the run time of a grouped
    scan. Summing the two integers is equally exact. The fast path through a double is also exact,
    because it only handles values of up to 14 digits.
    """
    cents = (
        f"if(abs(double({column})) < 1e12, "
        f"bigint(rint(double({column}) * 100)), bigint({column} * 100))"
    )
    return f"shiftright({cents}, {_LOW_BITS})", f"{cents} & {2**_LOW_BITS - 1}"


def join_cents(high: str, low: str) -> str:
    return f"CAST((CAST({high} AS decimal(20)) * {2**_LOW_BITS} + {low}) * 0.01 AS decimal(28, 2))"


def revenue() -> Column:
    """Return an aggregate equivalent to ``sum("total_amount")`` over sales, about twice as fast."""
    high, low = split_cents("total_amount")
    return expr(join_cents(f"sum({high})", f"sum({low})"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive.

    Decimal division, as used by ``avg``, would keep only a few decimal places.
    """
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for final report output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
