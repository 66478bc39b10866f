"""Aggregate measures for sales reports.

Each measure defines named ``terms``, computed per sale, and a ``result`` that depends only on their
sums. This allows sales to be pre-aggregated before a dimension join and re-aggregated afterwards.
Both parts are SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from salesmart.functions.money import join_cents, split_cents
from salesmart.model import AMOUNT, PRICE, SALES


@dataclass(frozen=True)
class Sum:
    """The exact sum of a fact column; null if the group has no non-null values."""

    column: str

    def terms(self) -> dict[str, str]:
        if SALES.types[self.column] in (AMOUNT, PRICE):
            high, low = split_cents(self.column)
            return {f"_high_{self.column}": high, f"_low_{self.column}": low}
        return {f"_sum_{self.column}": self.column}

    def result(self) -> str:
        sums = [f"sum({term})" for term in self.terms()]
        return join_cents(*sums) if len(sums) > 1 else sums[0]


@dataclass(frozen=True)
class Count:
    """The number of sales, or the number of non-null values in ``column`` if specified."""

    column: str | None = None

    def terms(self) -> dict[str, str]:
        if self.column:
            return {f"_count_{self.column}": f"int({self.column} IS NOT NULL)"}
        return {"_count": "1"}

    def result(self) -> str:
        (term,) = self.terms()
        return f"coalesce(sum({term}), 0)"


@dataclass(frozen=True)
class Mean:
    """The unweighted mean of a fact column, from its exact sum; null if there are no values."""

    column: str

    def terms(self) -> dict[str, str]:
        return Sum(self.column).terms() | Count(self.column).terms()

    def result(self) -> str:
        return f"try_divide(double({Sum(self.column).result()}), {Count(self.column).result()})"


@dataclass(frozen=True)
class Distinct:
    """The exact count of distinct non-null values in a fact column."""

    column: str

    def terms(self) -> dict[str, str]:
        return {}

    def result(self) -> str:
        return f"count(DISTINCT {self.column})"


Measure = Sum | Count | Mean | Distinct

# Measures that reports can reference by name.
MEASURES: dict[str, Measure] = {
    "total_sales": Sum("total_amount"),
    "total_quantity": Sum("quantity"),
    "transaction_count": Count(),
    "avg_transaction": Mean("total_amount"),
    "avg_quantity": Mean("quantity"),
    "avg_discount": Mean("discount"),
    "unique_customers": Distinct("customer_id"),
    "unique_products": Distinct("product_id"),
}
