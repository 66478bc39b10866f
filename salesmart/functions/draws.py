"""Deterministic pseudorandom values derived from a seed and a row ID.

``rand(seed)`` depends on partitioning and can change when a task is retried. These expressions
hash the row ID instead, so every executor always computes the same value for a given row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import date_add, datediff, get, lit, pmod, xxhash64
from pyspark.sql.types import DecimalType

_FRACTION_STEPS = 2**53


@dataclass(frozen=True, eq=False)
class RowRandom:
    """Per-row random value generator. Different tags produce independent streams."""

    seed: int
    row_id: Column

    def below(self, tag: str, bound: int | Column) -> Column:
        """Return a uniform random integer in ``[0, bound)``."""
        digest = hashlib.sha256(f"{self.seed}:{tag}".encode()).digest()
        stream_seed = int.from_bytes(digest[:8], "big", signed=True)
        return pmod(xxhash64(lit(stream_seed), self.row_id.cast("long")), lit(bound))

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a uniform random integer in ``[low, high]``."""
        return low + self.below(tag, high - low + 1)

    def decimal(
        self, tag: str, low: Decimal, high: Decimal, data_type: DecimalType
    ) -> Column:
        """Return a uniform random decimal of type ``data_type`` in ``[low, high]``."""
        step = Decimal(1).scaleb(-data_type.scale)
        return (self.integer(tag, int(low / step), int(high / step)) * lit(step)).cast(
            data_type
        )

    def date(self, tag: str, start: Column, end: Column) -> Column:
        """Return a uniform random date in ``[start, end]``."""
        return date_add(start, self.below(tag, datediff(end, start) + 1).cast("int"))

    def choice(self, tag: str, values: Sequence[str]) -> Column:
        """Return a uniformly sampled element of ``values``."""
        return get(lit(list(values)), self.below(tag, len(values)).cast("int"))

    def chance(self, tag: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.below(tag, _FRACTION_STEPS) < int(probability * _FRACTION_STEPS)
