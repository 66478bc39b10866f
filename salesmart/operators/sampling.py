"""Assign each row of one table a row sampled uniformly from another, with replacement."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesmart.functions.draws import RowRandom
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.ordered import with_row_number

_POSITION = "_position"


@dataclass(frozen=True, eq=False)
class Population:
    """The rows to sample: ``members`` if set, otherwise IDs 1 to ``size``, which need no join."""

    key: str
    size: int
    members: DataFrame | None = None

    @classmethod
    def of(cls, members: DataFrame, key: str, *columns: str) -> Population:
        """Build a population from a table's unique ``key`` (gaps allowed) and extra ``columns``."""
        numbered = with_row_number(
            members.select(key, *columns), _POSITION, order_by=[key]
        )
        return cls(key, members.count(), numbered)

    def draw(self, df: DataFrame, rng: RowRandom, tag: str) -> DataFrame:
        """Add a sampled member to every row. Sampling is uniform, so the join is not skewed."""
        if self.size == 0 and not df.isEmpty():
            raise ValueError(f"there is no {self.key} to draw from")
        position = rng.integer(tag, 1, self.size)
        if self.members is None:
            return df.withColumn(self.key, position)
        with_position = df.withColumn(_POSITION, position)
        return with_position.join(broadcast_if_small(self.members), _POSITION).drop(
            _POSITION
        )
