"""A keyed merge-on-read table whose upsert cost scales with the batch, not the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmart.model import Table
from salesmart.sources import files
from salesmart.sources.versioned import VersionedTable


class LayeredTable:
    """A table that stores each batch as a layer and merges rows by key on read with ``reduce``.

    ``reduce`` must return one row per key for any rows of ``table``, regardless of the order or
    number of times it is applied. A layer is compacted with all newer layers once their total size
    reaches its own, so layer count and write amplification are logarithmic in the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        reduce: Callable[[DataFrame], DataFrame],
    ):
        self._layers = VersionedTable(spark, path, table)
        self._reduce = reduce

    def exists(self) -> bool:
        return self._layers.exists()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._layers.overwrite(df)

    def add(self, df: DataFrame, batch_id: str = "") -> None:
        """Upsert rows with unique keys, unless a non-empty ``batch_id`` is already committed."""
        if batch_id and self._layers.has_batch(batch_id):
            return
        next_layer = max(self._layers.partitions(), default=0) + 1
        self._layers.write(df, lit(next_layer), replacing=[], batch_id=batch_id)
        self._fold()

    def read(self) -> DataFrame:
        """Return one row per key. Unchanged rows in the base layer are scanned but not merged."""
        folders = list(self._layers.partitions().values())
        key = self._layers.table.key
        base_df = self._layers.scan(folders[:1])
        changes_df = self._layers.scan(folders[1:])
        merged_df = self._reduce(
            base_df.join(changes_df, key, "left_semi").unionByName(changes_df)
        )
        return base_df.join(changes_df, key, "left_anti").unionByName(merged_df)

    def _fold(self) -> None:
        folders, newer_bytes, layers_to_compact = self._layers.partitions(), 0, []
        for layer in reversed(folders):
            layer_bytes = sum(
                files.list_data_files(self._layers.spark, folders[layer]).values()
            )
            if layer_bytes <= newer_bytes:
                layers_to_compact = [
                    candidate for candidate in folders if candidate >= layer
                ]
            newer_bytes += layer_bytes
        if layers_to_compact:
            compacted_df = self._reduce(
                self._layers.scan(folders[layer] for layer in layers_to_compact)
            )
            self._layers.write(
                compacted_df, lit(layers_to_compact[0]), replacing=layers_to_compact
            )
