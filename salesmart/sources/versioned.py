"""Copy-on-write tables that are updated by writing a new version folder, never in place.

Overwriting a Parquet folder deletes it first, so a failed job loses the table, and a job cannot
tell afterwards whether its write committed. Here each write goes to a new numbered folder and
commits with a small manifest listing each partition's current folder and the committed batches.
Readers use the latest manifest, so writes are atomic.

A table supports one writer at a time. The writer deletes its own folders once no retained version
references them, so a DataFrame stays valid for as long as its version is retained. Folders left by
earlier writers are never deleted; ``unused_folders`` lists them.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesmart.model import Table
from salesmart.operators.frames import empty_frame
from salesmart.sources import files
from salesmart.sources.scratch import temporary_table

_PARTITION = "part"
_MANIFEST_FILE = "_version.json"
_BATCH_ID_PATTERN = re.compile(r"(?=.)(?P<series>[\w.-]*?)(?P<number>0|[1-9][0-9]*)?")
_VERSION_DIGITS = 10
_RETAINED_VERSIONS = 4


class VersionedTable:
    """A table at ``path``. ``partition_by`` is a SQL expression that returns a non-null integer."""

    def __init__(
        self, spark: SparkSession, path: str, table: Table, partition_by: str = "0"
    ):
        self.spark = spark
        self.path = path
        self.table = table
        self.partition_by = partition_by
        self._own_folders: dict[str, files.ManagedFolder] = {}
        self._lately_used: deque[set[str]] = deque(maxlen=_RETAINED_VERSIONS)

    def exists(self) -> bool:
        return any(map(self._note, self._versions()))

    def read(self) -> DataFrame:
        return self.scan(self.partitions().values())

    def partitions(self) -> dict[int, str]:
        """Map each partition value to its folder, in ascending order of value."""
        folders = {
            int(value): folder
            for value, folder in self._current()["partitions"].items()
        }
        return {value: f"{self.path}/{folders[value]}" for value in sorted(folders)}

    def scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := list(folders):
            return self.spark.read.schema(self.table.schema).parquet(*paths)
        return empty_frame(self.spark, self.table.schema)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether a write with this batch id has been committed."""
        prefix, sequence_number = _parse_batch_id(batch_id)
        ranges = self._current()["batches"].get(prefix, [])
        return any(start <= sequence_number <= end for start, end in ranges)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self.write(df, expr(self.partition_by), replacing=self.partitions())

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str = "",
    ) -> None:
        """Rewrite only the affected partitions, as ``merge_fn(existing_df, changes_df)``.

        This is a no-op if a merge with the same non-empty ``batch_id`` is already committed.
        """
        if batch_id and self.has_batch(batch_id):
            return
        with temporary_table(self.table.conform(changes_df)) as batch_df:
            affected = {
                row[0]
                for row in batch_df.selectExpr(self.partition_by).distinct().collect()
            }
            existing_df = self.scan(
                f for value, f in self.partitions().items() if value in affected
            )
            self.write(
                merge_fn(existing_df, batch_df),
                expr(self.partition_by),
                affected,
                batch_id,
            )

    def write(
        self,
        df: DataFrame,
        partition_expr: Column,
        replacing: Iterable[int],
        batch_id: str = "",
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and overwrite those present in ``df``."""
        manifest = self._current()
        replaced = set(map(str, replacing))
        version = f"{int(next(self._versions(), 0)) + 1:0{_VERSION_DIGITS}}"
        folder = self._own_folders[version] = files.ManagedFolder(
            self.spark, self.path, version
        )
        partitioned_df = self.table.conform(df).withColumn(_PARTITION, partition_expr)
        writer = partitioned_df.hint("rebalance", _PARTITION).write.partitionBy(
            _PARTITION
        )
        writer.mode("append").parquet(folder.path)

        names = files.iter_names_descending(self.spark, folder.path, f"{_PARTITION}=*")
        retained = {
            value: f
            for value, f in manifest["partitions"].items()
            if value not in replaced
        }
        manifest["partitions"] = retained | {
            name.partition("=")[2]: f"{version}/{name}" for name in names
        }
        if batch_id:
            _record_batch(manifest["batches"], batch_id)
        files.write_note(
            self.spark, f"{folder.path}/{_MANIFEST_FILE}", json.dumps(manifest) + "\n"
        )
        self._expire(_referenced_versions(manifest) | {version})

    def unused_folders(self) -> list[str]:
        """List unreferenced partition folders. Older DataFrames or active writes may need them."""
        all_folders = {
            f"{self.path}/{version}/{name}"
            for version in self._versions()
            for name in files.iter_names_descending(
                self.spark, f"{self.path}/{version}", "part=*"
            )
        }
        return sorted(all_folders - set(self.partitions().values()))

    def _expire(self, active_versions: set[str]) -> None:
        self._lately_used.append(active_versions)
        for version in set(self._own_folders).difference(*self._lately_used):
            self._own_folders.pop(version).remove()

    def _versions(self) -> Iterator[str]:
        """Iterate over all version folder names, committed or not, newest first."""
        return files.iter_names_descending(
            self.spark, self.path, "[0-9]" * _VERSION_DIGITS
        )

    def _note(self, version: str) -> dict | None:
        """Return a version's manifest of partitions and batches, or None if it is uncommitted."""
        text = files.read_text(self.spark, f"{self.path}/{version}/{_MANIFEST_FILE}")
        return json.loads(text) if text and text.endswith("\n") else None

    def _current(self) -> dict:
        manifests = filter(None, map(self._note, self._versions()))
        return next(manifests, {"partitions": {}, "batches": {}})


def _referenced_versions(manifest: dict) -> set[str]:
    return {folder.partition("/")[0] for folder in manifest["partitions"].values()}


def _parse_batch_id(batch_id: str) -> tuple[str, int]:
    if not (match := _BATCH_ID_PATTERN.fullmatch(batch_id)):
        raise ValueError(
            f"a batch id has only letters, digits, '_', '.' and '-': {batch_id}"
        )
    return match["series"], int(match["number"] or -1)


def _record_batch(batches: dict[str, list[list[int]]], batch_id: str) -> None:
    """Record a batch id, collapsing consecutive ids (such as a stream's) into a single range."""
    prefix, sequence_number = _parse_batch_id(batch_id)
    ranges = batches.setdefault(prefix, [])
    if ranges and ranges[-1][1] == sequence_number - 1:
        ranges[-1][1] = sequence_number
    else:
        ranges.append([sequence_number, sequence_number])
