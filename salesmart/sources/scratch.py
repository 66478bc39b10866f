"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.files import TemporaryFolder

_LISTENER_TIMEOUT_MS = 3000


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``, kept until the application ends."""
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a scan of that table.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, the result is
    columnar and has accurate size statistics, which Spark uses to choose a join strategy.
    """
    return _materialize(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but deleted on context exit so long-running streams leak no files."""
    folder = _create_temp_folder(rows.sparkSession, "step")
    try:
        yield _materialize(rows, folder.path)
    finally:
        folder.remove()


class ScratchTables:
    """Context manager that holds a multi-step job's scratch tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()

    def store(self, rows: DataFrame, replacing: Iterable[DataFrame] = ()) -> DataFrame:
        """Materialize ``rows``, then delete its shuffle files and the tables in ``replacing``."""
        folder = _create_temp_folder(rows.sparkSession, "step")
        materialized_df = _materialize(rows, folder.path)
        self._folders[materialized_df] = folder
        for replaced_df in replacing:
            self._folders.pop(replaced_df).remove()
        _release_shuffle_files(rows.sparkSession)
        return materialized_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a scratch table beyond the ``with`` block, until the application exits."""
        del self._folders[df]
        return df


def _release_shuffle_files(spark: SparkSession) -> None:
    """Trigger shuffle file cleanup for finished queries instead of waiting up to 30 minutes.

    Spark deletes the files once their plans are garbage collected. Listeners retain the latest
    plan, so run an empty query first. If they are backlogged, the next step cleans up the files.
    """
    spark.range(0).collect()
    with suppress(Py4JJavaError):
        spark._jsc.sc().listenerBus().waitUntilEmpty(_LISTENER_TIMEOUT_MS)
    spark._jvm.System.gc()


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TemporaryFolder(spark, checkpoint_dir, f"salesmart-{label}")
