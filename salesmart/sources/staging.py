"""Safely overwrite a plain Parquet table with a DataFrame that may be derived from it.

The new files are first written in full under ``_staged``, next to the table. Only then is the
table truncated and the files moved in. Marker files track progress, so after a failure at any
point either the old table is intact or ``commit_pending_replacements`` completes the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmart.sources import files
from salesmart.sources.parquet import COMPRESSION

_STAGING_DIR = "_staged"
_TARGET_MARKER = "_TARGET"
_MOVING_MARKER = "_MOVING"


def replace_rows(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the table or table partition at ``<folder>/<name>`` with ``df``."""
    spark = df.sparkSession
    staging_path = f"{folder}/{_STAGING_DIR}/{name.replace('/', '-')}"
    if _get_pending_table(spark, staging_path):
        raise RuntimeError(
            f"an earlier replacement of {folder}/{name} has to be finished first"
        )
    df.write.mode("overwrite").parquet(staging_path, compression=COMPRESSION)
    files.write_note(spark, f"{staging_path}/{_TARGET_MARKER}", f"{name}\n")
    _swap_staged_files(spark, folder, staging_path)


def list_pending_replacements(spark: SparkSession, folder: str) -> list[str]:
    """List the staging folders whose files may not be committed to their target tables yet."""
    names = files.iter_names_descending(spark, f"{folder}/{_STAGING_DIR}")
    staging_paths = (f"{folder}/{_STAGING_DIR}/{name}" for name in names)
    return [path for path in staging_paths if _get_pending_table(spark, path)]


def commit_pending_replacements(spark: SparkSession, folder: str) -> None:
    for staging_path in list_pending_replacements(spark, folder):
        _swap_staged_files(spark, folder, staging_path)


def _get_pending_table(spark: SparkSession, staging_path: str) -> str | None:
    """Return the name of a staging folder's target table, or None if no commit is pending."""
    marker = files.read_text(spark, f"{staging_path}/{_TARGET_MARKER}") or ""
    return marker[:-1] if marker.endswith("\n") else None


def _swap_staged_files(spark: SparkSession, folder: str, staging_path: str) -> None:
    target_path = f"{folder}/{_get_pending_table(spark, staging_path)}"
    if not files.exists(spark, f"{staging_path}/{_MOVING_MARKER}"):
        # Truncate with an empty partitioned write; an unpartitioned one would leave a data file.
        writer = spark.range(0).withColumn("part", lit(0)).write.partitionBy("part")
        writer.option("partitionOverwriteMode", "static").parquet(
            target_path, mode="overwrite"
        )
        files.write_note(spark, f"{staging_path}/{_MOVING_MARKER}", "")
    for name in files.list_data_files(spark, staging_path):
        files.move(spark, f"{staging_path}/{name}", f"{target_path}/{name}")
    files.write_note(spark, f"{staging_path}/{_TARGET_MARKER}", "")
