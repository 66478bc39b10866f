"""Compact the small files that incremental loads leave in the fact table, and sort it by day."""

from __future__ import annotations

from datetime import datetime, timezone
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import COUNT, FACTS, FLAG, TIMESTAMP, Table
from salesmart.sources import files
from salesmart.sources.catalog import arrange, replace_table
from salesmart.sources.parquet import append_rows, read_table, table_path
from salesmart.sources.staging import commit_pending_replacements

TARGET_FILE_BYTES = 256 * 2**20

COMPACTION_LOG = Table(
    "compaction_log",
    {
        "run_at": TIMESTAMP,
        "rewritten": FLAG,
        "files_before": COUNT,
        "bytes_before": COUNT,
        "files_after": COUNT,
        "bytes_after": COUNT,
    },
)


def compact_sales(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite ``<folder>/sales_facts.parquet`` as files of about ``target_bytes``, in day order.

    No row changes, and a report on a period can skip the other files. A table that is as the last
    compaction to this size left it is not touched, and a stopped run is recovered by the next.
    Returns the files and bytes before and after, which are added to ``compaction_log.parquet`` too.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    commit_pending_replacements(spark, folder)
    path = table_path(folder, FACTS)
    marker_path = f"{folder}/_compacted"

    def format_marker(file_sizes: dict[str, int]) -> str:
        return f"{files.fingerprint(file_sizes)} at {target_bytes} bytes"

    sizes_before = sizes_after = files.list_data_files(spark, path)
    if rewritten := files.read_text(spark, marker_path) != format_marker(sizes_before):
        n_files = max(1, ceil(sum(sizes_before.values()) / target_bytes))
        replace_table(
            arrange(FACTS, read_table(spark, folder, FACTS), n_files), folder, FACTS
        )
        sizes_after = files.list_data_files(spark, path)
        files.write_note(spark, marker_path, format_marker(sizes_after))

    now = datetime.now(timezone.utc).replace(tzinfo=None)
    stats = (
        len(sizes_before),
        sum(sizes_before.values()),
        len(sizes_after),
        sum(sizes_after.values()),
    )
    log_entry = spark.createDataFrame([(now, rewritten, *stats)], COMPACTION_LOG.schema)
    append_rows(log_entry.repartition(1), folder, COMPACTION_LOG)
    return log_entry
