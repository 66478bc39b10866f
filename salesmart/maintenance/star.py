"""Sync a stored star schema with its snowflake schema, rewriting only the tables that differ."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    pmod,
    shiftright,
    xxhash64,
)

from salesmart.model import SNOWFLAKE, STAR, Table
from salesmart.operators.frames import compare_rows, with_labels, union_all
from salesmart.operators.sizing import hot_keys, may_have_hot_key, estimate_task_count
from salesmart.session import run_concurrently
from salesmart.sources.catalog import arrange_derived, open_for_update, replace_table
from salesmart.sources.parquet import read_table
from salesmart.warehouse import flatten

_REPORT_SCHEMA = "table_name string, row_count long, added_rows long, removed_rows long, rewritten boolean"
# On-disk table bytes per task, sized so that the task's row hashes fit in memory.
_COMPARED_BYTES_PER_TASK = 8 * 2**20
_NUM_BUCKETS = 4096
# Hashes are summed in parts of this many bits, so sums fit a long for up to 2**41 rows per bucket.
_CHECKSUM_PART_BITS = 22


def refresh_star(
    spark: SparkSession,
    snowflake_dir: str,
    star_dir: str,
    tables: Iterable[Table] = STAR,
) -> DataFrame:
    """Refresh the star's ``tables`` to match a full rebuild, detecting changes by checksum.

    A table whose checksums match costs one scan of each side, shuffles no data rows and is not
    rewritten. Returns, per table, the final ``row_count``, whether it was ``rewritten``, and
    ``added_rows`` and ``removed_rows``; an updated row counts in both. An interrupted refresh is
    completed by the next one.
    """
    rebuilt_star = flatten(open_for_update(spark, snowflake_dir, SNOWFLAKE))
    current_star = open_for_update(spark, star_dir, STAR)

    def refresh_table(table: Table) -> tuple:
        new_df = table.conform(rebuilt_star[table.name])
        old_df = current_star[table.name]
        buckets = _compare_bucket_checksums(new_df, old_df, table.key)
        if not any(bucket.differs for bucket in buckets):
            return table.name, sum(bucket.old_rows for bucket in buckets), 0, 0, False
        diff = _diff_buckets(new_df, old_df, table.key, buckets)
        replace_table(arrange_derived(table, new_df), star_dir, table)
        row_count = read_table(spark, star_dir, table).count()
        return table.name, row_count, diff.only_left, diff.only_right, True

    return spark.createDataFrame(
        run_concurrently(spark, refresh_table, tables), _REPORT_SCHEMA
    )


def _compare_bucket_checksums(
    new_df: DataFrame, old_df: DataFrame, key: str
) -> list[Row]:
    """Return ``old_rows``, combined ``rows`` and a ``differs`` flag for each hash ``bucket``.

    A bucket is considered unchanged if both sides have the same row count and the same sums of
    64-bit row hashes. The comparison is independent of row order.
    """
    signed_hashes = union_all(
        with_labels(
            df.select(_bucket_id(key).alias("bucket"), _row_hash(df)), sign=sign
        )
        for sign, df in ((1, new_df), (-1, old_df))
    )
    hash_parts = [
        shiftright("digest", shift).bitwiseAND(2**_CHECKSUM_PART_BITS - 1)
        for shift in range(0, 64, _CHECKSUM_PART_BITS)
    ]
    deltas = [F.sum("sign"), *(F.sum(col("sign") * part) for part in hash_parts)]
    checksums = signed_hashes.groupBy("bucket").agg(
        count_if(col("sign") < 0).alias("old_rows"),
        count("*").alias("rows"),
        greatest(*(delta != 0 for delta in deltas)).alias("differs"),
    )
    return checksums.collect()


def _diff_buckets(
    new_df: DataFrame, old_df: DataFrame, key: str, buckets: list[Row]
) -> Row:
    """Run ``compare_rows`` on the changed buckets, shuffling only keys and row hashes."""
    changed_buckets = [bucket for bucket in buckets if bucket.differs]
    hashed_dfs = [
        _filter_to_buckets(df, key, changed_buckets).select(key, _row_hash(df))
        for df in (new_df, old_df)
    ]
    # Keys hash uniformly, so only a bucket far above the mean size can contain a hot key.
    mean_rows = sum(bucket.rows for bucket in buckets) // _NUM_BUCKETS
    skewed_buckets = [
        bucket
        for bucket in changed_buckets
        if may_have_hot_key(bucket.rows - mean_rows)
    ]
    # Map-side aggregation is only worth its memory cost when rows are heavily duplicated.
    skewed_keys = hot_keys(
        _filter_to_buckets(new_df.unionByName(old_df), key, skewed_buckets), key
    )
    n_tasks = (
        None
        if skewed_keys
        else max(estimate_task_count(df, _COMPARED_BYTES_PER_TASK) for df in hashed_dfs)
    )
    return compare_rows(*hashed_dfs, n_tasks).first()


def _filter_to_buckets(df: DataFrame, key: str, buckets: list[Row]) -> DataFrame:
    """Return the rows in the given buckets. If ``buckets`` is empty, no data is scanned."""
    # A SQL string passes thousands of bucket ids to the JVM in a single call.
    bucket_ids = ", ".join(str(bucket.bucket) for bucket in buckets)
    predicate = f"_bucket IN ({bucket_ids})" if buckets else "false"
    return df.withColumn("_bucket", _bucket_id(key)).where(predicate).drop("_bucket")


def _bucket_id(key: str) -> Column:
    return pmod(xxhash64(key), _NUM_BUCKETS)


def _row_hash(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*df.columns, *map(isnull, df.columns)).alias("digest")
