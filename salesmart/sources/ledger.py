"""Deduplicate a batch against the stored sales, at a cost that scales with the batch."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, shiftright, when, xxhash64

from salesmart.model import SALES, Table
from salesmart.operators.frames import alias_columns, union_all
from salesmart.operators.sizing import hot_keys, may_have_hot_key
from salesmart.sources import files
from salesmart.sources.catalog import create_database, database_name
from salesmart.sources.parquet import read_table_or_empty, table_path
from salesmart.sources.scratch import temporary_table

# Initial bucket size and maximum growth factor, bounded because a single task sorts each bucket.
_IDS_PER_BUCKET = 2**19
_BUCKET_GROWTH = 4
_MIN_BUCKETS = 4
_ID_BLOCKS = 4096
_ID_RANGES = 32


class SaleIdIndex:
    """A bucketed, sorted index of the sale ids in ``tables``, stored in the same folder.

    Each batch is shuffled to match the buckets, so the stored ids are never shuffled, and only
    pages near the batch's ids are read. The tables remain the source of truth. The index records
    which of their files it covers and is rebuilt after an interrupted or external write. It is
    also rebuilt with more buckets when the tables plus a batch exceed its capacity.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[Table] = (SALES,)
    ):
        self._spark, self._tables = spark, tables
        self._folder = files.qualify_path(spark, folder)
        self._path = f"{self._folder}/_ledger"
        database = create_database(
            spark, self._path, database_name("ledger", self._path)
        )
        self._name = f"{database}.sale_ids"
        self._buckets, self._n_ids = _MIN_BUCKETS, 0

    @contextmanager
    def admit(
        self,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda sales: sales,
        checksum: Row | None = None,
    ) -> Iterator[DataFrame]:
        """Yield the new sales, deduplicated. The ``with`` block must append them all to the tables.

        ``transform`` may add columns, which are then computed only once. See ``unseen`` for
        ``checksum``.
        """
        with temporary_table(transform(self.unseen(batch_df, checksum))) as new_df:
            yield new_df
            self._write(new_df, "append")

    @contextmanager
    def record(self, new_df: DataFrame, source_index: SaleIdIndex) -> Iterator[None]:
        """Like ``admit``, for rows yielded by ``admit`` on an index with the same checksum."""
        self._open(source_index._n_ids)
        yield
        self._write(new_df, "append")

    def checksum(self) -> Row:
        """Return the stored sales' row count, min and max id, and sum of 64-bit id hashes."""
        hash_sum = F.sum(xxhash64("sale_id").cast("decimal(28, 0)"))
        return _compute_id_stats(self._table_ids(), hash_sum)

    def unseen(self, batch_df: DataFrame, checksum: Row | None = None) -> DataFrame:
        """Return the sales in a batch that are not stored yet, deduplicated by id.

        Pass a freshly computed ``checksum`` to avoid another scan of the tables.
        """
        stored_stats = checksum or _compute_id_stats(self._table_ids())
        blocks = _compute_id_block_stats(batch_df, stored_stats)
        batch_size = sum(block.rows for block in blocks)
        overlapping_blocks = [b for b in blocks if b.is_near]
        self._open(stored_stats.rows + batch_size)
        may_be_skewed = batch_size > _IDS_PER_BUCKET and may_have_hot_key(
            max(b.rows for b in blocks)
        )
        deskewed_df = _deduplicate_hot_keys(batch_df) if may_be_skewed else batch_df
        # Deduplication and the join share one sort, which also leaves the sales ordered by id.
        row_number = F.row_number().over(
            Window.partitionBy("sale_id").orderBy("sale_id")
        )
        numbered_df = deskewed_df.repartition(self._buckets, "sale_id").withColumn(
            "_copy", row_number
        )
        deduplicated_df = numbered_df.where(col("_copy") == 1).drop("_copy")
        if not overlapping_blocks:
            return deduplicated_df
        index_df = self._spark.table(self._name).where(
            _id_range_filter(overlapping_blocks)
        )
        ids_df = deskewed_df.select("sale_id").repartition(self._buckets, "sale_id")
        # Detect a fully replayed batch from its ids alone, before shuffling whole rows.
        if (
            overlapping_blocks == blocks
            and not ids_df.join(index_df.hint("merge"), "sale_id", "left_anti").count()
        ):
            return batch_df.limit(0)
        existing_ids_df = index_df.join(
            ids_df.hint("merge"), "sale_id", "left_semi"
        ).hint("merge")
        return deduplicated_df.join(existing_ids_df, "sale_id", "left_anti")

    def _open(self, n_ids: int) -> None:
        """Register the index in the catalog, rebuilding it if stale or too small for ``n_ids``."""
        coverage = files.read_text(self._spark, f"{self._path}/covers") or ""
        bucket_match = re.search(r"(\d+) buckets", coverage)
        self._buckets, self._n_ids = int(bucket_match[1]) if bucket_match else 0, n_ids
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        target_buckets = min(
            max(_MIN_BUCKETS, n_ids // _IDS_PER_BUCKET + 1), max_buckets
        )
        if (
            target_buckets > _BUCKET_GROWTH * self._buckets
            or coverage != self._coverage(self._table_files())
        ):
            self._buckets, ids_df = target_buckets, self._table_ids()
            self._write(
                _deduplicate_hot_keys(ids_df) if n_ids > _IDS_PER_BUCKET else ids_df,
                "overwrite",
            )
        # Recreate the catalog entry, since another application may have rebuilt the files.
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        self._spark.sql(
            f"CREATE TABLE {self._name} (sale_id bigint) USING parquet CLUSTERED BY (sale_id) "
            f"SORTED BY (sale_id) INTO {self._buckets} BUCKETS LOCATION :path",
            {"path": f"{self._path}/ids"},
        )

    def _write(self, sales: DataFrame, mode: str) -> None:
        files.write_note(self._spark, f"{self._path}/covers", "")
        writer = sales.select("sale_id").repartition(self._buckets, "sale_id").write
        writer.bucketBy(self._buckets, "sale_id").sortBy("sale_id").saveAsTable(
            self._name, "parquet", mode, path=f"{self._path}/ids"
        )
        files.write_note(
            self._spark, f"{self._path}/covers", self._coverage(self._table_files())
        )

    def _coverage(self, file_sizes: dict[str, int]) -> str:
        return f"{files.fingerprint(file_sizes)} in {self._buckets} buckets"

    def _table_ids(self) -> DataFrame:
        table_dfs = (
            read_table_or_empty(self._spark, self._folder, t) for t in self._tables
        )
        return union_all(df.select("sale_id") for df in table_dfs)

    def _table_files(self) -> dict[str, int]:
        paths = (table_path(self._folder, table) for table in self._tables)
        return reduce(or_, (files.list_data_files(self._spark, path) for path in paths))


def _id_stats_columns() -> list[Column]:
    return alias_columns(
        {"rows": count("*"), "lowest": F.min("sale_id"), "highest": F.max("sale_id")}
    )


def _compute_id_stats(sales: DataFrame, *extra_aggs: Column) -> Row:
    return sales.agg(*_id_stats_columns(), *extra_aggs).first()


def _compute_id_block_stats(batch_df: DataFrame, stored_stats: Row) -> list[Row]:
    """Group a batch into a few thousand blocks and return each block's row count and id range.

    Ids within the ``stored_stats`` range may already exist, so they are grouped by range and
    flagged ``is_near``. Other ids are grouped by hash. Duplicates always fall in the same block.
    """
    in_stored_range = (
        col("sale_id")
        .between(stored_stats.lowest, stored_stats.highest)
        .eqNullSafe(True)
    )
    id_span = (
        0
        if stored_stats.highest is None
        else stored_stats.highest - stored_stats.lowest
    )
    range_block = shiftright("sale_id", (id_span // _ID_BLOCKS).bit_length())
    block = when(in_stored_range, range_block).otherwise(
        pmod(F.hash("sale_id"), _ID_BLOCKS)
    )
    return (
        batch_df.groupBy(in_stored_range.alias("is_near"), block)
        .agg(*_id_stats_columns())
        .collect()
    )


def _deduplicate_hot_keys(sales: DataFrame) -> DataFrame:
    """Deduplicate hot sale ids map-side so that their duplicates do not skew a single bucket."""
    if not (hot_ids := hot_keys(sales, "sale_id")):
        return sales
    is_hot_key = col("sale_id").isin(hot_ids).eqNullSafe(True)
    return sales.where(~is_hot_key).unionByName(
        sales.where(is_hot_key).dropDuplicates(["sale_id"])
    )


def _id_range_filter(blocks: list[Row]) -> Column:
    """Build a predicate of a few id ranges that cover all blocks and skip the widest gaps."""
    min_ids, max_ids = zip(*sorted((block.lowest, block.highest) for block in blocks))
    gaps = sorted(zip(max_ids, min_ids[1:]), key=lambda gap: gap[0] - gap[1])[
        : _ID_RANGES - 1
    ]
    bounds = [min_ids[0], *sorted(bound for gap in gaps for bound in gap), max_ids[-1]]
    return reduce(or_, map(col("sale_id").between, bounds[::2], bounds[1::2]))
