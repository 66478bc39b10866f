"""Persist each layout as a directory of Parquet tables, registered in its own catalog database."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from salesmart.model import FACTS, LAYOUTS, Layout, Table
from salesmart.operators.frames import empty_frame
from salesmart.operators.sizing import estimate_task_count
from salesmart.session import run_concurrently, shuffle_partitions
from salesmart.sources import files, staging
from salesmart.sources.parquet import COMPRESSION, read_table, table_path
from salesmart.warehouse import LazyTables, Warehouse

_STATE_FILE = "_STATE"
_DATABASE_FILE = "_DATABASE"
# On-disk bytes of sales that one task can sort without spilling.
_SORTED_BYTES_PER_TASK = 24 * 2**20

WriteStrategy = Callable[[Table, DataFrame], DataFrame]


class IncompleteWarehouseError(RuntimeError):
    """Raised when a directory does not contain a completed load of a layout."""


def database_name(prefix: str, location: str) -> str:
    """Return a deterministic database name that is unique to ``location``."""
    return f"{prefix}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def create_database(spark: SparkSession, location: str, database: str) -> str:
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        {"database": database, "location": location},
    )
    return database


def arrange(table: Table, rows: DataFrame, n_files: int | None = None) -> DataFrame:
    """Sort each file by the table's ``sort_by`` columns, which lets scans skip row groups.

    The fact table is also range-partitioned on those columns, into ``n_files`` partitions if given,
    so that a date range spans few files regardless of input order. The input partition ID breaks
    ties between duplicates of a sale.
    """
    rows = table.conform(rows)
    if table is FACTS:
        n_tasks = estimate_task_count(rows, _SORTED_BYTES_PER_TASK)
        # Up to the session's shuffle partition count, let adaptive execution choose the number.
        n_files = n_files or (
            n_tasks if n_tasks > shuffle_partitions(rows.sparkSession) else None
        )
        repartition_args = [*([n_files] if n_files else []), *table.sort_by, "_task"]
        rows = rows.withColumn("_task", spark_partition_id()).repartitionByRange(
            *repartition_args
        )
    return sort_each_file(table, rows)


def sort_each_file(table: Table, rows: DataFrame) -> DataFrame:
    """Sort like ``arrange`` without the shuffle, so a date range is contiguous within each file.

    Each task sorts its input partition, which suits inputs with few rows per split, such as CSV.
    """
    rows = table.conform(rows)
    return rows.sortWithinPartitions(*table.sort_by) if table.sort_by else rows


def arrange_derived(table: Table, rows: DataFrame) -> DataFrame:
    """Apply ``arrange`` to rows from a persisted layout, but preserve the fact table's order."""
    return table.conform(rows) if table is FACTS else arrange(table, rows)


def save_warehouse(
    warehouse: Warehouse,
    location: str,
    database: str | None = None,
    arrangement: WriteStrategy = arrange,
) -> Warehouse:
    """Overwrite all tables of a layout under ``location`` and return the persisted warehouse.

    The directory is marked complete only after the last table is written, so an interrupted load
    cannot be opened as a mix of old and new tables. Rerun the load to recover.
    ``database`` defaults to a name derived from the layout and the location.
    """
    spark, layout = warehouse.spark, warehouse.layout
    location = files.qualify_path(spark, location)
    _check_safe_to_overwrite(spark, layout, location)
    database = create_database(
        spark, location, database or database_name(layout.name, location)
    )

    def prepare_input(table: Table) -> DataFrame:
        return arrangement(table, warehouse[table.name])

    # Resolve every input first so that a missing table or column leaves the previous load intact.
    inputs = dict(zip(layout, run_concurrently(spark, prepare_input, layout)))

    def write(table: Table) -> None:
        writer = inputs[table].write.format("parquet").mode("overwrite")
        writer.options(path=table_path(location, table), compression=COMPRESSION)
        writer.saveAsTable(f"{database}.{table.name}")

    files.write_note(spark, f"{location}/{_STATE_FILE}", f"{layout.name} loading")
    files.write_note(spark, f"{location}/{_DATABASE_FILE}", database)
    staging.commit_pending_replacements(spark, location)
    run_concurrently(spark, write, layout)
    files.write_note(spark, f"{location}/{_STATE_FILE}", f"{layout.name} complete")
    return open_database(spark, layout, database)


def create_schema(
    spark: SparkSession, layout: Layout, location: str, database: str | None = None
) -> Warehouse:
    """Drop the tables of a layout and recreate them empty, with their declared schemas."""
    empty_tables = LazyTables(layout, lambda table: empty_frame(spark, table.schema))
    return save_warehouse(Warehouse(spark, layout, empty_tables), location, database)


def open_warehouse(
    spark: SparkSession, location: str, expected_layout: Layout | None = None
) -> Warehouse:
    """Open the layout persisted at ``location`` without requiring a metastore."""
    layout_name, _, state = (_read_state(spark, location) or "").partition(" ")
    if state != "complete":
        raise IncompleteWarehouseError(f"{location} holds no finished load")
    if staging.list_pending_replacements(spark, location):
        raise IncompleteWarehouseError(
            f"an update of {location} has stopped or is under way"
        )
    layout = LAYOUTS[layout_name]
    if expected_layout not in (None, layout):
        raise ValueError(
            f"{location} holds a {layout.name}, not a {expected_layout.name}"
        )
    tables = LazyTables(layout, lambda table: read_table(spark, location, table))
    return Warehouse(spark, layout, tables)


def open_for_update(spark: SparkSession, location: str, layout: Layout) -> Warehouse:
    """Commit any interrupted update, then open the persisted layout. Assumes a single writer."""
    staging.commit_pending_replacements(spark, location)
    return open_warehouse(spark, location, layout)


def replace_table(rows: DataFrame, location: str, table: Table) -> None:
    """Overwrite a table with ``rows``, which may be read from that same table; see ``staging``."""
    staging.replace_rows(rows, location, f"{table.name}.parquet")
    refresh_catalog(rows.sparkSession, location, table)


def refresh_catalog(spark: SparkSession, location: str, table: Table) -> None:
    """Refresh a table after its files change, if it is registered in the session's catalog."""
    database = files.read_text(spark, f"{location}/{_DATABASE_FILE}")
    if database and spark.catalog.tableExists(f"{database}.{table.name}"):
        spark.catalog.refreshTable(f"{database}.{table.name}")


def open_database(spark: SparkSession, layout: Layout, database: str) -> Warehouse:
    """Open a layout whose tables are registered under ``database`` in the session's catalog."""
    tables = LazyTables(layout, lambda table: spark.table(f"{database}.{table.name}"))
    return Warehouse(spark, layout, tables)


def data_dictionary(spark: SparkSession, warehouses: Iterable[Warehouse]) -> DataFrame:
    """Return one row per column with its stored name, position and type, and its constraints."""
    entries = [
        (
            warehouse.layout.name,
            table.name,
            ordinal,
            column,
            data_type,
            column in table.required,
            column == table.key,
        )
        for warehouse in warehouses
        for table in warehouse.layout
        for ordinal, (column, data_type) in enumerate(warehouse[table.name].dtypes)
    ]
    return spark.createDataFrame(
        entries,
        "layout string, table_name string, ordinal int, column_name string, data_type string, "
        "not_null boolean, primary_key boolean",
    )


def _read_state(spark: SparkSession, location: str) -> str | None:
    return files.read_text(spark, f"{location}/{_STATE_FILE}")


def _check_safe_to_overwrite(
    spark: SparkSession, layout: Layout, location: str
) -> None:
    """Ensure a load overwrites only a previous load of the same layout, never its source tables."""
    state = _read_state(spark, location)
    if state is None:
        has_conflict = any(
            files.exists(spark, table_path(location, table)) for table in layout
        )
    else:
        has_conflict = state.partition(" ")[0] in LAYOUTS.keys() - {layout.name}
    if has_conflict:
        raise FileExistsError(f"{location} holds tables that are not a {layout.name}")
