"""Read and write folders with one ``<table>.parquet`` per table, using the declared schemas."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import SOURCES, Table
from salesmart.operators.frames import empty_frame
from salesmart.session import run_concurrently
from salesmart.sources import files
from salesmart.warehouse import LazyTables, Tables, Warehouse, build_snowflake, flatten

COMPRESSION = "zstd"


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_table_or_empty(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, table_path(folder, table)):
        return read_table(spark, folder, table)
    return empty_frame(spark, table.schema)


def read_sources(spark: SparkSession, folder: str) -> Tables:
    """Lazily read the ten source tables from a folder."""
    return LazyTables(SOURCES, lambda table: read_table(spark, folder, table))


def snowflake_views(spark: SparkSession, folder: str) -> Warehouse:
    """Build the snowflake schema as unmaterialized views over a source folder."""
    return build_snowflake(spark, read_sources(spark, folder))


def star_views(spark: SparkSession, folder: str) -> Warehouse:
    """Build the star schema as unmaterialized views over a source folder."""
    return flatten(snowflake_views(spark, folder))


def layout_views(spark: SparkSession, folder: str) -> tuple[Warehouse, Warehouse]:
    """Build the star and snowflake schemas as views over a source folder."""
    snowflake = snowflake_views(spark, folder)
    return flatten(snowflake), snowflake


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>.parquet`` with ``df`` and read it back."""
    path = f"{folder}/{name}.parquet"
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sources(spark: SparkSession, sources: Tables, folder: str) -> Tables:
    """Write the given source tables to a folder in overwrite mode and read the folder back."""

    def write_table(name: str) -> None:
        store(SOURCES.table(name).conform(sources[name]), folder, name)

    run_concurrently(spark, write_table, sources)
    return read_sources(spark, folder)


def append_rows(df: DataFrame, folder: str, table: Table) -> None:
    """Append rows to a table without modifying its existing files.

    By default, Hadoop stages all writes to a path in the same directory, so task files left by a
    killed application would be committed with the next write. A unique attempt id prevents this.
    """
    writer = table.conform(df).write.mode("append")
    writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
    writer.parquet(table_path(folder, table))
