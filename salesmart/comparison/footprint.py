"""Measure the storage overhead of denormalization."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from salesmart.model import GROWING_DIMENSIONS, SNOWFLAKE, Table
from salesmart.operators.frames import row_counts, union_all
from salesmart.sources import files
from salesmart.warehouse import Warehouse, union_across_layouts

_HIERARCHY_NAME_COLUMNS = {
    ancestor.name_column
    for dimension in GROWING_DIMENSIONS
    for ancestor in SNOWFLAKE.hierarchy(dimension)[1:]
}


def stored_sizes(stored: Warehouse) -> DataFrame:
    """Return the ``row_count`` and on-disk ``stored_bytes`` of each table in a stored layout.

    Parquet dictionary-encodes repeated names per row group, so files are far smaller than raw text.
    """
    return union_all(
        row_counts({name: df}).withColumn(
            "stored_bytes", lit(_get_input_file_bytes(df)).cast("long")
        )
        for name, df in stored.tables.items()
    )


def text_footprint(star: Warehouse, snowflake: Warehouse) -> DataFrame:
    """Return each layout's non-null count and UTF-8 byte size per hierarchy name column."""
    totals = [
        F.sum(when(col("layout") == layout, col(metric))).alias(f"{layout}_{metric}")
        for layout in ("snowflake", "star")
        for metric in ("values", "bytes")
    ]
    return (
        union_across_layouts([star, snowflake], _measure_hierarchy_text)
        .groupBy("column_name")
        .agg(*totals)
    )


def _get_input_file_bytes(df: DataFrame) -> int:
    """Return the actual total size of the input files of ``df``, rather than Spark's estimate."""
    paths = [unquote(uri).rsplit("/", 1) for uri in df.inputFiles()]
    file_sizes = {
        folder: files.list_data_files(df.sparkSession, folder) for folder in dict(paths)
    }
    return sum(file_sizes[folder][name] for folder, name in paths)


def _measure_hierarchy_text(warehouse: Warehouse) -> DataFrame:
    def measure_table(table: Table) -> DataFrame:
        sizes = [
            struct(
                lit(column).alias("column_name"),
                count(column).alias("values"),
                zeroifnull(F.sum(octet_length(column))).alias("bytes"),
            )
            for column in table.columns
            if column in _HIERARCHY_NAME_COLUMNS
        ]
        return (
            warehouse[table.name]
            .agg(array(*sizes).alias("sizes"))
            .select(inline("sizes"))
        )

    return union_all(
        measure_table(t)
        for t in warehouse.layout
        if _HIERARCHY_NAME_COLUMNS & set(t.columns)
    )
