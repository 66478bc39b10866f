"""Lossless CSV import and export with strict parsing and no schema inference.

Files are UTF-8 and comma-separated, with a header and ISO dates, quoted as in RFC 4180. An empty
field is null and ``""`` is the empty string. ``<table>.csv`` may be one file or a folder of files.
Files from other tools may use CRLF line endings; a CRLF inside a field is then read as LF.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from csv import reader
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from salesmart.model import SOURCES, TEXT, Table
from salesmart.operators.frames import union_all
from salesmart.session import run_concurrently
from salesmart.sources.files import escape_glob
from salesmart.warehouse import LazyTables, Tables

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # If this is unset, NUL acts as an escape character and is dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
_ROWS_PER_FILE = 2_000_000

_SPARK_PART_FILE = re.compile(r"part-\d+-(?P<write_id>[0-9a-f-]{36})[^/]*$")


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite the folder ``<folder>/<name>.csv`` with ``df`` and return its path."""
    path = f"{folder}/{name}.csv"
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, header=True)
    return path


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the CSV files for ``table``, resolving each file's columns by its header.

    A header missing a declared column raises immediately. A value that does not match its type
    fails the job that reads its file, even if the job later drops that row or column. Columns
    that are not in the table's schema are ignored.
    """
    by_header = _group_files_by_header(spark, path, table)
    if not by_header:
        raise ValueError(f"{path} holds no CSV file")
    if len(by_header) == 1:
        by_header = dict.fromkeys(by_header, [path])
    return union_all(
        _scan_csv(spark, paths, header, table) for header, paths in by_header.items()
    )


def write_csv_sources(spark: SparkSession, sources: Tables, folder: str) -> Tables:
    """Write the ten source tables as ``<folder>/<table>.csv`` and read them back."""

    def write_table(table: Table) -> None:
        write_csv(table.conform(sources[table.name]), folder, table.name)

    run_concurrently(spark, write_table, SOURCES)
    return read_csv_sources(spark, folder)


def read_csv_sources(spark: SparkSession, folder: str) -> Tables:
    """Lazily read the ten source tables from a CSV folder."""
    return LazyTables(
        SOURCES, lambda table: read_csv(spark, f"{folder}/{table.name}.csv", table)
    )


def _group_files_by_header(
    spark: SparkSession, path: str, table: Table
) -> dict[tuple[str, ...], list[str]]:
    """Group the input files by header, inspecting only one part file per Spark write."""
    by_write = defaultdict(list)
    for uri in spark.read.text(path).inputFiles():
        by_write[_SPARK_PART_FILE.sub(r"\g<write_id>", uri)].append(uri)
    header_lines = _read_header_lines(
        spark, [uris[0] for uris in by_write.values()], table
    )
    by_header = defaultdict(list)
    for uris in by_write.values():
        header = next(reader([header_lines.get(_file_path(uris[0]), "")]))
        by_header[tuple(header)].extend(map(_glob_escaped_path, uris))
    return by_header


def _read_header_lines(
    spark: SparkSession, uris: list[str], table: Table
) -> dict[str, str]:
    """Map each file path to its first line containing the key column name, in a single scan.

    If that is not the first line of the file, the CSV reader's own header validation fails.
    """
    lines_df = spark.read.text(list(map(_glob_escaped_path, uris)))
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    headers_df = (
        lines_df.where(col("value").contains(table.key))
        .select("_metadata.file_path", "value", position.alias("place"))
        .groupBy("file_path")
        .agg(min_by("value", "place"))
    )
    return {_file_path(uri): line for uri, line in headers_df.collect()}


def _file_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _glob_escaped_path(uri: str) -> str:
    return escape_glob(unquote(uri))


def _scan_csv(
    spark: SparkSession, paths: list[str], header: Sequence[str], table: Table
) -> DataFrame:
    invalid_columns = [column for column in table.columns if header.count(column) != 1]
    if invalid_columns:
        raise ValueError(
            f"the header of {paths[0]} must name {', '.join(invalid_columns)} exactly once"
        )

    decimal_types = {
        name: dtype
        for name, dtype in table.types.items()
        if isinstance(dtype, DecimalType)
    }
    file_types = table.types | dict.fromkeys(decimal_types, TEXT)
    file_schema = StructType(
        [StructField(name, file_types.get(name, TEXT)) for name in header]
    )
    df = _strict_reader(spark).csv(
        paths, file_schema, multiLine=TEXT in table.types.values()
    )
    parsed_decimals = {
        name: _parse_decimal_strict(name, dtype)
        for name, dtype in decimal_types.items()
    }
    return _force_full_parse(df.withColumns(parsed_decimals).select(*table.columns))


def _force_full_parse(df: DataFrame) -> DataFrame:
    """Prevent column pruning and predicate pushdown so that every value is parsed.

    The predicate is always true but references every column. The partition id makes it
    nondeterministic, so no other filter can be pushed below it.
    """
    return df.where(pmod(F.hash(*df.columns, spark_partition_id()), 2) >= 0)


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        enableDateTimeParsingFallback=False,
        # Spark reads any string equal to nullValue as null, which by default includes "".
        nullValue=uuid.uuid4().hex,
    )


def _parse_decimal_strict(name: str, dtype: DecimalType) -> Column:
    """Parse a decimal strictly: Spark's reader would parse 1.005 as 1.01 and "1,5" as 15."""
    raw_value = col(name)
    integer_digits = dtype.precision - dtype.scale
    is_valid = raw_value.rlike(
        rf"^[+-]?(?=\.?\d)0*\d{{0,{integer_digits}}}(\.\d{{0,{dtype.scale}}}0*)?\z"
    )
    error_message = concat(
        lit(f"{name} does not fit {dtype.simpleString()}: "), raw_value
    )
    return when(~is_valid, raise_error(error_message)).otherwise(raw_value.cast(dtype))
