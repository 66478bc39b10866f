"""Shared helpers for corpus operators: identifying documents and adding result columns.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator says
otherwise:

- It returns every row, with its other columns unchanged. An input column with the same name as a
  result column is replaced, and no other name is reserved.
- Null text is treated as empty, and an empty table gives an empty result.
- A null ``doc_id`` sorts last. Rows with the same id but different text are different documents,
  and identical rows get identical results.
- Texts are not chunked, so a task needs memory proportional to its longest text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

DOCUMENT_KEY = ["doc_id", "digest"]
DOCUMENT_KEY_SCHEMA = "doc_id long, digest long"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def valid_text_bytes() -> Column:
    """Like ``text_bytes``, but replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which are never null and tolerate duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc_id.alias("doc_id"), xxhash64(text_or_empty()).alias("digest")]


def original_doc_id(key_id: Column) -> Column:
    """Recover the original, nullable ``doc_id`` from the id in a ``DOCUMENT_KEY``."""
    return nullif(key_id, lit(_MAX_DOC_ID))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = temp_column_name()
    with_struct = docs.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` on ``DOCUMENT_KEY`` and add the fields of ``build_fields(result)``.

    ``results`` must have at most one row per key. ``result`` is that row as a struct, or null for
    an unmatched document.
    """
    key = temp_column_name()
    result = temp_column_name()
    keyed = docs.withColumn(key, struct(*document_key()))
    join_condition = [col(key)[field] == col(result)[field] for field in DOCUMENT_KEY]
    joined = keyed.join(
        results.select(struct("*").alias(result)), join_condition, "left"
    )
    return with_struct_fields(joined, build_fields(col(result))).drop(key, result)


def select_distinct_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``DOCUMENT_KEY`` in ``keys``."""
    matched, key_columns = _filter_by_key(docs, keys, "left_semi")
    return matched.dropDuplicates(key_columns).drop(*key_columns)


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is not in ``keys``."""
    unmatched, key_columns = _filter_by_key(docs, keys, "left_anti")
    return unmatched.drop(*key_columns)


def _filter_by_key(
    docs: DataFrame, keys: DataFrame, how: str
) -> tuple[DataFrame, list[str]]:
    key_columns = [temp_column_name() for _ in DOCUMENT_KEY]
    keyed = docs.withColumns(dict(zip(key_columns, document_key())))
    return (
        keyed.join(keys.select(*DOCUMENT_KEY).toDF(*key_columns), key_columns, how),
        key_columns,
    )


def filter_evaluating_once(docs: DataFrame, condition: Column) -> DataFrame:
    """Filter by an expensive condition, evaluating it once per row."""
    name = temp_column_name()
    return docs.withColumn(name, condition).where(col(name)).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate an expression inside an array function for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the 1-based start positions of an array's sliding windows of ``width`` items."""
    last_start = size(items) - width + 1
    return when(last_start >= 1, sequence(lit(1), last_start)).otherwise(array())


def read_model_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer model file from any file system that Spark supports."""
    return bytes(
        spark.read.format("binaryFile").load(path).select("content").first()[0]
    )


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
