"""Load the snowflake schema with its constraints enforced, quarantining rows that violate them.

A row gets the first of these outcomes that applies:

- ``repeated``: an exact duplicate of another row; one copy continues to the remaining checks.
- ``null_value``: a required column is null.
- ``duplicate_key``: a different row has the same key. All rows with that key are rejected.
- ``duplicate_name``: a row with a lower key has the same value in a unique column.
- ``orphan``: a foreign key matches no loaded parent, so rejections cascade to the fact table.
- ``loaded``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from salesmart.model import SNOWFLAKE, Table
from salesmart.operators.frames import with_labels, union_all
from salesmart.operators.joins import has_parent, left_join_parent
from salesmart.operators.spread import replicate_rows, with_group_minimum
from salesmart.session import run_concurrently
from salesmart.sources.catalog import save_warehouse
from salesmart.sources.parquet import store
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Tables, Warehouse, build_snowflake

LOADED = "loaded"


def load_snowflake_validated(
    spark: SparkSession, sources: Tables, target: str, database: str | None = None
) -> DataFrame:
    """Store the valid rows as a snowflake in ``target``, and beside it ``quarantine.parquet``.

    The quarantine has ``table_name``, ``outcome`` and the rejected ``record`` as JSON. Returns the
    ``row_count`` per source table and outcome, counted in what was stored.
    """
    validated_tables = _validate_in_dependency_order(build_snowflake(spark, sources))
    accepted_rows = {table.name: _loaded(df) for table, df in validated_tables.items()}
    warehouse = save_warehouse(
        Warehouse(spark, SNOWFLAKE, accepted_rows), target, database
    )
    rejected_rows = store(_get_rejected_rows(validated_tables), target, "quarantine")

    outcomes = [rejected_rows.select("table_name", "outcome")] + [
        with_labels(
            warehouse[table.name].select(), table_name=table.source.name, outcome=LOADED
        )
        for table in SNOWFLAKE
    ]
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def _validate_in_dependency_order(snowflake: Warehouse) -> dict[Table, DataFrame]:
    validated_tables: dict[Table, DataFrame] = {}

    def validate_table(table: Table) -> DataFrame:
        return materialize(_judge(table, snowflake[table.name], validated_tables))

    for level in SNOWFLAKE.levels():
        validated_tables.update(
            zip(level, run_concurrently(snowflake.spark, validate_table, level))
        )
    return validated_tables


def _judge(
    table: Table, source: DataFrame, validated_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Deduplicate and validate a table, adding each row's ``outcome`` and number of ``copies``."""
    df = source.groupBy(*table.columns).agg(count("*").alias("copies"))
    outcome = when(
        greatest(*(isnull(column) for column in table.required)), "null_value"
    )

    conflicting_keys = _find_conflicting_keys(table, source)
    if not conflicting_keys.isEmpty():
        df = df.join(conflicting_keys, table.key, "left")
        outcome = outcome.when(col("contested"), "duplicate_key")

    for column in table.unique:
        df = with_group_minimum(df, column, table.key, f"first_with_{column}")
        outcome = outcome.when(
            col(table.key) > col(f"first_with_{column}"), "duplicate_name"
        )

    for key, parent in SNOWFLAKE.foreign_keys(table).items():
        df = left_join_parent(df, _loaded(validated_tables[parent]).select(key), key)
        outcome = outcome.when(~has_parent(key), "orphan")

    return df.select(
        *table.columns, outcome.otherwise(LOADED).alias("outcome"), "copies"
    )


def _find_conflicting_keys(table: Table, df: DataFrame) -> DataFrame:
    """Find keys shared by non-identical rows. Conflicts are rare, so only hashes are shuffled."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*table.columns, *(isnull(column) for column in table.columns))
    per_key = df.groupBy(table.key).agg(
        (F.min(row_hash) != F.max(row_hash)).alias("contested")
    )
    return per_key.where("contested")


def _loaded(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("outcome") == LOADED)


def _get_rejected_rows(validated_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per rejected source row, including exact duplicates."""
    outcome = col("outcome")
    copies = col("copies")
    records = union_all(
        df.where((outcome != LOADED) | (copies > 1)).select(
            lit(table.source.name).alias("table_name"),
            outcome,
            to_json(struct(*table.columns), {"ignoreNullFields": "false"}).alias(
                "record"
            ),
            copies,
        )
        for table, df in validated_tables.items()
    )
    return (
        replicate_rows(records, copies, "copy")
        .withColumn("outcome", when(col("copy") > 1, "repeated").otherwise(outcome))
        .where(outcome != LOADED)
        .select("table_name", "outcome", "record")
    )
