"""Erase customer PII, keeping the rows so that their sales are still included in reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, when

from salesmart.model import Table
from salesmart.operators.joins import has_parent, left_join_parent
from salesmart.sources.catalog import arrange, replace_table
from salesmart.sources.parquet import read_table
from salesmart.sources.scratch import temporary_table
from salesmart.sources.staging import commit_pending_replacements

# The name is a required column, so it gets a placeholder.
ERASED_PII_VALUES = {"customer_name": "erased", "email": None, "phone": None}


def erase_pii(customer_ids: DataFrame, tables: Iterable[tuple[str, Table]]) -> None:
    """Erase the name, email and phone in every row of these customers, including past versions.

    ``tables`` are (folder, table) pairs. Each table that still contains their PII is replaced, which
    removes all its old files, and no intermediate copy of the PII is written. Unknown and duplicate
    ids are ignored, and an interrupted erasure can be completed by running it again.
    """
    spark = customer_ids.sparkSession
    should_erase = has_parent("customer_id")
    is_erased = least(
        *(col(name).eqNullSafe(value) for name, value in ERASED_PII_VALUES.items())
    )
    redacted_columns = {
        name: when(should_erase, value).otherwise(col(name))
        for name, value in ERASED_PII_VALUES.items()
    }
    with temporary_table(customer_ids.select("customer_id").distinct()) as ids:
        for folder, table in tables:
            commit_pending_replacements(spark, folder)
            df = left_join_parent(read_table(spark, folder, table), ids, "customer_id")
            if not df.where(should_erase & ~is_erased).isEmpty():
                replace_table(
                    arrange(table, df.withColumns(redacted_columns)), folder, table
                )
