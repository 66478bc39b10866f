"""Apply customer and geography change data capture (CDC) feeds to the stored layouts.

For each member, the change with the latest ``changed_at`` is applied, with ties broken by the
highest ``update_id`` (arrival order). A ``delete`` does not cascade, and any other change contains
the full new row. The snowflake tracks the timestamp and id of each member's latest change, so feeds
can arrive out of order, be batched arbitrarily and be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from salesmart.maintenance.customers import is_delete
from salesmart.model import (
    CUSTOMER,
    ID,
    TIMESTAMP,
    SALESPERSON,
    SNOWFLAKE,
    STAR,
    Layout,
    Table,
)
from salesmart.operators.frames import (
    get_changed_rows,
    with_labels,
    get_latest_records,
    union_all,
)
from salesmart.session import run_concurrently
from salesmart.sources.catalog import arrange, open_for_update, replace_table
from salesmart.sources.layered import LayeredTable
from salesmart.sources.parquet import read_table
from salesmart.sources.scratch import materialize, temporary_table
from salesmart.warehouse import flatten

GEOGRAPHY_TABLES = SNOWFLAKE.hierarchy(CUSTOMER)[1:]

_UPDATE_ORDER = ["changed_at", "update_id"]


def merge_customer_changes(updates: DataFrame, snowflake_dir: str) -> DataFrame:
    """Merge customer updates into a stored snowflake and return the ``get_changed_rows`` diff."""
    open_for_update(updates.sparkSession, snowflake_dir, SNOWFLAKE)
    return _merge_updates(updates, snowflake_dir, SNOWFLAKE.table(CUSTOMER.table))


def merge_geography_changes(
    updates: DataFrame, snowflake_dir: str
) -> dict[Table, DataFrame]:
    """Merge geography updates into a stored snowflake and return the changed rows per table.

    An update is ignored unless its ``geo_level`` exactly matches a hierarchy level and that level's
    key is not null.
    """
    spark = updates.sparkSession
    open_for_update(spark, snowflake_dir, SNOWFLAKE)

    def merge_level(level: Table) -> DataFrame:
        matches_level = (col("geo_level") == level.key.removesuffix("_id")) & isnotnull(
            level.key
        )
        level_updates = updates.where(matches_level).withColumnRenamed(
            "place_name", level.name_column
        )
        return _merge_updates(level_updates, snowflake_dir, level)

    return dict(
        zip(GEOGRAPHY_TABLES, run_concurrently(spark, merge_level, GEOGRAPHY_TABLES))
    )


def refresh_geography(
    updates: DataFrame, snowflake_dir: str, star_dir: str
) -> DataFrame:
    """Apply geography inserts, updates and deletes to both layouts and count the changed rows.

    Only the snowflake's geography tables and the star's customer and salesperson dimensions can be
    rewritten. Returns ``rewritten_rows`` per layout, table, change type and geography names (the
    new names, or the old ones for deleted rows). For example, renaming a city changes one row in
    the snowflake, but one row per customer of that city in the star.
    """
    spark = updates.sparkSession
    current_star = open_for_update(spark, star_dir, STAR)
    changes_by_table = merge_geography_changes(updates, snowflake_dir)
    rebuilt_star = flatten(open_for_update(spark, snowflake_dir, SNOWFLAKE))

    def refresh_dimension(table: Table) -> DataFrame:
        new_df = table.conform(rebuilt_star[table.name])
        changes = materialize(
            get_changed_rows(current_star[table.name], new_df, table.key)
        )
        if not changes.isEmpty():
            replace_table(arrange(table, new_df), star_dir, table)
        return _count_changes_by_geography(STAR, table, changes)

    star_tables = [STAR.table(dimension.table) for dimension in (CUSTOMER, SALESPERSON)]
    snowflake_counts = [
        _count_changes_by_geography(SNOWFLAKE, table, changes)
        for table, changes in changes_by_table.items()
    ]
    return union_all(
        snowflake_counts + run_concurrently(spark, refresh_dimension, star_tables)
    )


def _merge_updates(updates: DataFrame, folder: str, table: Table) -> DataFrame:
    spark, key = updates.sparkSession, table.key
    cdc_state_table = Table(
        "winners", {key: ID, "changed_at": TIMESTAMP, "update_id": ID}
    )
    cdc_state = LayeredTable(
        spark,
        f"{folder}/_changes/{table.name}",
        cdc_state_table,
        lambda df: get_latest_records(df, [key], _UPDATE_ORDER),
    )
    deduplicated = get_latest_records(
        updates.select(*table.columns, "op", *_UPDATE_ORDER), [key], _UPDATE_ORDER
    )
    with temporary_table(deduplicated) as candidates:
        # Record the CDC state first. An update is applied whenever it is the latest for its key, so
        # a failure between the two writes is safe to retry.
        cdc_state.add(candidates)
        latest_updates = candidates.join(
            cdc_state.read(), [key, *_UPDATE_ORDER], "left_semi"
        )
        current_df = read_table(spark, folder, table)
        new_df = table.conform(latest_updates.where(~is_delete()))
        changes = materialize(
            get_changed_rows(
                current_df.join(latest_updates, key, "left_semi"), new_df, key
            )
        )
    if not changes.isEmpty():
        upserts = changes.where(isnotnull("new")).select("new.*")
        merged_df = current_df.join(changes, key, "left_anti").unionByName(upserts)
        replace_table(arrange(table, merged_df), folder, table)
    return changes


def _count_changes_by_geography(
    layout: Layout, table: Table, changes: DataFrame
) -> DataFrame:
    row = coalesce("new", "old")
    name_columns = [
        (row[name] if name in table.columns else lit(None).cast("string")).alias(name)
        for name in (level.name_column for level in GEOGRAPHY_TABLES)
    ]
    counts = changes.groupBy("change_type", *name_columns).agg(
        count("*").alias("rewritten_rows")
    )
    return with_labels(counts, layout=layout.name, table_name=table.name)
