"""SCD Type 2 customer history and point-in-time attribution of sales to regions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from salesmart.functions.money import revenue
from salesmart.maintenance.customers import is_delete, winning_updates
from salesmart.model import CUSTOMERS, DATE, ID, INT, TIMESTAMP, TIME, Table
from salesmart.operators import ordered
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Warehouse

CUSTOMER_HISTORY = Table(
    "customer_history",
    {"customer_id": ID, "version_no": INT}
    | CUSTOMERS.types
    | {"valid_from": TIMESTAMP, "valid_to": TIMESTAMP},
)


def build_customer_history(
    customers: DataFrame, updates: DataFrame, updates_per_task: int = 50_000
) -> DataFrame:
    """Return one row per customer version, valid from ``valid_from`` until ``valid_to``.

    The source row has a null ``valid_from`` and the current version a null ``valid_to``. A delete
    closes a version without opening a new one, and no-op updates are ignored.

    To handle skew, the events of a customer with more than ``updates_per_task`` updates are split
    into slices processed by separate tasks. All other customers use a regular window.
    """
    skewed_keys = materialize(
        updates.groupBy("customer_id").count().where(col("count") > updates_per_task)
    )

    def build_events(join_type: str) -> DataFrame:
        return _build_change_events(
            *(
                df.join(skewed_keys, "customer_id", join_type)
                for df in (customers, updates)
            )
        )

    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    history = _versions(
        build_events("left_anti"), customer_window, _with_null_carry_columns
    )
    if skewed_keys.isEmpty():
        return history
    slices = ordered.assign_slices(
        build_events("left_semi"), ["customer_id"], ["valid_from"]
    )
    return history.union(
        _versions(slices, ordered.within_slice_window("valid_from"), ordered.carry)
    )


def _build_change_events(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each customer's ``state`` as of each ``valid_from``; a delete has a null state."""
    attributes = struct(*CUSTOMERS.columns[1:])
    initial_events = customers.select(
        "customer_id", lit(None).cast(TIMESTAMP), attributes
    )
    update_events = winning_updates(updates, "changed_at").select(
        "customer_id", "changed_at", when(~is_delete(), attributes)
    )
    return initial_events.union(update_events).toDF(
        "customer_id", "valid_from", "state"
    )


def _versions(
    events: DataFrame, window: WindowSpec, carry_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Convert events to versions; ``carry_fn`` adds values from outside the window's partition."""
    across_slices = ordered.across_slices_window()
    last_state = max_by("state", struct("valid_from"))
    is_first = row_number().over(window) == 1
    previous_state = when(is_first, col("inherited")).otherwise(
        lag("state").over(window)
    )
    changes = (
        carry_fn(events, inherited=lag(last_state).over(across_slices))
        .withColumn("previous", previous_state)
        .where(~col("state").eqNullSafe(col("previous")))
    )

    version_no = zeroifnull("earlier_versions") + count("state").over(window)
    valid_to = coalesce(lead("valid_from").over(window), "next_slice_from")
    return (
        carry_fn(
            changes,
            earlier_versions=ordered.sum_of_earlier_slices(
                isnotnull("state").cast("int")
            ),
            next_slice_from=lead(F.min("valid_from")).over(across_slices),
        )
        .withColumns({"version_no": version_no.cast("int"), "valid_to": valid_to})
        .where(isnotnull("state"))
        .select("customer_id", "version_no", "state.*", "valid_from", "valid_to")
    )


def _with_null_carry_columns(events: DataFrame, **carried: Column) -> DataFrame:
    return events.withColumns(dict.fromkeys(carried, lit(None)))


def sales_by_region_as_sold(snowflake: Warehouse, updates: DataFrame) -> DataFrame:
    """Return revenue per region and year, using the customer's city as of the end of the sale date.

    Deletes are ignored because closing an account does not change a customer's location. Sales and
    location updates are each reduced to one row per customer and day before the union, so window
    partition size is bounded by the calendar length, even for skewed customers.
    """
    # The struct distinguishes an update to a null city from a row that is not a location update.
    location = struct("city_id").alias("home")
    initial_locations = snowflake["dim_customer"].select(
        "customer_id", lit(None).cast(DATE).alias("date"), location
    )
    dated_updates = updates.where(~is_delete()).select(
        "customer_id",
        col("changed_at").cast(DATE).alias("date"),
        "changed_at",
        "update_id",
        location,
    )
    location_updates = winning_updates(dated_updates, "date").select(
        "customer_id", "date", "home"
    )
    daily_sales = (
        snowflake.attach(snowflake.facts, TIME, "date", "year")
        .groupBy("customer_id", "date", "year")
        .agg(revenue().alias("amount"), count("*").alias("rows"))
    )

    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy("date", isnull("home"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_sales.unionByName(
            initial_locations.unionByName(location_updates), allowMissingColumns=True
        )
        .withColumn(
            "city_id", last("home", ignorenulls=True).over(as_of_window)["city_id"]
        )
        .where(isnotnull("rows"))
        .groupBy("city_id", "year")
        .agg(F.sum("amount").alias("amount"), F.sum("rows").alias("rows"))
        .join(snowflake["dim_city"], "city_id")
        .join(snowflake["dim_region"], "region_id")
        .groupBy("region_name", "year")
        .agg(
            F.sum("amount").alias("total_sales"),
            F.sum("rows").alias("transaction_count"),
        )
    )
