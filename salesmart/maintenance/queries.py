"""Run the maintenance jobs on scratch copies of a folder's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmart.functions.money import money_as_double
from salesmart.loading.cycle import load_layouts
from salesmart.maintenance import dimensions, facts, history
from salesmart.maintenance.changes import refresh_geography
from salesmart.maintenance.customers import (
    CustomerDimension,
    FlatCustomerDimension,
    is_delete,
    winning_updates,
)
from salesmart.maintenance.erasure import erase_pii
from salesmart.model import (
    CUSTOMER,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    GEOGRAPHY_UPDATES,
    LAYOUTS,
    SALESPERSON,
    SNOWFLAKE,
    SOURCES,
    Dimension,
)
from salesmart.operators.frames import empty_frame, with_labels, union_all
from salesmart.sources.clustered import SalesByYear
from salesmart.sources.parquet import (
    read_sources,
    read_table,
    snowflake_views,
    store,
    write_sources,
)
from salesmart.sources.scratch import create_scratch_folder


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension, merge all updates into it and return the result."""
    dimension = CustomerDimension(spark, create_scratch_folder(spark, "customers"))
    dimension.load(read_table(spark, data_dir, CUSTOMERS))
    dimension.merge(read_table(spark, data_dir, CUSTOMER_UPDATES))
    return dimension.read()


def refresh_star_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star's customer dimension, apply the updates and return the changed rows."""
    snowflake = snowflake_views(spark, data_dir)
    dimension = FlatCustomerDimension(
        snowflake, create_scratch_folder(spark, "customers")
    )
    dimension.load(snowflake["dim_customer"])
    return dimension.refresh(read_table(spark, data_dir, CUSTOMER_UPDATES))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each customer with its validity period (SCD Type 2)."""
    versions = history.build_customer_history(
        read_table(spark, data_dir, CUSTOMERS),
        read_table(spark, data_dir, CUSTOMER_UPDATES),
    )
    return store(
        versions, create_scratch_folder(spark, "history"), history.CUSTOMER_HISTORY.name
    )


def sales_by_region_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region and year, using each customer's location as of the sale date."""
    snowflake = snowflake_views(spark, data_dir)
    updates = read_table(spark, data_dir, CUSTOMER_UPDATES)
    return money_as_double(history.sales_by_region_as_sold(snowflake, updates))


def restate_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales partitioned by year, restate 2023 and return the yearly control totals."""
    sources = read_sources(spark, data_dir)
    sales_by_year = SalesByYear(spark, create_scratch_folder(spark, "by-year"))
    sales_by_year.store(sources["sales_facts"], sources["time_dimension"])
    facts.restate_year(sales_by_year, 2023)
    return facts.yearly_control_totals(sales_by_year)


def add_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and return inferred members for keys that appear in sales but not in the dimensions."""
    sources = read_sources(spark, data_dir)
    folder = create_scratch_folder(spark, "members")
    write_sources(
        spark, {t.name: sources[t.name] for t in dimensions.MEMBER_TABLES}, folder
    )
    sales = sources["sales_facts"]
    calendar = sources["time_dimension"]
    return money_as_double(dimensions.add_inferred_members(sales, calendar, folder))


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the calendar by a year and count the early-arriving sales for each new day."""
    sources = read_sources(spark, data_dir)
    folder = create_scratch_folder(spark, "calendar")
    write_sources(spark, {"time_dimension": sources["time_dimension"]}, folder)
    new_days = dimensions.extend_calendar(spark, folder, days=365)
    return dimensions.with_early_arriving_sales_count(new_days, sources["sales_facts"])


def refresh_star_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all geography updates to both layouts and count the changed rows in each."""
    folder = _write_scratch_dimensions(spark, data_dir, CUSTOMER, SALESPERSON)
    updates = read_table(spark, data_dir, GEOGRAPHY_UPDATES)
    return refresh_geography(updates, f"{folder}/snowflake", f"{folder}/star")


def erase_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the PII of deleted customers from both layouts and the history; return all rows."""
    folder = _write_scratch_dimensions(spark, data_dir, CUSTOMER)
    updates = read_table(spark, data_dir, CUSTOMER_UPDATES)
    versions = history.build_customer_history(
        read_table(spark, data_dir, CUSTOMERS), updates
    )
    store(versions, folder, history.CUSTOMER_HISTORY.name)
    tables = {
        name: (f"{folder}/{name}", LAYOUTS[name].table(CUSTOMER.table))
        for name in LAYOUTS
    }
    tables["history"] = folder, history.CUSTOMER_HISTORY

    erase_pii(winning_updates(updates).where(is_delete()), tables.values())

    def read_customers(name: str) -> DataFrame:
        version = "version_no" if name == "history" else lit(0).alias("version_no")
        attributes = ["customer_name", "email", "phone", "registration_date"]
        df = read_table(spark, *tables[name]).select(
            "customer_id", version, *attributes
        )
        return with_labels(df, stored_in=name)

    return union_all(map(read_customers, tables))


def _write_scratch_dimensions(
    spark: SparkSession, data_dir: str, *wanted: Dimension
) -> str:
    """Return a new scratch folder with both layouts, populating only the ``wanted`` dimensions."""
    sources = {table.name: empty_frame(spark, table.schema) for table in SOURCES}
    for level in (
        level for dimension in wanted for level in SNOWFLAKE.hierarchy(dimension)
    ):
        sources[level.source.name] = read_table(spark, data_dir, level.source)
    folder = create_scratch_folder(spark, "layouts")
    load_layouts(spark, sources, folder)
    return folder
