"""The warehouse's data model: source tables, the two layouts and the dimension hierarchies.

Readers, loaders, checks and reports are all driven by these declarations, so a column is named
and typed in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MILLISECONDS = DoubleType()
PRICE = DecimalType(12, 2)
FRACTION = DecimalType(4, 3)
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)

# All other columns in both layouts are required.
OPTIONAL_COLUMNS = frozenset({"email", "phone", "registration_date", "hire_date"})

# Expected value ranges for a sale (inclusive).
QUANTITY_RANGE = (1, 10)
PRICE_RANGE = (Decimal(10), Decimal(5000))
DISCOUNT_RANGE = (Decimal(0), Decimal("0.2"))


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key."""

    name: str
    types: Mapping[str, DataType]
    source: Table | None = None
    unique: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def name_column(self) -> str:
        """The display name column of a dimension or hierarchy-level table."""
        return self.columns[1]

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in OPTIONAL_COLUMNS]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype.simpleString()}) {name}"
                for name, dtype in self.types.items()
            )
        )


@dataclass(frozen=True, eq=False)
class Layout:
    """A named set of tables in dependency order (parents before children)."""

    name: str
    tables: tuple[Table, ...]

    def __iter__(self) -> Iterator[Table]:
        return iter(self.tables)

    def table(self, name: str) -> Table:
        return {table.name: table for table in self}[name]

    def foreign_keys(self, table: Table) -> dict[str, Table]:
        """Map each foreign key column of ``table`` to the parent table it references."""
        by_key = {parent.key: parent for parent in self}
        return {
            column: by_key[column] for column in table.columns[1:] if column in by_key
        }

    def levels(self) -> list[list[Table]]:
        """Group tables by dependency depth, so a table's parents are all in earlier groups."""
        depths: dict[Table, int] = {}
        for table in self:
            parents = self.foreign_keys(table).values()
            depths[table] = max((depths[parent] + 1 for parent in parents), default=0)
        return [
            [t for t in self if depths[t] == depth]
            for depth in sorted(set(depths.values()))
        ]

    def hierarchy(self, dimension: Dimension) -> list[Table]:
        """Return the tables in a dimension's hierarchy, from leaf to root."""
        chain = [self.table(dimension.table)]
        while parents := self.foreign_keys(chain[-1]):
            chain.extend(parents.values())
        return chain


@dataclass(frozen=True)
class Dimension:
    """One of the four dimensions referenced by the sales fact table."""

    name: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_id"


TIME = Dimension("time")
SALESPERSON = Dimension("salesperson")
PRODUCT = Dimension("product")
CUSTOMER = Dimension("customer")

# Ordered from smallest to largest. All dimensions except time grow with sales volume.
GROWING_DIMENSIONS = (SALESPERSON, PRODUCT, CUSTOMER)
DIMENSIONS = (TIME, *GROWING_DIMENSIONS)


def _source_table(name: str, /, **types: DataType) -> Table:
    return Table(name, types)


COUNTRIES = _source_table("countries", country_id=ID, country_name=TEXT)
REGIONS = _source_table("regions", region_id=ID, region_name=TEXT, country_id=ID)
CITIES = _source_table("cities", city_id=ID, city_name=TEXT, region_id=ID)
CATEGORIES = _source_table("categories", category_id=ID, category_name=TEXT)
SUBCATEGORIES = _source_table(
    "subcategories", subcategory_id=ID, subcategory_name=TEXT, category_id=ID
)
PRODUCTS = _source_table(
    "products",
    product_id=ID,
    product_name=TEXT,
    product_code=TEXT,
    subcategory_id=ID,
    unit_price=PRICE,
)
CUSTOMERS = _source_table(
    "customers",
    customer_id=ID,
    customer_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city_id=ID,
    registration_date=DATE,
)
SALES_PEOPLE = _source_table(
    "sales_people",
    salesperson_id=ID,
    salesperson_name=TEXT,
    hire_date=DATE,
    region_id=ID,
)
CALENDAR = _source_table(
    "time_dimension",
    time_id=ID,
    date=DATE,
    year=INT,
    quarter=TEXT,
    month=INT,
    month_name=TEXT,
    day=INT,
    weekday=INT,
    weekday_name=TEXT,
)
SALES = _source_table(
    "sales_facts",
    sale_id=ID,
    time_id=ID,
    product_id=ID,
    customer_id=ID,
    salesperson_id=ID,
    quantity=INT,
    unit_price=PRICE,
    discount=FRACTION,
    total_amount=AMOUNT,
)

SOURCES = Layout(
    "sources",
    (
        COUNTRIES,
        REGIONS,
        CITIES,
        CATEGORIES,
        SUBCATEGORIES,
        PRODUCTS,
        CUSTOMERS,
        SALES_PEOPLE,
        CALENDAR,
        SALES,
    ),
)

# Additional input feeds, separate from the ten source tables.
CUSTOMER_UPDATES = _source_table(
    "customer_updates", update_id=ID, changed_at=TIMESTAMP, op=TEXT, **CUSTOMERS.types
)
GEOGRAPHY_UPDATES = _source_table(
    "geography_updates",
    update_id=ID,
    changed_at=TIMESTAMP,
    op=TEXT,
    geo_level=TEXT,
    city_id=ID,
    region_id=ID,
    country_id=ID,
    place_name=TEXT,
)
QUERY_TIMINGS = _source_table(
    "query_timings",
    timing_id=ID,
    run_at=TIMESTAMP,
    query_name=TEXT,
    star_time_ms=MILLISECONDS,
    snowflake_time_ms=MILLISECONDS,
)


def _non_foreign_key_types(source: Table) -> dict[str, DataType]:
    parents = SOURCES.foreign_keys(source)
    return {
        column: dtype for column, dtype in source.types.items() if column not in parents
    }


def _ancestor_name_columns(source: Table) -> Iterator[str]:
    for parent in SOURCES.foreign_keys(source).values():
        yield parent.name_column
        yield from _ancestor_name_columns(parent)


def _normalized_dimension(
    name: str, source: Table, unique: tuple[str, ...] = ()
) -> Table:
    """Define a snowflake dimension with the source's columns, placing the foreign key last."""
    parent_ids = dict.fromkeys(SOURCES.foreign_keys(source), ID)
    return Table(
        name,
        _non_foreign_key_types(source) | parent_ids,
        source,
        unique,
        sort_by=tuple(parent_ids),
    )


def _denormalized_dimension(
    name: str, source: Table, sort_by: tuple[str, ...] = ()
) -> Table:
    """Define a star dimension, replacing the foreign key with all ancestor names, nearest first."""
    ancestor_columns = dict.fromkeys(_ancestor_name_columns(source), TEXT)
    return Table(
        name, _non_foreign_key_types(source) | ancestor_columns, source, sort_by=sort_by
    )


DIM_TIME = Table("dim_time", CALENDAR.types, CALENDAR, sort_by=("date",))
FACTS = Table("sales_facts", SALES.types, SALES, sort_by=("time_id", "sale_id"))

SNOWFLAKE = Layout(
    "snowflake",
    (
        _normalized_dimension("dim_country", COUNTRIES, unique=("country_name",)),
        _normalized_dimension("dim_region", REGIONS),
        _normalized_dimension("dim_city", CITIES),
        _normalized_dimension("dim_category", CATEGORIES, unique=("category_name",)),
        _normalized_dimension("dim_subcategory", SUBCATEGORIES),
        _normalized_dimension("dim_product", PRODUCTS),
        _normalized_dimension("dim_customer", CUSTOMERS),
        _normalized_dimension("dim_salesperson", SALES_PEOPLE),
        DIM_TIME,
        FACTS,
    ),
)

STAR = Layout(
    "star",
    (
        _denormalized_dimension("dim_product", PRODUCTS, sort_by=("category_name",)),
        _denormalized_dimension(
            "dim_customer", CUSTOMERS, sort_by=("region_name", "city_name")
        ),
        _denormalized_dimension("dim_salesperson", SALES_PEOPLE),
        DIM_TIME,
        FACTS,
    ),
)

LAYOUTS = {layout.name: layout for layout in (STAR, SNOWFLAKE)}
