"""The warehouse abstraction: a schema layout with a DataFrame for each of its tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import DIMENSIONS, FACTS, SNOWFLAKE, STAR, Dimension, Layout, Table
from salesmart.operators.frames import with_labels, union_all
from salesmart.operators.joins import hint_hash_join

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """Map table names to DataFrames, loaded lazily so that a job lists only the files it needs."""

    def __init__(
        self, tables: Iterable[Table], open_table: Callable[[Table], DataFrame]
    ):
        self._declared = {table.name: table for table in tables}
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(self._declared[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._declared)

    def __len__(self) -> int:
        return len(self._declared)


@dataclass(frozen=True)
class Warehouse:
    """A star or snowflake schema, either materialized or defined as views over source tables."""

    spark: SparkSession
    layout: Layout
    tables: Tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def facts(self) -> DataFrame:
        return self.tables[FACTS.name]

    def with_facts(self, sales: DataFrame) -> Warehouse:
        """Return a copy that uses ``sales``, such as a micro-batch, as its fact table."""
        return replace(self, tables=ChainMap({FACTS.name: sales}, self.tables))

    def attributes(self, dimension: Dimension) -> dict[str, int]:
        """Map each column of a dimension to the number of parent joins needed to reach it.

        An ancestor's id is assigned to that ancestor's level, so selecting it requires the
        ancestor row to exist.
        """
        levels = self.layout.hierarchy(dimension)
        return {
            column: depth
            for depth, level in enumerate(levels)
            for column in level.columns
        }

    def members(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the key and the requested attributes of a dimension's members.

        The hierarchy is joined only as far up as the attributes require. Members with a missing
        ancestor at any joined level are dropped.
        """
        depths = self.attributes(dimension)
        depth = max((depths[column] for column in columns), default=0)
        members = self[dimension.table]
        for parent in self.layout.hierarchy(dimension)[1 : depth + 1]:
            members = members.join(self[parent.name], parent.key)
        return members.selectExpr(*dict.fromkeys([dimension.key, *columns]))

    def attach(
        self, df: DataFrame, dimension: Dimension, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join dimension attributes to ``df`` on the dimension key."""
        members = hint_hash_join(self.members(dimension, *columns))
        return df.join(members, dimension.key, how)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names to this warehouse's tables.

        The tables are bound as CTEs, so session state is unchanged, views with the same names are
        neither read nor replaced, and statements other than queries are rejected.
        """
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in self.tables
        )
        escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **self.tables)


def build_snowflake(spark: SparkSession, sources: Tables) -> Warehouse:
    """Conform the ten source tables to the snowflake schema's names and types, keeping all rows."""
    tables = LazyTables(
        SNOWFLAKE, lambda table: table.conform(sources[table.source.name])
    )
    return Warehouse(spark, SNOWFLAKE, tables)


def flatten(snowflake: Warehouse) -> Warehouse:
    """Denormalize a snowflake schema into a star schema.

    Members with a missing ancestor are dropped. The time dimension and fact table are unchanged.
    """
    dimensions = {dimension.table: dimension for dimension in DIMENSIONS}

    def build_star_table(table: Table) -> DataFrame:
        if table in SNOWFLAKE:
            return snowflake[table.name]
        return snowflake.members(dimensions[table.name], *table.columns)

    return Warehouse(snowflake.spark, STAR, LazyTables(STAR, build_star_table))


def build_star(spark: SparkSession, sources: Tables) -> Warehouse:
    """Build the five star schema tables as views over the ten source tables."""
    return flatten(build_snowflake(spark, sources))


def build_layout(spark: SparkSession, layout: Layout, sources: Tables) -> Warehouse:
    return {STAR: build_star, SNOWFLAKE: build_snowflake}[layout](spark, sources)


def union_across_layouts(
    warehouses: Iterable[Warehouse], job: Callable[[Warehouse], DataFrame]
) -> DataFrame:
    """Run ``job`` on each warehouse and union the results, adding a leading ``layout`` column."""
    return union_all(with_labels(job(wh), layout=wh.layout.name) for wh in warehouses)
