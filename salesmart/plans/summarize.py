"""Aggregate sales by dimension attributes on the star or snowflake layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, sequence, when

from salesmart.model import DIMENSIONS, SNOWFLAKE, TIME, Dimension
from salesmart.operators.joins import fits_broadcast, hint_hash_join, prune_by_key_range
from salesmart.operators.sizing import hot_keys, estimate_task_count
from salesmart.plans.measures import MEASURES, Distinct, Measure
from salesmart.warehouse import Warehouse

# On-disk bytes of sales that one task can aggregate in memory.
_GROUPED_BYTES_PER_TASK = 8 * 2**20
_MAX_SALTS = 10_000


@dataclass(frozen=True)
class _Attribute:
    dimension: Dimension
    column: str

    @property
    def alias(self) -> str:
        """Unique column name after the join, as two dimensions may both have a ``region_name``."""
        if self.column == self.dimension.key:
            return self.column
        return f"_{self.dimension.name}_{self.column}"

    @property
    def grows(self) -> bool:
        """Whether cardinality grows with sales volume, unlike calendar or hierarchy attributes."""
        leaf_table, *ancestors = SNOWFLAKE.hierarchy(self.dimension)
        return bool(ancestors) and self.column in set(leaf_table.columns) - {
            ancestors[0].key
        }


def summarize(
    warehouse: Warehouse,
    by: Sequence[str] | Mapping[str, str],
    measures: Sequence[str] | Mapping[str, Measure],
    where: Mapping[str, object] | None = None,
    above: Mapping[str, Decimal | float] | None = None,
    order_by: Sequence[Column | str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Build an aggregate report from attributes, filters and measures.

    Only the tables that contain the attributes are joined, all with inner joins: a sale is included
    if every member and ancestor that the report references exists. Monetary values stay decimal.

    Args:
        by: The attributes to group by, such as ``"year"`` or ``"customer.region_name"``. Ambiguous
            columns need the dimension prefix. Pass a mapping to name the output columns.
        measures: Names from ``MEASURES``, or a mapping from output columns to measures.
        where: The required value, or a list of allowed values, for each filtered attribute.
        above: A threshold per measure; only groups strictly above it are kept.
        order_by: Output columns, or sort expressions over them.
        limit: The maximum number of groups to return.

    Raises:
        ValueError: If an attribute or a measure is unknown, or an attribute is ambiguous.
    """
    groups = {
        name: _resolve(warehouse, attribute)
        for name, attribute in _output_names(by).items()
    }
    filters = [
        (_resolve(warehouse, name), allowed) for name, allowed in (where or {}).items()
    ]
    report = _aggregate(warehouse, groups, filters, _resolve_measures(measures))
    for measure, threshold in (above or {}).items():
        report = report.where(col(measure) > Decimal(str(threshold)))
    if order_by and limit is None and not any(group.grows for group in groups.values()):
        # The result is small enough to sort in one task, avoiding the range-bound sampling job.
        return report.repartition(1).sortWithinPartitions(*order_by)
    if order_by:
        report = report.orderBy(*order_by)
    return report if limit is None else report.limit(limit)


def _aggregate(
    warehouse: Warehouse,
    groups: Mapping[str, _Attribute],
    filters: Sequence[tuple[_Attribute, object]],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Join the dimensions and aggregate, pre-aggregating by key before the last and largest join.

    Pre-aggregation reduces a hot key to a few rows and, since dimension keys are unique, turns a
    distinct count into a plain count. The calendar is small and selective, so it is joined first.
    """
    terms = {
        name: term
        for measure in measures.values()
        for name, term in measure.terms().items()
    }
    agg_exprs = {name: measure.result() for name, measure in measures.items()}
    distinct_columns = {
        name: m.column for name, m in measures.items() if isinstance(m, Distinct)
    }
    attributes = [*groups.values(), *(attribute for attribute, _ in filters)]

    # Spark does not split a skewed join key that the next aggregation groups by, so join it last.
    agg_keys = {*distinct_columns.values(), *(group.alias for group in groups.values())}
    dimensions = [
        d
        for d in DIMENSIONS
        if any(attribute.dimension == d for attribute in attributes)
    ]
    dimensions.sort(
        key=lambda dimension: dimension != TIME and dimension.key in agg_keys
    )
    pre_aggregate = (
        dimensions
        and dimensions[-1] != TIME
        and set(distinct_columns.values()) <= {dimensions[-1].key}
    )

    df = sales = warehouse.facts
    for dimension in dimensions:
        lookup_df = _build_dimension_lookup(warehouse, dimension, attributes, filters)
        join_keys = [dimension.key]
        if dimension == TIME and any(
            attribute.dimension == TIME for attribute, _ in filters
        ):
            df = sales = prune_by_key_range(sales, lookup_df, TIME.key)
        if pre_aggregate and dimension == dimensions[-1]:
            other_group_keys = [
                group.alias for group in groups.values() if group.dimension != dimension
            ]
            distinct_count_expr = "count(*)"
            if distinct_columns and other_group_keys and not fits_broadcast(lookup_df):
                hot_key_values = hot_keys(sales, dimension.key)
                n_tasks = estimate_task_count(df, _GROUPED_BYTES_PER_TASK)
                if hot_key_values:
                    df, lookup_df, distinct_count_expr = _salt_hot_keys(
                        df, lookup_df, dimension.key, hot_key_values, n_tasks
                    )
                    join_keys.append("_salt")
                # Pre-aggregation barely reduces the row count here, so share the join's shuffle.
                df = df.repartition(n_tasks, *join_keys)
            df = _sum_terms(df, [*join_keys, *other_group_keys], terms)
            agg_exprs |= dict.fromkeys(distinct_columns, distinct_count_expr)
        df = df.join(hint_hash_join(lookup_df), join_keys)

    if not pre_aggregate:
        df = df.selectExpr("*", *_alias_expressions(terms))
    group_exprs = _alias_expressions(
        {name: group.alias for name, group in groups.items()}
    )
    return df.groupBy(*map(expr, group_exprs)).agg(
        *map(expr, _alias_expressions(agg_exprs))
    )


def _salt_hot_keys(
    sales: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_values: list[int],
    n_tasks: int,
) -> tuple[DataFrame, DataFrame, str]:
    """Add a ``_salt`` column that spreads hot keys across tasks and is 0 for all other keys.

    Returns the salted sales, the lookup replicated per salt, and a SQL expression that counts the
    distinct keys in a group after pre-aggregation by key and salt.
    """
    n_salts = min(4 * n_tasks, _MAX_SALTS)
    is_hot = col(key).isin(hot_key_values)
    salt = when(is_hot, pmod(F.hash("sale_id"), n_salts) + 1).otherwise(0)
    all_salts = when(is_hot, sequence(lit(1), lit(n_salts))).otherwise(array(lit(0)))
    return (
        sales.withColumn("_salt", salt),
        lookup_df.withColumn("_salt", explode(all_salts)),
        f"count_if(_salt = 0) + count(DISTINCT if(_salt > 0, {key}, NULL))",
    )


def _sum_terms(
    df: DataFrame, keys: Sequence[str], terms: Mapping[str, str]
) -> DataFrame:
    keys = list(dict.fromkeys(keys))
    if not terms:
        return df.select(*keys).distinct()
    sum_exprs = _alias_expressions(
        {name: f"sum({term})" for name, term in terms.items()}
    )
    return df.groupBy(*keys).agg(*map(expr, sum_exprs))


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def _build_dimension_lookup(
    warehouse: Warehouse,
    dimension: Dimension,
    attributes: Sequence[_Attribute],
    filters: Sequence[tuple[_Attribute, object]],
) -> DataFrame:
    """Return the filtered dimension members, with attributes renamed to their aliases."""
    aliases = {a.column: a.alias for a in attributes if a.dimension == dimension}
    members = warehouse.members(dimension, *aliases)
    for attribute, allowed in filters:
        if attribute.dimension == dimension:
            members = members.where(_null_safe_isin(col(attribute.column), allowed))
    return members.withColumnsRenamed(aliases)


def _null_safe_isin(column: Column, allowed: object) -> Column:
    values = (
        list(allowed) if isinstance(allowed, list | tuple | set | range) else [allowed]
    )
    matches = column.isin([value for value in values if value is not None])
    return matches | column.isNull() if None in values else matches


def _output_names(by: Sequence[str] | Mapping[str, str]) -> Mapping[str, str]:
    """Map output column names to attributes, prefixing the dimension on name collisions."""
    if isinstance(by, Mapping):
        return by
    columns = [attribute.rpartition(".")[2] for attribute in by]
    return {
        column if columns.count(column) == 1 else attribute.replace(".", "_"): attribute
        for column, attribute in zip(columns, by)
    }


def _resolve(warehouse: Warehouse, attribute: str) -> _Attribute:
    qualifier, _, column = attribute.rpartition(".")
    candidates = [
        d
        for d in DIMENSIONS
        if qualifier in ("", d.name) and column in warehouse.attributes(d)
    ]
    if not candidates:
        raise ValueError(f"the {warehouse.layout.name} has no attribute {attribute}")
    if len(candidates) > 1:
        choices = " or ".join(f"{dimension.name}.{column}" for dimension in candidates)
        raise ValueError(f"{attribute} is ambiguous: say {choices}")
    return _Attribute(candidates[0], column)


def _resolve_measures(
    measures: Sequence[str] | Mapping[str, Measure],
) -> Mapping[str, Measure]:
    if not measures:
        raise ValueError("a report needs at least one measure")
    if isinstance(measures, Mapping):
        return measures
    for name in measures:
        if name not in MEASURES:
            raise ValueError(
                f"unknown measure {name}: choose from {', '.join(MEASURES)}"
            )
    return {name: MEASURES[name] for name in measures}
