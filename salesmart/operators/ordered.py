"""Running totals, row numbers and medians over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition each
group into slices, scan each slice independently and add an offset from the preceding slices. The
number of tasks processing a group therefore scales with its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, zeroifnull

from salesmart.operators.frames import alias_columns
from salesmart.sources.scratch import materialize

_GROUP = "_group"
_SLICE = "_slice"


def assign_slices(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition each group into slices whose IDs follow the sort order.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    group = struct(*group_by) if group_by else lit(0)
    partitioned = rows.repartitionByRange(*group_by, *order_by)
    return materialize(
        partitioned.withColumns({_GROUP: group, _SLICE: spark_partition_id()})
    )


def within_slice_window(*order_by: str) -> WindowSpec:
    """Return a window over the rows of a single slice."""
    return Window.partitionBy(_GROUP, _SLICE).orderBy(*order_by)


def across_slices_window() -> WindowSpec:
    """Return a window over a group's slices (one row per slice), for use with ``carry``."""
    return Window.partitionBy(_GROUP).orderBy(_SLICE)


def carry(sliced: DataFrame, **carried: Column) -> DataFrame:
    """Compute values across a group's slices and join them back to each row.

    Each value is a window function over a per-slice aggregate, such as
    ``lag(max("x")).over(across_slices_window())``.
    """
    return sliced.join(
        sliced.groupBy(_GROUP, _SLICE).agg(*alias_columns(carried)), [_GROUP, _SLICE]
    )


def sum_of_earlier_slices(amount: Column | str) -> Column:
    preceding_slices = across_slices_window().rowsBetween(Window.unboundedPreceding, -1)
    return zeroifnull(F.sum(F.sum(amount)).over(preceding_slices))


def _sum_of_all_slices(amount: Column | str) -> Column:
    return F.sum(F.sum(amount)).over(Window.partitionBy(_GROUP))


def _sum_within_slice(amount: Column | str, order_by: Sequence[str]) -> Column:
    return F.sum(amount).over(
        within_slice_window(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add per-group running and overall totals for each named amount. Amounts must be non-null.

    ``<name>`` is the cumulative sum through the current row in ascending ``order_by`` order, and
    ``<name>_overall`` is the group total. ``order_by`` must be unique within a group.
    """
    slice_totals = {}
    running_totals = {}
    for name, amount in amounts.items():
        slice_totals[name] = sum_of_earlier_slices(amount)
        slice_totals[f"{name}_overall"] = _sum_of_all_slices(amount)
        running_totals[name] = col(name) + _sum_within_slice(amount, order_by)
    sliced = assign_slices(rows, group_by, order_by)
    return (
        carry(sliced, **slice_totals).withColumns(running_totals).drop(_GROUP, _SLICE)
    )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 1, without gaps, in ascending ``order_by`` order."""
    numbered = with_running_totals(rows, order_by, group_by, **{output_col: lit(1)})
    return numbered.drop(f"{output_col}_overall")


def aggregate_with_median(
    counts: DataFrame,
    group_by: Sequence[str],
    value: str,
    weight: str,
    **aggregates: Column,
) -> DataFrame:
    """Compute each group's exact weighted ``median`` as a double, plus any other ``aggregates``.

    Each row of ``counts`` represents ``weight`` occurrences of a non-null ``value`` in its group.
    For an even count, the two middle values are averaged. Only the one or two slices containing a
    group's midpoint are scanned in order.
    """
    start = col("_before")
    end = col("_through")
    total_weight = col("_size")
    contains_midpoint = (2 * start <= total_weight) & (total_weight <= 2 * end)

    sliced = assign_slices(counts, group_by, [value])
    median_slices = carry(
        sliced,
        _before=sum_of_earlier_slices(weight),
        _through=sum_of_earlier_slices(weight) + F.sum(weight),
        _size=_sum_of_all_slices(weight),
    ).where(contains_midpoint)
    medians = (
        median_slices.withColumn("_through", start + _sum_within_slice(weight, [value]))
        .withColumn("_before", end - col(weight))
        .where(contains_midpoint)
        .groupBy(_GROUP, *group_by)
        .agg(((F.min(value) + F.max(value)).cast("double") / 2).alias("median"))
    )
    if aggregates:
        medians = medians.join(
            sliced.groupBy(_GROUP).agg(*alias_columns(aggregates)), _GROUP
        )
    return medians.drop(_GROUP)
