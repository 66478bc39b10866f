"""Test generic operators against plain Python results, using groups that span partitions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from salesmart.operators import ordered, pairs, spread
from salesmart.operators.components import connected_components
from salesmart.operators.frames import compare_rows, get_latest_records
from salesmart.operators.pairs import frequent_pairs
from tests.support import assert_rows_equal, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def values():
    """Return (id, team, value) rows that are skewed toward one team and include a null team."""
    rng = random.Random(1)
    teams = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (n, rng.choice(teams), rng.randrange(-20, 60))
        for n in rng.sample(range(9000), 600)
    ]
    return rows + [(9001, "alone", 5), (9002, "two", 1), (9003, "two", 4)]


@pytest.fixture(scope="module")
def table(spark, values):
    return make_df(spark, "id long, team string, value long", values)


def group_by_team(values):
    rows_by_team = defaultdict(list)
    for row in sorted(values):
        rows_by_team[row[1]].append(row)
    return rows_by_team


def test_large_group_is_split_into_multiple_slices(table):
    sliced_df = ordered.assign_slices(table, ["team"], ["id"])
    slice_sizes_df = sliced_df.select(
        count("*").over(ordered.within_slice_window("id"))
    )
    assert max(collect_rows(slice_sizes_df))[0] < 150


def test_running_totals(table, values):
    expected = []
    for rows in group_by_team(values).values():
        totals = list(accumulate(row[2] for row in rows))
        expected += [(*row, total, totals[-1]) for row, total in zip(rows, totals)]
    assert_rows_equal(
        ordered.with_running_totals(table, ["id"], ["team"], sum=col("value")), expected
    )


def test_global_row_numbers(table, values):
    sorted_rows = sorted(values, key=lambda row: (row[2], row[0]))
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_rows_equal(
        ordered.with_row_number(table, "number", ["value", "id"]), expected
    )


@pytest.mark.parametrize("column", ["id", "value"])
def test_medians(table, values, column):
    column_index = table.columns.index(column)
    expected = [
        (team, float(statistics.median(row[column_index] for row in rows)), len(rows))
        for team, rows in group_by_team(values).items()
    ]
    counts_df = table.groupBy("team", column).count()
    result = ordered.aggregate_with_median(
        counts_df, ["team"], column, "count", rows=F.sum("count")
    )
    assert_rows_equal(result, expected)


def test_group_minimum_and_size(table, values):
    expected = [
        (*row, min(group_row[2] for group_row in rows), len(rows))
        for rows in group_by_team(values).values()
        for row in rows
    ]
    with_min_df = spread.with_group_minimum(table, "team", "value", "least")
    assert_rows_equal(
        spread.with_group_size(with_min_df, "team", "id", "size"), expected
    )


def test_replicate_rows_distributes_copies_across_partitions(spark):
    df = make_df(
        spark, "name string, n long", [("none", 0), ("one", 1), ("many", 1_000_001)]
    )
    replicated_df = spread.replicate_rows(df, col("n"), "copy")
    summary_df = replicated_df.groupBy("name").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert_rows_equal(
        summary_df, [("one", 1, 1, 1), ("many", 1_000_001, 1_000_001, 1_000_001)]
    )
    assert (
        replicated_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400_000
    )


def test_get_latest_records_returns_full_rows(table, values):
    expected = [
        (team, rows[-1][0], rows[-1][2]) for team, rows in group_by_team(values).items()
    ]
    assert_rows_equal(get_latest_records(table, ["team"], ["id"]), expected)


def test_rows_are_compared_as_multisets(spark):
    left_df = make_df(spark, "name string", [("a",), ("a",), ("a",), (None,), ("b",)])
    right_df = make_df(spark, "name string", [("a",), (None,), ("B",)])
    assert collect_rows(compare_rows(left_df, right_df)) == [(5, 3, 3, 1)]


def test_connected_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(2)
    shuffled_path = rng.sample(range(200), 200)
    ascending_path = range(1000, 1100)
    cycle = [-5, -7, -6, -5]
    edges = [
        edge
        for path in (shuffled_path, ascending_path, cycle)
        for edge in zip(path, path[1:])
    ]
    edges += [(2**40, leaf) for leaf in range(2000, 2300)] + [(7000, 7000), edges[0]]
    components = {
        0: shuffled_path,
        1000: ascending_path,
        -7: cycle[1:],
        2000: [2**40, *range(2000, 2300)],
    }
    expected = [
        (node, min_node)
        for min_node, nodes in components.items()
        for node in nodes
        if node != min_node
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a long, b long", edges), "a", "b"),
        expected,
    )


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 64), (3, 4), (1, 4), (5, 1)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_baskets, block_size):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 12, 30])) for _ in range(25)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    with_duplicates_df = make_df(
        spark, "basket long, item long", basket_items + basket_items[::5]
    )
    result = frequent_pairs(with_duplicates_df, min_baskets, block_size)
    item_counts = Counter(item for _, item in basket_items)
    expected = [
        (a, b, n, n * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), n in pair_counts.items()
    ]
    assert_rows_equal(result, [pair for pair in expected if pair[2] >= min_baskets])


def test_frequent_pairs_avoids_pair_explosion_for_large_baskets(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_baskets_df = make_df(
        spark, "basket long, item long", [(2, 7), (2, 9), (3, 7), (3, 200_001)]
    )
    assert_rows_equal(
        frequent_pairs(large_baskets_df.union(small_baskets_df), min_baskets=3),
        [(7, 9, 3, 1.0)],
    )


def test_large_basket_does_not_force_materializing_infrequent_pairs(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = pairs.materialize
    monkeypatch.setattr(
        pairs,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    small_baskets_df = spark.range(20_000).selectExpr(
        "id % 1000 AS basket", "pmod(hash(id), 4000) AS item"
    )
    large_basket_df = spark.range(100).selectExpr("-1 AS basket", "id AS item")
    assert (
        frequent_pairs(small_baskets_df.union(large_basket_df), min_baskets=3).count()
        < 100
    )
    assert max(df.count() for df in materialized_dfs) < 5000
