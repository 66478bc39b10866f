"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Pairs are generated only within a block of about ``block_size`` items, or between two blocks. A
small basket is a single block. For large baskets, prefix filtering (Chaudhuri et al., "A
Primitive Operator for Similarity Joins in Data Cleaning", 2006) avoids most of the work: a pair
that shares ``n`` baskets still shares one after each item's ``n - 1`` largest baskets (its suffix)
are withheld. Only the remaining entries (the prefix) generate candidate pairs; suffix entries are
looked up afterwards to complete the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from salesmart.operators.frames import union_all
from salesmart.operators.spread import replicate_rows, with_group_size
from salesmart.session import shuffle_partitions
from salesmart.sources.scratch import materialize, temporary_table


def frequent_pairs(
    entries: DataFrame, min_baskets: int, block_size: int = 64
) -> DataFrame:
    """Find all pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``entries`` has an ``item`` column and the basket key columns, all non-null. It may contain
    duplicates and is read only once. The result has each pair's ``basket_count`` and ``lift``, the
    ratio of its observed count to the count expected if the items were independent.
    """
    basket = struct(*(column for column in entries.columns if column != "item"))
    with temporary_table(
        entries.distinct().select(basket.alias("basket"), "item")
    ) as deduplicated:
        num_baskets = deduplicated.select("basket").distinct().count()
        # Items below the minimum support cannot be in a frequent pair. Materialize the rest so
        # their joins use a plain shuffle, where Spark can split skewed partitions.
        item_counts = (
            deduplicated.groupBy("item").count().where(col("count") >= min_baskets)
        )
        item_counts = materialize(item_counts)
        frequent_entries = deduplicated.join(item_counts, "item", "left_semi")
        counts = _count_pairs(frequent_entries, min_baskets, block_size)
    return _with_lift(
        counts.where(col("basket_count") >= min_baskets), item_counts, num_baskets
    )


def _with_lift(pairs: DataFrame, item_counts: DataFrame, num_baskets: int) -> DataFrame:
    expected = col("baskets_a").cast("double") * col("baskets_b") / num_baskets
    lift = col("basket_count") / expected
    return (
        pairs.join(item_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(item_counts.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "basket_count", lift.alias("lift"))
    )


def _count_pairs(entries: DataFrame, min_baskets: int, block_size: int) -> DataFrame:
    """Return exact counts for all frequent pairs, and possibly some infrequent candidates."""
    sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    large_sizes = materialize(sizes.where(col("size") > block_size))
    small_baskets = entries.join(large_sizes, "basket", "left_anti").groupBy("basket")
    small_baskets = small_baskets.agg(collect_list("item").alias("items"))
    occurrences = _explode_pairs(small_baskets.withColumn("others", col("items")))
    if large_sizes.isEmpty():
        return materialize(
            _count(occurrences).where(col("basket_count") >= min_baskets)
        )

    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    is_suffix = (row_number().over(largest_first) < min_baskets).alias("withheld")
    large = materialize(
        entries.join(large_sizes, "basket").select("basket", "item", is_suffix)
    )
    suffix = large.where("withheld")
    prefix = large.where("NOT withheld")
    prefix_counts = _count(
        occurrences.union(_explode_pairs(_build_block_pairs(prefix, block_size)))
    )
    candidates = materialize(
        _filter_candidate_pairs(prefix_counts, suffix, min_baskets)
    )

    def match_suffix(
        suffix_col: str, other_col: str, other_entries: DataFrame
    ) -> DataFrame:
        other_items = other_entries.withColumnRenamed("item", other_col)
        return (
            candidates.join(suffix.withColumnRenamed("item", suffix_col), suffix_col)
            .join(other_items, ["basket", other_col], "left_semi")
            .select("item_a", "item_b", lit(1).alias("basket_count"))
        )

    # To avoid double counting, a basket in both items' suffixes is matched only through item_a.
    counts = [
        candidates,
        match_suffix("item_a", "item_b", large),
        match_suffix("item_b", "item_a", prefix),
    ]
    return _count(union_all(counts))


def _filter_candidate_pairs(
    counts: DataFrame, suffix: DataFrame, min_baskets: int
) -> DataFrame:
    """Keep pairs that would reach ``min_baskets`` if they co-occurred in all their suffix baskets.

    Sharing a suffix basket requires both items to be in a large basket, in which case both have
    suffix entries.
    """
    suffix_counts = materialize(suffix.groupBy("item").count())
    max_suffix_matches = zeroifnull(col("withheld_a") + col("withheld_b"))
    return (
        counts.join(suffix_counts.toDF("item_a", "withheld_a"), "item_a", "left")
        .join(suffix_counts.toDF("item_b", "withheld_b"), "item_b", "left")
        .where(col("basket_count") + max_suffix_matches >= min_baskets)
        .select(*counts.columns)
    )


def _build_block_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket into blocks and return one row (``items``, ``others``) per block pair."""
    block_count = ceil(col("size") / block_size)
    blocks = (
        with_group_size(entries, "basket", "item", "size")
        .withColumn("block", pmod(xxhash64("item"), block_count) + 1)
        .groupBy("basket", "block")
        .agg(collect_list("item").alias("items"))
    )
    other_blocks = blocks.selectExpr(
        "basket", "block AS other_block", "items AS others"
    )
    replicated_blocks = replicate_rows(blocks, col("block"), "other_block")
    # These rows are small but expensive to process, so AQE must not coalesce partitions by size.
    return replicated_blocks.join(other_blocks, ["basket", "other_block"]).repartition(
        shuffle_partitions(entries.sparkSession), "basket", "block", "other_block"
    )


def _explode_pairs(blocks: DataFrame) -> DataFrame:
    """Explode ``items`` and ``others`` into item pairs. The arrays must be identical or disjoint."""
    return (
        blocks.selectExpr("items = others AS same_block", "others", "items")
        .selectExpr("same_block", "others", "explode(items) AS a")
        .selectExpr("same_block", "a", "explode(others) AS b")
        .where("a < b OR NOT same_block")
        .selectExpr(
            "least(a, b) AS item_a", "greatest(a, b) AS item_b", "1 AS basket_count"
        )
    )


def _count(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("item_a", "item_b").agg(
        F.sum("basket_count").alias("basket_count")
    )
