"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of length n
converges in about log(n) iterations, the edge count never grows, and the edges of a high-degree
node are distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from salesmart.operators.spread import with_group_minimum
from salesmart.sources.scratch import ScratchTables


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node ID.

    The minimum node of each component is omitted from the result.
    """
    edges = df.select(greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
    with ScratchTables() as scratch:
        edges = scratch.store(edges.where(col("high") != col("low")).distinct())
        while not _has_converged(edges):
            star_edges = scratch.store(_large_star(edges))
            edges = scratch.store(
                _small_star(star_edges).distinct(), replacing=[edges, star_edges]
            )
        return scratch.keep(edges).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_minimum(_symmetrize_edges(edges), "node", "neighbour", "least")
        .where(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), F.least("node", "least").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    high = col("high")
    low = col("low")
    least = col("least")
    return with_group_minimum(edges, "high", "low", "least").select(
        when(low == least, high).otherwise(low).alias("high"), least.alias("low")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
        .where((col("least") < col("node")) & (col("degree") > 1))
        .isEmpty()
    )
