"""Connected components of an undirected graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every round is a few grouped
aggregates and joins over the edge table, the number of rounds grows with the
logarithm of the graph size rather than its diameter (roads form long chains),
and each round's edges are checkpointed so plans stay short and a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.sources.storage import cut_lineage


def _normalise(pairs: DataFrame, x: str, y: str) -> DataFrame:
    return (pairs.where(F.col(x) != F.col(y))
            .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _normalise(out, "x", "y")


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    leaves = e.join(m, e["b"] == m["u"]).select(F.col("a").alias("x"), F.col("m").alias("y"))
    centre = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalise(leaves.unionByName(centre), "x", "y")


def _is_star_forest(e: DataFrame) -> bool:
    """Every b has one a, and no a is also a b: each edge joins a leaf to its centre."""
    multi = e.groupBy("b").count().where(F.col("count") > 1).limit(1)
    chained = e.select(F.col("a").alias("n")).join(e.select(F.col("b").alias("n")), "n", "left_semi").limit(1)
    return multi.unionByName(chained.select(F.col("n").alias("b"), F.lit(0).cast("long").alias("count"))).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map every node to the smallest node id of its component.

    ``edges`` has long columns (src, dst); ``nodes`` has a long column ``node``
    and may hold nodes without edges.  Returns (node, component).
    """
    e = cut_lineage(_normalise(edges, "src", "dst"))
    while not _is_star_forest(e):
        e = cut_lineage(_small_star(cut_lineage(_large_star(e))))
    leaf = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return (nodes.select("node").distinct().join(leaf, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
