"""Connected components of a graph given as edges, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    near = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.union(least.toDF("a", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Node and component of every node that the edges (a, b) name; edges from a node to itself don't count.

    Alternates the large-star and small-star steps until the edges stop changing, which leaves one star per
    component. The rounds grow with the logarithm of the largest component's diameter; each is stored, so the
    lineage stays short and a lost executor costs one round.
    """
    now, before = stored(edges.toDF("a", "b").where("a <> b").distinct(), "edges"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, now = state, stored(_small_star(_large_star(now)), "edges")
    return now.toDF("node", "component").union(now.select("b", "b").distinct())
