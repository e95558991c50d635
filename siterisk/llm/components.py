"""Connected components of a graph that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterisk.llm.storage import stored


def _hang(edges: DataFrame, wide: bool) -> DataFrame:
    """One step: every node hands its neighbours to the smallest one, either those above it (`wide`) or those below."""
    own = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if wide else edges
    least = own.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    own = own.filter("b > a") if wide else own.union(edges.select("a", F.col("a").alias("b")))
    moved = own.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node of `edges` (a, b) but the roots.

    Alternates wide and narrow steps until each node hangs on its root, in a number of rounds that
    grows with the logarithm of the graph's width. Each round is stored; only a count and a checksum
    of it reach the driver. Loops and repeated edges are ignored.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = now, stored(_hang(_hang(edges, wide=True), wide=False))
