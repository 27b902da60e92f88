"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.session import staged


def components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph given as ``edges(a, b)``.

    Returns ``(node, component)`` for every node with an edge to another node, where ``component``
    is the smallest node that it reaches. Alternates two star steps, each of which hangs neighbours
    under the smallest node around them, until the edges stop changing; the number of steps grows
    with the logarithm of the graph's size. Self-loops and repeated edges have no effect; nodes are of any
    type that can be ordered and must not be null. Minima are pre-aggregated, so a node with very many
    neighbours is no bottleneck.
    """
    now = staged(edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
                 .distinct(), "edges")
    before = None
    for _ in range(rounds):
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = mark
        # Larger neighbours of every node go under the smallest node around it.
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        wide = (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        # Then every node and its smaller neighbours go under the smallest of them.
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        now = staged(wide.join(least, "a")
                     .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                     .select("e.a", "e.b").where("a != b").distinct(), "edges")
    raise RuntimeError(f"the components did not settle in {rounds} rounds")
