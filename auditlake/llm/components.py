"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.stored import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", F.col("least").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node that it reaches.

    ``links`` has two columns of node ids; their order, repeated links and
    links of a node to itself don't matter. Nodes without a link to another
    node are not returned. The links are rewired in rounds until every node
    hangs directly on the smallest of its component. No round gathers the
    neighbours of a node in one place, so one huge component is no obstacle.
    """
    a, b = links.columns
    state = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return state.select("node", F.col("low").alias("component"))
        seen = mark
        state = stored(_small_star(_large_star(state).distinct()).distinct(), "links")
