"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014): each step joins
    the neighbours of a node to the smallest of them, so the graph turns into one star per
    component after a number of steps that grows with the logarithm of its size. The smallest
    neighbours are combined before the shuffle and stored, which lets Spark split the join of a
    node that has very many neighbours.
    """
    edges = stored(_edges(links.where("a <> b"), "a", "b"))
    state = _state(edges)
    while state["n"]:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = stored(both.groupBy("node").agg(F.min("low").alias("least")))
        large = (both.where("low > node").join(lowest, "node")
                 .select(F.col("low").alias("a"), F.least("node", "least").alias("b")))
        large = stored(_edges(large, "a", "b"))
        lowest = stored(large.groupBy("node").agg(F.min("low").alias("least")))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct(F.col("node").alias("a"), F.col("least").alias("b")),
                              F.struct(F.col("low").alias("a"), F.col("least").alias("b")))).alias("edge"))
        edges = stored(_edges(small.select("edge.*").where("a <> b"), "a", "b"))
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select("node", F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _edges(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()


def _state(edges: DataFrame) -> dict:
    return edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "low")).alias("mark")).first().asDict()


def group_heads(grouped: DataFrame) -> DataFrame:
    """For ``grouped(node, key, component)``: ``(node, component_id, kept)``.

    ``component_id`` is the smallest key of a component, null only where it has no other; ``kept``
    is true for one node with that key.
    """
    grouped = stored(grouped)
    order = F.struct(F.col("key").isNull().alias("unknown"), "key", "node")
    heads = stored(grouped.groupBy("component").agg(F.min(order).alias("head")))
    return grouped.join(heads, "component").select(
        "node", F.col("head.key").alias("component_id"), (F.col("head.node") == F.col("node")).alias("kept"))
