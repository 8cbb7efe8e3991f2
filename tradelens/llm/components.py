"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node after the smallest node it can reach.

    ``links`` has the columns a and b (two node ids).  Returns one row per node
    that occurs in a link: node, component.  Links with a null end, links of a
    node with itself and repeated links count for nothing more than the node.

    Every round first points each node's larger neighbours to its smallest
    neighbour, then does the same for the smaller ones.  The number of links
    never grows, and long chains shrink to stars in a logarithmic number of
    rounds.  Minima are taken by key with partial aggregates, so a node with
    very many links costs one row per task.
    """
    links = links.where("a is not null and b is not null")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.where("a <> b").distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        last, edges = edges, stored(narrow.select("e.a", "e.b").where("a <> b").distinct())
        release(last)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
