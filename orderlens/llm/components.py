"""Connected components of a graph of links, as joins and aggregates over shrinking tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Each round hooks every node to its neighbour of lowest rank, ranks being
    hashes, and goes on with the links between the nodes that were hooked to;
    their number falls by a constant factor a round, however long the chains.
    The hooks are then followed back from the last round to the first.  Links
    with a null end and links of a node with itself are ignored.
    """
    left = _between_different(links).checkpoint()
    hooks: list[DataFrame] = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = (
            both.groupBy("a")
            .agg(F.min(_ranked("b")).alias("lowest"))
            .select(F.col("a").alias("node"), F.least(_ranked("a"), F.col("lowest"))["node"].alias("root"))
            .checkpoint()
        )
        hooks.append(hook)
        ends = [hook.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in ("a", "b")]
        moved = left.join(ends[0], "a").join(ends[1], "b")
        left = _between_different(moved.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).checkpoint()
    if not hooks:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = hooks.pop()
    while hooks:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = hooks.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    found = found.checkpoint()
    # The exchange of its own lets Spark split the join where one component fills a partition.
    smallest = found.groupBy("root").agg(F.min("node").alias("component")).hint("rebalance")
    return found.join(smallest, "root").select("node", "component")


def _ranked(column: str) -> Column:
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("node"))


def _between_different(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
