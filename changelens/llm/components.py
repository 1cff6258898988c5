"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round links the neighbours of every node to the smallest of them,
    first the larger neighbours, then the smaller ones. Edges never grow in
    number beyond the first, and every component ends as a star around its
    smallest node after few rounds. Each round is a written table.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "links"), None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
        large = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        least = saved(large.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(small.union(least.select("a", "least")).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())
