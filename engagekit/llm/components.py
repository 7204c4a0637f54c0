"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import stored


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the least ``b`` of each ``a``; a hot ``a`` is counted before it moves."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the component's least node.

    Alternates two steps that tie larger, then smaller neighbours to a node's least one
    until each component is a star. The number of rounds grows with the logarithm of the
    longest path, and no task or driver holds a whole component.
    """
    now, seen = stored(links.filter("a != b").distinct(), "links"), None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_least(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _with_least(down)
        now = stored(small.select("a", F.col("least").alias("b")).unionAll(
            small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct(), "links")
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
