"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkeep.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every node's larger (or not larger) neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.filter("b < a")
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = both.join(lowest, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """(a, b) pairs of longs to (node, root), root being the smallest node of the component.

    Every round brings each node's neighbours to the smallest node around it,
    until all hang on their root.  Each round is written to the shared folder,
    so a lost executor costs one round at most.  Nodes without a link to
    another node are not listed.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct(), "links")
    before, now = None, _state(links)
    while before != now and now[0]:
        links = materialize(_star(_star(links, True), False), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
