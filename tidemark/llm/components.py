"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger neighbours of each node (large) or its smaller ones and itself to the smallest of all."""
    pairs = links.union(links.select("b", "a")) if large else links
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = pairs.join(lowest, "a")
    if large:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return linked.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest member, for every node of a link (columns a, b of one type).

    Links may repeat, go either way or join a node with itself; null ends are ignored.
    Each round halves long chains at least; it keeps at most one link per node and neighbour
    and stores the links in the shared checkpoint folder."""
    shared_dir(links.sparkSession)
    state = None
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        links = _stars(_stars(links, True), False).checkpoint()
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
