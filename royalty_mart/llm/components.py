"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from royalty_mart.sources.store import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the lowest of itself and its peers."""
    return (links.groupBy("node").agg(F.min("peer").alias("low"))
            .select("node", F.least("node", "low").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (columns ``a``, ``b``).

    ``component`` is the lowest node connected with ``node``; the lowest node
    itself has no row, and neither has a node without an edge to another.

    Alternating stars: each round hooks every node's higher peers, then its
    lower ones, onto the lowest peer. All edges of a component so become one
    star in a logarithmic number of rounds. A round only joins links with one
    row per node, and Spark splits that join where a node has very many links.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer"))
        .where(F.col("node") != F.col("peer")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "peer"))).first()
        if now == state or now[0] == 0:
            return links.withColumnRenamed("peer", "component")
        state = now
        both = links.unionByName(links.select(F.col("peer").alias("node"),
                                              F.col("node").alias("peer")))
        hooked = (both.join(_lowest(both), "node").where(F.col("peer") > F.col("node"))
                  .select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct())
        low = _lowest(hooked)
        links = materialize(
            hooked.join(low, "node").select(F.col("peer").alias("node"), F.col("low").alias("peer"))
            .unionByName(low.withColumnRenamed("low", "peer"))
            .where(F.col("node") != F.col("peer")).distinct())
