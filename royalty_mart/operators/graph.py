"""Iterative graph walks as repeated DataFrame joins.

Two walks are needed:

* ``reachable_ends``: for every node, every end node (no outgoing edge)
  reachable from it, with the fewest hops. Distances flow backwards from
  the ends one edge per round (a distributed Bellman-Ford): each round is
  one join of the edges with the known (node, end, hops) pairs and one
  min-aggregate. Pairs only appear and hops only fall, so the round in
  which neither the number of pairs nor the hop total changes is the
  fixpoint. Cycles are harmless: they add no shorter paths.
* ``follow_to_root``: for every node of a forest given as child -> parent
  links, the root and the depth, by pointer jumping: each round replaces
  every unfinished node's pointer by its pointer's pointer, so a chain of
  length L finishes in log2(L) rounds. A round that finishes no node
  proves every unfinished node leads into a cycle.

Both keep one row per key in the relation they join against, so a hot key
(one original with a third of all works) is split by AQE's skew handling on
the other side instead of meeting itself. Every round's state is
materialized (checkpointed to the session's checkpoint folder, or written
as a table on the store): each round reads the previous state twice, so an
uncut plan would double every round, and a lost executor recomputes one
round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from royalty_mart.sources.store import materialize


def _cut_lineage(df: DataFrame, round_no: int) -> DataFrame:
    # Each round reads the previous state twice, so an uncut plan would
    # double in size every round: materialize every round.
    return materialize(df)


def reachable_ends(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, end, hops) for every node of ``nodes`` and end reachable from it.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst`` (distinct,
    no self-loops). Targets that are not in ``nodes`` count as nodes with no
    edges. A node that reaches no end gets one row with NULL end and hops.
    """
    e = edges.select("src", "dst").distinct()
    all_nodes = nodes.select("node").union(e.select(F.col("dst").alias("node"))).distinct()
    has_out = e.select(F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True))
    ends = (all_nodes.join(has_out, "node", "left").where(F.col("has_out").isNull())
            .select("node", F.col("node").alias("end"), F.lit(0).alias("hops")))
    known = ends
    stats = known.agg(F.count(F.lit(1)), F.sum("hops")).first()
    rounds = 0
    while True:
        rounds += 1
        step = (e.join(known, e["dst"] == known["node"])
                .select(F.col("src").alias("node"), "end", (F.col("hops") + 1).alias("hops")))
        known = (known.unionByName(step).groupBy("node", "end")
                 .agg(F.min("hops").cast("int").alias("hops")))
        known = _cut_lineage(known, rounds)
        new_stats = known.agg(F.count(F.lit(1)), F.sum("hops")).first()
        if tuple(new_stats) == tuple(stats):
            break
        stats = new_stats
    base = nodes.select("node").distinct()
    return base.join(known, "node", "left").select(
        "node", "end", F.col("hops").cast("int").alias("hops"))


def follow_to_root(links: DataFrame) -> DataFrame:
    """(node, root, depth) following ``parent`` links from each ``node``.

    ``links`` has one row per node with a nullable ``parent``. A node whose
    parent is NULL is its own root (depth 0); a parent that is not itself a
    node is a root. Nodes that lead into a cycle get NULL root and depth.
    """
    known_nodes = links.select(F.col("node").alias("k_node")).withColumn("known", F.lit(True))
    l = links.join(known_nodes, links["parent"] == known_nodes["k_node"], "left")
    state = l.select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
        (F.col("parent").isNull() | F.col("known").isNull()).alias("done"))
    unfinished = state.where(~F.col("done")).count()
    rounds = 0
    while unfinished > 0:
        rounds += 1
        hop = state.select(F.col("node").alias("h_node"), F.col("ptr").alias("h_ptr"),
                           F.col("depth").alias("h_depth"), F.col("done").alias("h_done"))
        done = state.where(F.col("done"))
        todo = state.where(~F.col("done"))
        moved = todo.join(hop, todo["ptr"] == hop["h_node"], "inner").select(
            "node", F.col("h_ptr").alias("ptr"),
            (F.col("depth") + F.col("h_depth")).alias("depth"), F.col("h_done").alias("done"))
        state = _cut_lineage(done.unionByName(moved), rounds)
        now = state.where(~F.col("done")).count()
        if now == unfinished:
            break
        unfinished = now
    return state.select(
        "node", F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))


def lowest_connected(links: DataFrame) -> DataFrame:
    """(node, low): the lowest node that each node of ``links`` (node, via) is connected with, itself included.

    Nodes that share a ``via`` are connected. Each round takes the lowest known node
    of every ``via`` and then follows that node to its own lowest, which shortens long
    chains. Nodes are never compared in pairs, however many share a ``via``. Every
    round joins by merging: broadcasts would take all nodes through the driver each time.
    """
    links = materialize(links)
    known = links.select("node", F.col("node").alias("low")).distinct()
    while True:
        shared = links.join(known.hint("merge"), "node").groupBy("via").agg(F.min("low").alias("low"))
        near = links.join(shared.hint("merge"), "via").groupBy("node").agg(F.min("low").alias("near"))
        beyond = known.select(F.col("node").alias("near"), F.col("low").alias("beyond"))
        found = materialize(near.join(beyond.hint("merge"), "near").join(known.hint("merge"), "node").select(
            "node", F.least("near", "beyond").alias("low"), (F.least("near", "beyond") < F.col("low")).alias("moved")))
        known = found.drop("moved")
        if found.where("moved").isEmpty():
            return known
