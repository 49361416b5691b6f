"""Graph walks against brute force, stream restarts, approximate aggregates."""

from __future__ import annotations

import math
import os
import random
from collections import deque

from pyspark.sql import functions as F

from builders import process, table
from conftest import rows_of
from royalty_mart.operators.graph import follow_to_root, reachable_ends
from royalty_mart.plans import facts, loads, reports
from royalty_mart.plans.lineage import build_analogy_chain_roots
from royalty_mart.sources.tables import Inputs
from royalty_mart.streaming import payout_stream as ps


def brute_ends(nodes, edges):
    out = {}
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    for n in nodes:
        dist = {n: 0}
        q = deque([n])
        while q:
            x = q.popleft()
            for y in adj.get(x, ()):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        ends = {(e, h) for e, h in dist.items() if not adj.get(e)}
        out[n] = ends or {(None, None)}
    return out


def test_reachable_ends_matches_breadth_first_search(spark):
    rng = random.Random(7)
    for trial in range(4):
        nodes = list(range(25))
        edges = {(rng.randrange(30), rng.randrange(30)) for _ in range(30)}
        edges = {(s, d) for s, d in edges if s != d and s in nodes}
        got = {}
        ndf = spark.createDataFrame([(n,) for n in nodes], "node bigint")
        edf = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
        for r in reachable_ends(ndf, edf).collect():
            got.setdefault(r.node, set()).add((r.end, r.hops))
        assert got == brute_ends(nodes, edges), trial


def brute_roots(parent):
    out = {}
    for n in parent:
        seen, cur, depth = {n}, n, 0
        while True:
            p = parent.get(cur)
            if p is None:
                out[n] = (cur, depth)
                break
            depth += 1
            if p not in parent:
                out[n] = (p, depth)
                break
            if p in seen:
                out[n] = (None, None)
                break
            seen.add(p)
            cur = p
    return out


def test_follow_to_root_matches_walking_each_chain(spark):
    rng = random.Random(11)
    for trial in range(4):
        parent = {n: (rng.randrange(45) if rng.random() < 0.7 else None) for n in range(40)}
        links = spark.createDataFrame(sorted(parent.items()), "node bigint, parent bigint")
        got = {r.node: (r.root, r.depth) for r in follow_to_root(links).collect()}
        assert got == brute_roots(parent), trial


def test_analogy_chain_ignores_self_loops_and_repeats(spark):
    procs = table(spark, "processes", [
        process(1, 2017, analogies=[2, 2, 1]), process(2, 2016, analogies=[3]),
        process(3, 2015), process(4, 2017, analogies=[5]), process(5, 2016, analogies=[4]),
        process(6, 2017, analogies=[99, None])])
    got = sorted((tuple(r) for r in build_analogy_chain_roots(procs).collect()), key=str)
    assert got == sorted([(1, 3, 2), (2, 3, 1), (3, 3, 0), (4, None, None), (5, None, None),
                          (6, 99, 1)], key=str)


def test_stream_fact_survives_restart_and_equals_batch(spark, sf0001, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    lines = Inputs(spark, sf0001).payout_lines.withColumn("part", F.abs(F.hash("reportrowkey")) % 4)
    parts = [lines.where(F.col("part") == i).drop("part") for i in range(4)]
    out, progress = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "progress")
    for i in range(2):
        parts[i].coalesce(1).write.parquet(os.path.join(source, f"batch={i}"))
    ps.run_stream_fact_payout(spark, sf0001, source + "/*", out, progress,
                              max_files_per_trigger=1).awaitTermination()
    for i in range(2, 4):
        parts[i].coalesce(1).write.parquet(os.path.join(source, f"batch={i}"))
    ps.run_stream_fact_payout(spark, sf0001, source + "/*", out, progress,
                              max_files_per_trigger=1).awaitTermination()
    ps.run_stream_fact_payout(spark, sf0001, source + "/*", out, progress).awaitTermination()
    got = spark.read.parquet(out).select(*facts.PAYOUT_FACT_NAMES)
    assert rows_of(got) == rows_of(loads.fact_payout(spark, sf0001))


def test_stream_totals_equal_batch_totals(spark, sf0001, scratch_dir):
    out, progress = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "progress")
    for _ in range(2):
        ps.run_stream_payout_totals(spark, sf0001, out, progress,
                                    file_filter=ps.PAYOUT_FILES).awaitTermination()
    want = ps.build_running_totals(Inputs(spark, sf0001).payout_lines)
    assert rows_of(spark.read.parquet(out)) == rows_of(want)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.load_year: r for r in reports.distinct_works_per_year(spark, sf001).collect()}
    for r in reports.approx_distinct_works_per_year(spark, sf001).collect():
        e = exact[r.load_year]
        for col in ("works", "holders", "report_works"):
            assert abs(getattr(r, col) - getattr(e, col)) <= 0.05 * getattr(e, col)


def test_approx_quantiles_rank_error_within_one_percent(spark, sf001):
    fact = loads.fact_payout(spark, sf001)
    values = {}
    for r in fact.where(F.col("amount_distributed").isNotNull()).select(
            "load_year", "dist_area_code_key", "amount_distributed").collect():
        values.setdefault((r.load_year, r.dist_area_code_key), []).append(r.amount_distributed)
    for r in reports.approx_amount_quantiles(spark, sf001).collect():
        v = sorted(values[(r.load_year, r.dist_area_code_key)])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_stream_fact_rerun_of_an_unrecorded_batch_adds_nothing(spark, sf0001, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    lines = Inputs(spark, sf0001).payout_lines.withColumn("part", F.abs(F.hash("reportkey")) % 2)
    for i in range(2):
        (lines.where(F.col("part") == i).drop("part").coalesce(1)
         .write.parquet(os.path.join(source, f"batch={i}")))
    out, progress = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "progress")
    ps.run_stream_fact_payout(spark, sf0001, source + "/*", out, progress,
                              max_files_per_trigger=1).awaitTermination()
    # Simulate a stop after the last batch's files were written but before the
    # stream recorded the batch as done: its commit marker is missing.
    commits = os.path.join(progress, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    ps.run_stream_fact_payout(spark, sf0001, source + "/*", out, progress,
                              max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out).select(*facts.PAYOUT_FACT_NAMES)
    assert rows_of(got) == rows_of(loads.fact_payout(spark, sf0001))
