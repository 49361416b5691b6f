"""Invariants on random and real data: latest-row rules against brute force, money identities."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from royalty_mart.operators import drop_superseded, latest_snapshot
from royalty_mart.plans import facts, loads, reports


def random_versions(rng, n=60):
    return [(rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, None]), i) for i in range(n)]


def _key(r):
    return tuple((x is None, x or 0) for x in r)


def brute_superseded(rows):
    return sorted((r for r in rows
                  if r[0] is None or r[1] is None
                  or not any(o[0] == r[0] and o[1] is not None and o[1] > r[1] for o in rows)),
                  key=_key)


def brute_latest(rows):
    out = []
    for r in rows:
        if r[0] is None or r[1] is None:
            continue
        top = max(o[1] for o in rows if o[0] == r[0] and o[1] is not None)
        if r[1] == top:
            out.append(r)
    return sorted(out, key=_key)


def test_latest_row_rules_match_brute_force(spark):
    rng = random.Random(3)
    for _ in range(5):
        rows = random_versions(rng)
        df = spark.createDataFrame(rows, "k int, v int, id int")
        got = sorted((tuple(r) for r in drop_superseded(df, ["k"], "v").collect()), key=_key)
        assert got == brute_superseded(rows)
        got = sorted((tuple(r) for r in latest_snapshot(df, ["k"], "v").collect()), key=_key)
        assert got == brute_latest(rows)


def test_gross_is_commission_plus_net_on_every_row(spark, sf001):
    fact = loads.fact_payout(spark, sf001)
    bad = fact.where(F.col("amount_to_distribute")
                     != F.col("commission_amount") + F.col("amount_after_commission")).count()
    assert bad == 0
    assert reports.commission_reconciliation(spark, sf001).where(F.col("diff") != 0).count() == 0


def test_every_payout_line_is_in_the_fact_or_quarantined(spark, sf001):
    from royalty_mart.plans.quality import build_dropped_payout_lines
    from royalty_mart.sources.tables import Inputs
    i = Inputs(spark, sf001)
    lines = i.payout_lines.count()
    dropped = build_dropped_payout_lines(
        i.payout_lines, facts.staging_plans(i.processes, i.deductions, i.report_rows)).count()
    keyed = i.payout_lines.withColumn("line_id", F.monotonically_increasing_id())
    in_fact = (facts.payout_lines_in_context(
        keyed, facts.staging_plans(i.processes, i.deductions, i.report_rows))
        .select("line_id").distinct().count())
    assert in_fact + dropped == lines
