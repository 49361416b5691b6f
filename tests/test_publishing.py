"""Whole-mart versions, reloads of changed years, tie-out and statements on hand-built rows."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import money, payout_line, process, report_row, table
from conftest import rows_of
from royalty_mart.operators import graph
from royalty_mart.operators.graph import lowest_connected
from royalty_mart.plans import loads, reports, tieout
from royalty_mart.plans.changed_years import reload_changed_years
from royalty_mart.plans.dimensions import build_dim_work
from royalty_mart.plans.facts import build_fact_payout, counted, staging_plans
from royalty_mart.plans.stored_reports import rows_read_per_month
from royalty_mart.sources.store import interleaved, materialize, write_clustered
from royalty_mart.sources.tables import Inputs
from test_loads import small_inputs, write_inputs
from test_plans import plan_of


def test_a_failed_refresh_leaves_the_former_mart_readable(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "in"), loads.MartStore(os.path.join(scratch_dir, "mart"))
    assert loads.current_mart(spark, store) is None
    write_inputs(spark, root, **small_inputs())
    loads.run_refresh_mart(spark, root, store=store)
    former = loads.current_mart(spark, store)
    fact = rows_of(spark.read.parquet(former.path("fact_payout")))
    # made up for the test: a duration that stops the work dimension while other tables are written
    broken = small_inputs(years=(2016,)) | {"work_versions": [{"iceworkkey": 1, "distributionkey": 1101, "workduration": "x"}]}
    write_inputs(spark, root, **broken)
    with pytest.raises(Exception, match="not a duration"):
        loads.run_refresh_mart(spark, root, store=store)
    assert loads.current_mart(spark, store) == former
    assert rows_of(spark.read.parquet(former.path("fact_payout"))) == fact and len(fact) == 2
    write_inputs(spark, root, **small_inputs(years=(2016,)))
    loads.run_refresh_mart(spark, root, store=store)
    newer = loads.current_mart(spark, store)
    assert newer != former and spark.read.parquet(newer.path("fact_payout")).count() == 1


def test_only_years_with_changed_input_are_loaded_again(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "in"), loads.MartStore(os.path.join(scratch_dir, "mart"))

    def run(**tables):
        write_inputs(spark, root, **tables)
        return {r.load_year: (r.reloaded, r.paid_before, r.paid_after)
                for r in reload_changed_years(spark, Inputs(spark, root), store).collect()}

    def files(year):
        folder = os.path.join(store.path("fact_payout"), f"load_year={year}")
        return set(os.listdir(folder))

    inputs = small_inputs()
    assert run(**inputs) == {2016: (True, 0, money(72)), 2017: (True, 0, money(72))}
    old = files(2016)
    assert run(**inputs) == {2016: (False, money(72), money(72)), 2017: (False, money(72), money(72))}
    inputs["payout_lines"].append(inputs["payout_lines"][1])  # one more exact copy
    assert run(**inputs) == {2016: (False, money(72), money(72)), 2017: (True, money(72), money(144))}
    assert files(2016) == old
    # a report row filed under another year counts for the year whose process is paid on it
    inputs["report_rows"].append(report_row(11, 2014))
    assert [r[0] for r in run(**inputs).values()] == [False, True]
    assert spark.read.parquet(store.path("reload_history")).count() == 4
    full = build_fact_payout(*(Inputs(spark, root).table(t) for t in ("payout_lines", "processes", "deductions", "report_rows")))
    assert rows_of(spark.read.parquet(store.path("fact_payout")).select(full.columns)) == rows_of(full)


def test_dropped_and_multiplied_lines_are_told_apart(spark):
    procs = table(spark, "processes", [process(1, 2017), process(2, 2017, status="-")])
    rows = table(spark, "report_rows", [report_row(1, 2017), report_row(1, 2017, row=2), report_row(1, 2017, row=2)])
    lines = [payout_line(1, 2017, amount=10), payout_line(1, 2017, amount=10), payout_line(1, 2017, row=2, amount=5),
             payout_line(1, 2017, row=3, amount=7), payout_line(2, 2017, amount=None), payout_line(1, 2017, work=1, amount=-2)]
    (r,) = tieout.build_payout_tieout(table(spark, "payout_lines", lines), staging_plans(procs, None, rows)).collect()
    # the repeated report row meets its two equal work lists: 2 x 2 rows
    assert tuple(r) == ("payout", 2017, 6, money(30), 3, money(5), 1, 6, money(40), money(15))


def test_statement_total_is_the_same_on_every_row(spark):
    lines = table(spark, "payout_lines", [payout_line(1, 2017, amount=10), payout_line(1, 2017, amount=-4, right="pr "),
                                          payout_line(1, 2017, amount=5, right="MR", iceworkkey=None),
                                          payout_line(1, 2017, amount=99, holder=None)])
    fact = build_fact_payout(lines, table(spark, "processes", [process(1, 2017)]), table(spark, "deductions", []),
                             table(spark, "report_rows", [report_row(1, 2017)]))
    works = table(spark, "work_versions", [{"iceworkkey": 42, "distributionkey": d, "worktitle": t}
                                           for d, t in ((1, "Z"), (2, "A"), (2, "B"), (2, None))])
    got = {(r.ice_work_key, r.type_of_right): (r.work_title, r.paid, r["lines"], r.statement_paid)
           for r in reports.build_holder_statements(counted(fact), works).collect()}
    assert got == {(42, "PR"): ("B", money(6), 2, money(11)), (None, "MR"): (None, money(5), 1, money(11))}


def test_a_holder_counts_under_a_trait_only_if_its_rows_agree(spark):
    fact = spark.createDataFrame([(2017, 1, Decimal(5)), (2017, 2, Decimal(3)), (2017, 3, None), (2017, None, Decimal(1))],
                                 "load_year int, ice_ip_base_key long, amount_distributed decimal(18,4)")
    dim = spark.createDataFrame([(1, "K", "X"), (1, "K", None), (2, "K", "X"), (2, "K", "X")],
                                "ip_base_key long, gender string, county string")
    got = {(r.gender, r.county): (r.holders, r.paid, r["lines"])
           for r in reports.build_payout_by_gender_county(counted(fact), dim).collect()}
    assert got == {("K", None): (1, money(5), 1), ("K", "X"): (1, money(3), 1), (None, None): (1, money(1), 2)}


def test_a_search_by_either_date_reads_few_files(spark, scratch_dir):
    days = spark.range(20_000).select(
        F.date_add(F.lit("2012-01-01").cast("date"), F.pmod(F.xxhash64("id"), F.lit(1800)).cast("int")).alias("used"),
        F.when(F.col("id") % 4 > 0, F.date_add(F.lit("2014-01-01").cast("date"), F.pmod(F.xxhash64("id", "id"), F.lit(1800)).cast("int")))
        .alias("settled"), F.lit(1).cast("decimal(18,4)").alias("amount"))
    path = os.path.join(scratch_dir, "days")
    write_clustered(days, path, [interleaved("used", "settled"), "used", "settled"], parts=64)
    found = rows_read_per_month(spark.read.parquet(path), ["used", "settled"], "amount").collect()
    for column in ("used", "settled"):
        shares = [r.rows_read / r.total_rows for r in found if r.date_column == column]
        assert sum(shares) / len(shares) < 1 / 3
    assert all(r.row_count <= r.rows_read <= r.total_rows == 20_000 for r in found)


def test_the_greatest_duration_text_counts(spark):
    works = table(spark, "work_versions", [{"iceworkkey": 1, "distributionkey": 1, "workduration": d} for d in ("00:99:00", "01:00:00")])
    assert build_dim_work(works).first().duration_sec == 3600


def test_a_member_with_two_profiles_stops_every_query_that_uses_it(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    # a member with two main domestic addresses, made up for the test
    address = {"adadnr": 1, "adadtp": "01", "asort": "Ort", "asponr": "100 00", "auland": None}
    write_inputs(spark, root, members=[{"mdmdnr": 5, "mdmdty": "01", "mdnamn": "Berg", "addresses": [address, address]}], **small_inputs())
    for query in (loads.dim_rights_holder, reports.holder_payouts_with_profile, reports.payout_star_export,
                  reports.deceased_holders_paid, reports.payout_by_gender_county):
        with pytest.raises(loads.UniqueKeyViolation):
            query(spark, root)


def test_what_rounding_leaves_goes_to_the_best_paid_holder(spark):
    fact = spark.createDataFrame([(1, 7, Decimal(1)), (1, 8, Decimal(1)), (1, 9, Decimal(1)), (1, 5, Decimal(-3)), (2, 7, Decimal(-1))],
                                 "ice_work_key long, ice_ip_base_key long, amount_distributed decimal(18,4)")
    held = spark.createDataFrame([(1, Decimal(-10)), (2, Decimal(4)), (None, Decimal(2)), (None, None)],
                                 "ice_work_key long, reserved_amount decimal(18,4)").withColumn("settled_date", F.lit(None).cast("date"))
    got = {(r.ice_work_key, r.ice_ip_base_key): r.expected
           for r in reports.build_expected_releases(counted(fact), counted(held)).collect()}
    assert got == {(1, 7): money("-3.3334"), (1, 8): money("-3.3333"), (1, 9): money("-3.3333"), (2, None): money(4), (None, None): money(2)}


def test_long_chains_of_shared_references_form_one_group(spark):
    links = spark.createDataFrame([(i, f"r{j}") for i in range(60) for j in (i, i + 1)] + [(100 + i, "s") for i in range(50)],
                                  "node long, via string")
    low = {r.node: r.low for r in lowest_connected(links).collect()}
    assert low == {**{i: 0 for i in range(60)}, **{100 + i: 100 for i in range(50)}}


def test_rounds_over_shared_references_broadcast_nothing(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(graph, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df))
    lowest_connected(spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b")], "node long, via string"))
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
