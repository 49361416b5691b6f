"""Quality reports on hand-built rows: drop reasons and strict-cast violations."""

from __future__ import annotations

from builders import deduction, payout_line, process, report_row, table
from test_plans import plan_of
from royalty_mart.plans.facts import build_fact_payout, staging_plans
from royalty_mart.plans.quality import (
    build_dropped_payout_lines,
    build_duplicate_payout_lines,
    build_strict_cast_violations,
)


def test_each_drop_reason_and_kept_lines(spark):
    procs = table(spark, "processes", [
        process(1, 2017, analogies=[7]), process(7, 2016),
        process(2, 2017, status="-"), process(3, 2017, commissions=None)])
    rows = table(spark, "report_rows", [report_row(7, 2016)])
    deds = table(spark, "deductions", [deduction(1, 2017, 3, 5)])
    lines = table(spark, "payout_lines", [
        payout_line(1, 2017),                 # kept
        payout_line(1, 2017),                 # kept (repeat)
        payout_line(2, 2017),                 # process not approved
        payout_line(3, 2017),                 # no commission rows
        payout_line(1, 2017, row=9),          # report row absent
        payout_line(1, 2017, work=999),       # work not on the report row
        payout_line(5, 2017)])                # process absent altogether
    got = sorted((r.process_key, r.report_row_key, r.work_key, r.reason) for r in
                 build_dropped_payout_lines(lines, staging_plans(procs, deds, rows)).collect())
    assert got == [(1, 1, 999, "no_report_work"), (1, 9, 500, "no_report_row"),
                   (2, 1, 500, "no_approved_process"), (3, 1, 500, "no_commission"),
                   (5, 1, 500, "no_approved_process")]
    assert build_fact_payout(lines, procs, deds, rows).count() == 2


def test_strict_cast_violations_found_per_value(spark):
    # malformed durations, member numbers, codes and dates made up for the test
    works = table(spark, "work_versions", [
        {"iceworkkey": 1, "distributionkey": 1, "workduration": v}
        for v in ("00:01:00", "", None, "1:2:3", "12:3x:00", "12:3x:00")])
    holders = table(spark, "holder_versions", [
        {"iceipbasekey": 1, "distributionkey": 1, "names": [], "localsocietyaffnbr": v}
        for v in (" 0123 ", "", None, "12a")])
    members = table(spark, "members", [
        {"mdmdnr": 1, "mdmdty": "01", "addresses": [], "mdmdst": " 1", "crtdte": 20230131},
        {"mdmdnr": 2, "mdmdty": "02", "addresses": [], "mdmdst": "x", "crtdte": 20231301},
        {"mdmdnr": 3, "mdmdty": "99", "addresses": [], "mdstop": "", "crtdte": 0}])
    procs = table(spark, "processes", [process(1, 2017, commissions=((100, 1), (20, 2)))])
    got = sorted(tuple(r) for r in
                 build_strict_cast_violations(works, holders, members, procs).collect())
    assert got == [("holder_versions", "localsocietyaffnbr", "12a", 1),
                   ("members", "crtdte", "20231301", 1),
                   ("members", "mdmdst", "x", 1),
                   ("processes", "commissionpercent", "100.00", 1),
                   ("work_versions", "workduration", "12:3x:00", 2),
                   ("work_versions", "workduration", "1:2:3", 1)]


def test_duplicates_compare_every_column_with_nulls_equal(spark):
    a = payout_line(1, 2017, amount=None)
    lines = table(spark, "payout_lines", [a, a, dict(a, car=3), payout_line(2, 2017)])
    got = [(r.process_key, r.copies) for r in build_duplicate_payout_lines(lines).collect()]
    assert got == [(1, 2)]


def test_whole_lines_are_grouped_only_where_their_hash_repeats(spark):
    lines = table(spark, "payout_lines", [payout_line(1, 2017), payout_line(1, 2017), payout_line(1, 2017, row=9)])
    found = build_duplicate_payout_lines(lines)
    assert [(r.report_row_key, r.copies) for r in found.collect()] == [(1, 2)]
    whole = next(p for p in plan_of(found).split("\n") if "HashAggregate" in p)
    assert "LeftSemi" in plan_of(found).split(whole)[1]
